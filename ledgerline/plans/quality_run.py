"""The full data-test run: about a hundred rules over staged tables and
models, plus three assertions.

Each model under test is materialised once (a reliable checkpoint).  While it
is written, Spark counts the rows that break each row-level rule, so only rules
with failures read the model again.  The failing
rows of all rules share one shape and are written in a single job,
partitioned by rule; the per-rule report is counted from that stored table.
Staging rules warn; model rules raise an error unless marked as warnings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import cleaning
from ledgerline.operators import quality as q
from ledgerline.plans.revenue import monthly_waterfall
from ledgerline.sources.sinks import scratch_location, store_failures

c = F.col

# Required columns of the staged tables (every table's id is required too).
NOT_NULL_RULES = {
    "accounts": ["id", "name"],
    "contacts": ["id"],
    "leads": ["id", "created_at"],
    "campaigns": ["id", "name"],
    "campaign_members": ["id", "lead_id", "campaign_id"],
    "opportunities": ["id", "account_id", "stage"],
    "subscriptions": ["id", "account_id", "status"],
    "invoices": ["id", "subscription_id", "account_id"],
    "product_companies": ["id", "account_id"],
    "product_users": ["id", "account_id"],
    "tickets": ["id", "account_id"],
}

# Accepted values of enumerated staged columns.
ACCEPTED_VALUES = [
    ("opportunities", "stage", ["prospecting", "qualification", "proposal", "closed_won", "closed_lost"]),
    ("leads", "status", ["new", "mql", "sql", "disqualified"]),
    ("campaigns", "type", ["paid_social", "paid_search", "event", "outbound", "seo", "email"]),
    ("campaigns", "status", ["draft", "active", "paused", "completed"]),
    ("subscriptions", "status", ["active", "trialing", "past_due", "cancelled", "unpaid", "paused"]),
    ("invoices", "status", ["draft", "open", "paid", "void", "uncollectible"]),
    ("product_companies", "plan", ["free", "starter", "growth", "enterprise"]),
    ("product_users", "status", ["active", "inactive", "churned"]),
    ("tickets", "status", ["open", "pending", "solved", "closed"]),
    ("tickets", "priority", ["low", "normal", "high", "urgent"]),
]

# Child tables whose account_id must name an account.
ACCOUNT_CHILDREN = ["contacts", "opportunities", "subscriptions", "product_companies", "tickets"]


FAILURE_COLUMNS = ["rule_name", "record_key", "detail"]


@dataclass(frozen=True)
class Rule:
    name: str
    layer: str
    table: str
    kind: str
    column: str | None
    severity: str


def _shape(df: DataFrame, rule: str, key: Column, detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule_name"),
        key.cast("string").alias("record_key"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


class RuleSet:
    """Collects rules and their failing rows.

    Row-level rules (not-null, accepted values, expressions) on one table are
    fused: one pass over the table evaluates every such rule and emits a row
    per failure.  Uniqueness and relationships need an aggregate or a join
    of their own.

    Row-level rules may be given before their table (``df`` None);
    :meth:`stored` then counts their failures while it stores the table.
    """

    def __init__(self):
        self.rules: list[Rule] = []
        self.failures: list[DataFrame] = []
        self._tables: dict[tuple[str, str], DataFrame] = {}
        self._row_rules: dict[tuple[str, str], tuple[str, list[tuple[str, Column, Column | None]]]] = {}
        self._counted: dict[str, int] = {}

    def stored(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Store a table, counting the rows that break its row-level rules on the way."""
        rules = self._row_rules[layer, table][1]
        counts = Observation(f"rules of {table}")
        failed = [F.count_if(F.coalesce(fails, F.lit(False))).alias(name) for name, fails, _ in rules]
        out = df.observe(counts, *failed).checkpoint(eager=True)
        self._counted |= counts.get
        self._tables[layer, table] = out
        return out

    def _add(self, rule: Rule, failures: DataFrame | None):
        self.rules.append(rule)
        if failures is not None:
            self.failures.append(failures)

    def _row_rule(self, rule: Rule, df: DataFrame | None, key: str, fails: Column, detail: Column | None):
        self._add(rule, None)
        if df is not None:
            self._tables[rule.layer, rule.table] = df
        entry = self._row_rules.setdefault((rule.layer, rule.table), (key, []))
        entry[1].append((rule.name, fails, detail))

    def not_null(self, layer, table, df, col, key, severity):
        name = f"not_null_{table}_{col}"
        self._row_rule(Rule(name, layer, table, "not_null", col, severity), df, key,
                       c(col).isNull(), None)

    def unique(self, layer, table, df, col, severity):
        name = f"unique_{table}_{col}"
        dup = df.where(c(col).isNotNull()).groupBy(col).count().where(c("count") > 1)
        self._add(Rule(name, layer, table, "unique", col, severity),
                  _shape(dup, name, c(col), c("count")))

    def key(self, layer, table, df, col, severity):
        self.not_null(layer, table, df, col, col, severity)
        self.unique(layer, table, df, col, severity)

    def accepted(self, layer, table, df, col, values, key, severity):
        name = f"accepted_values_{table}_{col}"
        self._row_rule(Rule(name, layer, table, "accepted_values", col, severity), df, key,
                       c(col).isNotNull() & ~c(col).isin(*values), c(col))

    def relationship(self, layer, table, child, col, parent, pkey, key, severity):
        name = f"relationships_{table}_{col}"
        keys = parent.where(c(pkey).isNotNull()).select(c(pkey).alias("_pk")).distinct()
        bad = child.where(c(col).isNotNull()).join(keys, c(col) == c("_pk"), "left_anti")
        self._add(Rule(name, layer, table, "relationships", col, severity),
                  _shape(bad, name, c(key), c(col)))

    def expression(self, layer, table, df, predicate: Column, label, key, severity):
        name = f"expression_{table}_{label}"
        self._row_rule(Rule(name, layer, table, "expression", None, severity), df, key,
                       ~predicate, None)

    def assertion(self, name, table, failures: DataFrame, key: Column, detail: Column | None):
        self._add(Rule(name, "assertion", table, "assertion", None, "error"),
                  _shape(failures, name, key, detail))

    def all_failures(self) -> DataFrame:
        """Failing rows of every rule, in one shape."""
        frames = list(self.failures)
        for place, (key, every) in self._row_rules.items():
            df, rules = self._tables[place], [r for r in every if self._counted.get(r[0]) != 0]
            if not rules:
                continue
            hits = F.array(
                *[
                    F.when(
                        F.coalesce(fails, F.lit(False)),
                        F.struct(
                            F.lit(name).alias("rule_name"),
                            (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
                        ),
                    )
                    for name, fails, detail in rules
                ]
            )
            any_fail = reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for _, f, _ in rules])
            frames.append(
                df.where(any_fail)
                .select(c(key).cast("string").alias("record_key"),
                        F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("hit"))
                .select(c("hit.rule_name").alias("rule_name"), "record_key", c("hit.detail").alias("detail"))
            )
        return reduce(lambda a, b: a.unionByName(b), frames).select(*FAILURE_COLUMNS)


def _staging_rules(rs: RuleSet, run) -> None:
    w = "warn"
    as_of = run.cfg.as_of
    st = {
        "accounts": cleaning.clean_accounts(run.raw("accounts")),
        "contacts": cleaning.contact_columns(run.raw("contacts")),
        "opportunities": cleaning.clean_opportunities(run.raw("opportunities"), as_of),
        "leads": cleaning.lead_columns(run.raw("leads")),
        "campaigns": cleaning.clean_campaigns(run.raw("campaigns")),
        "campaign_members": cleaning.clean_campaign_members(run.raw("campaign_members")),
        "subscriptions": cleaning.clean_subscriptions(run.raw("subscriptions")),
        "invoices": cleaning.clean_invoices(run.raw("invoices"), as_of),
        "product_companies": cleaning.clean_product_companies(run.raw("product_companies")),
        "product_users": cleaning.clean_product_users(run.raw("product_users"), as_of),
        "product_events": cleaning.clean_product_events(run.raw("product_events")),
        "tickets": cleaning.ticket_columns(run.raw("tickets")),
    }
    for table, df in st.items():
        rs.key("staging", table, df, "id", w)
    for table, col in [
        ("accounts", "name"), ("opportunities", "account_id"), ("opportunities", "stage"),
        ("leads", "created_at"), ("campaigns", "name"), ("campaign_members", "lead_id"),
        ("campaign_members", "campaign_id"), ("subscriptions", "account_id"),
        ("subscriptions", "status"), ("invoices", "subscription_id"), ("invoices", "account_id"),
        ("product_companies", "account_id"), ("product_users", "account_id"),
        ("tickets", "account_id"),
    ]:
        rs.not_null("staging", table, st[table], col, "id", w)
    for table, col, values in ACCEPTED_VALUES:
        rs.accepted("staging", table, st[table], col, values, "id", w)
    rs.accepted("staging", "leads", st["leads"], "email_issue",
                ["null_email", "invalid_format", "personal_domain"], "id", w)
    for table in ACCOUNT_CHILDREN:
        rs.relationship("staging", table, st[table], "account_id", st["accounts"], "id", "id", w)
    # Every product event should come from a known product user.
    rs.relationship("staging", "product_events", st["product_events"], "user_id",
                    st["product_users"], "id", "id", w)


def _optional_staging_rules(rs: RuleSet, run) -> None:
    """Rules of the tables that not every deployment lands."""
    w = "warn"
    if run.sources.has("activities"):
        activities = cleaning.clean_activities(run.raw("activities"))
        rs.key("staging", "activities", activities, "id", w)
        rs.accepted("staging", "activities", activities, "type",
                    ["call", "email", "meeting", "demo", "note"], "id", w)
    if run.sources.has("payments"):
        payments = cleaning.payment_columns(run.raw("payments"))
        rs.key("staging", "payments", payments, "id", w)
        rs.not_null("staging", "payments", payments, "invoice_id", "id", w)
        rs.not_null("staging", "payments", payments, "account_id", "id", w)
        rs.accepted("staging", "payments", payments, "status", ["succeeded", "failed", "refunded"], "id", w)
    if run.sources.has("ticket_comments"):
        comments = cleaning.clean_ticket_comments(run.raw("ticket_comments"))
        rs.key("staging", "ticket_comments", comments, "id", w)
        rs.not_null("staging", "ticket_comments", comments, "ticket_id", "id", w)
        rs.relationship("staging", "ticket_comments", comments, "ticket_id", run.raw("tickets"), "id", "id", w)
        rs.accepted("staging", "ticket_comments", comments, "author_type", ["agent", "customer"], "id", w)


def _model_row_rules(rs: RuleSet) -> None:
    """Rules that single rows of the models keep; counted while the models are stored."""
    e, w = "error", "warn"
    statuses = ["active", "past_due", "trialing", "cancelled"]
    health_values = ["healthy", "at_risk", "inactive", "churned"]
    for layer, table, key, others in [
        ("intermediate", "account_base", "account_id", ["account_name"]),
        ("intermediate", "account_health", "account_id", ["health_status"]),
        ("intermediate", "contact_attribution", "contact_id", []),
        ("marts", "account_dimension", "account_id", ["account_name"]),
        ("marts", "revenue_movements", "account_id", []),
        ("marts", "lead_funnel", "lead_id", ["email", "lead_created_at", "lead_score"]),
        ("marts", "calendar", "date_day", []),
    ]:
        for column in [key, *others]:
            rs.not_null(layer, table, None, column, key, e)
    for layer, table, column, values, severity in [
        ("intermediate", "account_base", "subscription_status", statuses, w),
        ("intermediate", "account_health", "health_status", health_values, e),
        ("marts", "account_dimension", "subscription_status", statuses, w),
        ("marts", "account_dimension", "account_segment", ["enterprise", "mid_market", "smb", "unmonetized"], e),
        ("marts", "account_dimension", "health_status", health_values, e),
        ("marts", "revenue_movements", "mrr_type",
         ["new", "expansion", "contraction", "stable", "churned", "trial"], e),
    ]:
        rs.accepted(layer, table, None, column, values, "account_id", severity)
    rs.accepted("marts", "lead_funnel", None, "funnel_stage",
                ["lead", "mql", "sql", "in_pipeline", "won", "lost"], "lead_id", e)
    rs.expression("intermediate", "account_health", None, c("mrr") >= 0, "mrr_nonnegative", "account_id", e)


def _model_rules(rs: RuleSet, run, models: dict[str, DataFrame]) -> None:
    """Rules that compare the rows of the models with one another."""
    e = "error"
    base, health, attrib = models["account_base"], models["account_health"], models["contact_attribution"]
    dim, revenue, funnel = models["account_dimension"], models["revenue_movements"], models["lead_funnel"]

    rs.unique("intermediate", "account_base", base, "account_id", e)
    rs.unique("intermediate", "account_health", health, "account_id", e)
    rs.unique("intermediate", "contact_attribution", attrib, "contact_id", e)
    rs.unique("marts", "account_dimension", dim, "account_id", e)
    rs.unique("marts", "lead_funnel", funnel, "lead_id", e)
    rs.unique("marts", "calendar", models["calendar"], "date_day", e)

    rs.relationship("intermediate", "account_health", health, "account_id", base, "account_id",
                    "account_id", e)
    rs.relationship("intermediate", "contact_attribution", attrib, "account_id", base, "account_id",
                    "contact_id", e)
    rs.relationship("marts", "revenue_movements", revenue, "account_id", dim, "account_id",
                    "account_id", e)

    cfg = run.cfg
    rs.assertion("assert_mrr_positive_and_arr_consistent", "account_dimension",
                 q.check_mrr_arr(dim, cfg), c("account_id"), c("failure_reason"))
    rs.assertion("assert_health_status_logic_consistent", "account_health",
                 q.check_health_logic(health, cfg), c("account_id"), c("violation_type"))
    rs.assertion("assert_revenue_waterfall_balanced", "revenue_movements",
                 q.check_waterfall(monthly_waterfall(revenue), cfg), c("revenue_month"),
                 c("difference"))


def run_quality_tests(run, target: str | None = None) -> DataFrame:
    """Run all rules; store failing rows under ``target``; return the report.

    Report columns: rule_name, layer, table_name, rule_type, column_name,
    severity, failures, status ('pass', 'warn' or 'error').
    """
    from ledgerline.jobs import models as m

    from ledgerline.plans import accounts as acc

    spark = run.spark
    cfg = run.cfg
    # Each model is computed once and read back by its rules and by the models
    # built on it.
    from ledgerline.jobs.concurrency import run_all

    rs = RuleSet()
    _model_row_rules(rs)
    models = run_all(
        {
            "account_base": lambda: rs.stored("intermediate", "account_base", m.build_base(run)),
            "contact_attribution": lambda: rs.stored("intermediate", "contact_attribution", m.build_attribution(run)),
            "lead_funnel": lambda: rs.stored("marts", "lead_funnel", m.build_funnel(run)),
            "calendar": lambda: rs.stored("marts", "calendar", m.build_calendar(run)),
        }
    )
    health = acc.account_health(models["account_base"], run.latest("product_users"), m.recent_events(run), cfg)
    models["account_health"] = health = rs.stored("intermediate", "account_health", health)
    dimension = acc.account_dimension(health, models["contact_attribution"], run.latest("opportunities"), cfg)
    models["account_dimension"] = dimension = rs.stored("marts", "account_dimension", dimension)
    models["revenue_movements"] = rs.stored("marts", "revenue_movements", m.build_revenue(run, dimension))
    _staging_rules(rs, run)
    _optional_staging_rules(rs, run)
    _model_rules(rs, run, models)

    failures = rs.all_failures()
    path = target or scratch_location(spark, "test_failures")
    store_failures(failures, path)
    counts = (
        spark.read.parquet(path)
        .groupBy("rule_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    )
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in
         ["rule_name", "layer", "table_name", "rule_type", "column_name", "severity"]]
    )
    catalog = spark.createDataFrame(
        [(r.name, r.layer, r.table, r.kind, r.column, r.severity) for r in rs.rules], schema
    )
    report = catalog.join(F.broadcast(counts), "rule_name", "left").withColumn(
        "failures", F.coalesce(c("failures"), F.lit(0).cast("bigint"))
    )
    return report.withColumn(
        "status", F.when(c("failures") == 0, F.lit("pass")).otherwise(c("severity"))
    ).orderBy("layer", "table_name", "rule_name")
