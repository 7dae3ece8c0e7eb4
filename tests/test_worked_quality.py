"""Data checks on made-up rows: each rule finds the row planted for it and no other."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.jobs import quality as jobs
from ledgerline.operators import quality as q
from ledgerline.sources.schemas import CORE_TABLES
from ledgerline.sources.sinks import store_failures
from rows import AS_OF, CFG, raw, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_checks_of_single_columns(spark):
    table = spark.createDataFrame([(1, "a", 5), (1, "b", -1), (2, None, None), (None, "b", 0), (None, "x", 3)], "id long, s string, n int")
    assert rows(q.check_not_null(table, "t", "s")) == [("t", "s", 2)]
    assert rows(q.check_unique(table, "t")) == [("t", "id", 1, 2)]
    assert rows(q.check_accepted_values(table, "t", "s", ["a"])) == [("t", "s", "b", 2), ("t", "s", "x", 1)]
    assert rows(q.check_expression(table, F.col("n") >= 0)) == [(1, "b", -1)]


def test_revenue_has_to_be_twelve_times_the_monthly_one(spark):
    dim = spark.createDataFrame(
        [(1, Decimal(10), Decimal(121)), (2, Decimal(10), Decimal("121.01")), (3, Decimal(-1), Decimal(-12)), (4, None, None)],
        "account_id long, mrr decimal(18,2), arr decimal(18,2)",
    )
    assert [(r[0], r[3]) for r in rows(q.check_mrr_arr(dim, CFG))] == [(2, "arr_mrr_mismatch"), (3, "mrr_negative")]


def test_health_must_fit_its_signals(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    health = spark.createDataFrame([
        (1, "A", "churned", "active", 0, 0, 0, None, day(1)),
        (2, "B", "churned", None, 0, 0, 0, None, day(1)),
        (3, "C", "healthy", "past_due", 0, 0, 0, None, day(1)),
        (4, "D", "healthy", "active", 0, 0, 3, 24.0, day(14)),
        (5, "E", "healthy", "active", 0, 0, 4, None, day(1)),
        (6, "F", "inactive", "active", 0, 0, 0, None, day(30)),
        (7, "G", "inactive", "active", 0, 0, 0, None, day(31)),
    ], "account_id long, account_name string, health_status string, subscription_status string, overdue_invoices long,"
       " urgent_open_tickets long, open_tickets long, avg_response_hours double, last_active_at timestamp_ntz")  # fmt: skip
    assert [(r[0], r[3]) for r in rows(q.check_health_logic(health, CFG))] == [
        (1, "churned_but_not_cancelled"),
        (3, "healthy_but_has_risk"),
        (5, "healthy_but_has_risk"),
        (6, "inactive_but_recent_activity"),
    ]


def test_rows_ranked_after_the_first_are_duplicates(spark):
    ranked = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id long, n int")
    assert rows(q.rows_ranked_after_first(ranked, "leads", "n")) == [("leads", 2, 2), ("leads", 3, 3)]


def test_failures_are_stored_by_rule(spark, tmp_path):
    failures = spark.createDataFrame([("a", "1", None), ("b", "2", "x")], "rule_name string, record_key string, detail string")
    path = store_failures(failures, str(tmp_path / "failures"))
    assert {p.name for p in (tmp_path / "failures").glob("rule_name=*")} == {"rule_name=a", "rule_name=b"}
    assert rows(spark.read.parquet(path).select("rule_name", "record_key", "detail")) == rows(failures)


def test_the_full_run_finds_one_planted_fault_per_kind_of_rule(spark, tmp_path):
    money = {"mrr": Decimal(10), "started_at": ts(2023, 5, 1), "plan": "growth"}
    tables = {
        "accounts": [{"id": 1, "name": "A"}, {"id": 2, "name": None}, {"id": 1, "name": "A", "_loaded_at": ts(2024, 2, 8)}],
        "subscriptions": [{"id": 1, "account_id": 1, "status": "active", **money}, {"id": 2, "account_id": 2, "status": "frozen", **money}],
        "tickets": [{"id": 1, "account_id": 404, "status": "open", "priority": "low"}],
        "product_events": [{"id": 1, "user_id": None, "occurred_at": ts(2024, 2, 1)}],
    }
    for table in CORE_TABLES:
        raw(spark, table, tables.get(table, [])).write.parquet(str(tmp_path / f"{table}.parquet"))
    target = str(tmp_path / "failures")
    report = {r.rule_name: (r.failures, r.status) for r in jobs.quality_test_run(spark, str(tmp_path), target).collect()}
    found = {name: result for name, result in report.items() if result[0]}
    assert found == {
        "not_null_accounts_name": (1, "warn"),
        "unique_accounts_id": (1, "warn"),
        "accepted_values_subscriptions_status": (1, "warn"),
        "relationships_tickets_account_id": (1, "warn"),
        # The models that follow from these rows.
        "not_null_account_base_account_name": (1, "error"),
        "accepted_values_account_base_subscription_status": (1, "warn"),
        "not_null_account_dimension_account_name": (1, "error"),
        "accepted_values_account_dimension_subscription_status": (1, "warn"),
        "accepted_values_revenue_movements_mrr_type": (1, "error"),  # no movement is known for such a status
    }
    stored = {(r.rule_name, r.record_key, r.detail) for r in spark.read.parquet(target).collect()}
    assert ("relationships_tickets_account_id", "1", "404") in stored
    assert ("accepted_values_account_base_subscription_status", "2", "frozen") in stored
