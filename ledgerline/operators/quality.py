"""Data-quality checks.  Each returns the violating rows; empty means pass.

Row-level checks (not-null, accepted values, expressions) are plain filters
that Spark pushes toward the scan.  Uniqueness is an aggregate with a
map-side partial step; relationships are anti-joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.dates import days_before, ntz

c = F.col
MONEY = "decimal(18,2)"


def check_not_null(df: DataFrame, table: str, column: str, id_col: str = "id") -> DataFrame:
    """Rows whose ``column`` is NULL: table_name, column_name, id."""
    return df.where(c(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), c(id_col).alias("id")
    )


def check_unique(df: DataFrame, table: str, column: str = "id") -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(c(column).isNotNull())
        .groupBy(c(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(c("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def check_accepted_values(
    df: DataFrame, table: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with counts.  NULL passes."""
    return (
        df.where(c(column).isNotNull() & ~c(column).isin(*values))
        .groupBy(c(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def check_relationship(
    child: DataFrame,
    table: str,
    column: str,
    parent: DataFrame,
    parent_key: str = "id",
    id_col: str = "id",
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    The parent side is reduced to its distinct keys first (a partial
    aggregate), so repeated parent rows are not shipped to the join.
    """
    keys = parent.where(c(parent_key).isNotNull()).select(c(parent_key).alias("_pk")).distinct()
    orphans = child.where(c(column).isNotNull()).join(keys, c(column) == c("_pk"), "left_anti")
    return orphans.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        c(id_col).alias("id"),
        c(column).alias("missing_key"),
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.where(~predicate)


def check_mrr_nonnegative(health: DataFrame) -> DataFrame:
    """Accounts whose MRR is negative."""
    return check_expression(health, c("mrr") >= 0).select("account_id", "mrr")


def check_mrr_arr(dim: DataFrame, cfg: RunConfig | None = None) -> DataFrame:
    """Accounts with negative MRR, or ARR more than the tolerance from 12 x MRR."""
    tol = cfg.arr_tolerance if cfg else 1
    reason = F.when(c("mrr") < 0, F.lit("mrr_negative")).when(
        F.abs(c("arr") - c("mrr") * 12) > tol, F.lit("arr_mrr_mismatch")
    )
    return (
        dim.select("account_id", "mrr", "arr", reason.alias("failure_reason"))
        .where(c("failure_reason").isNotNull())
    )


def check_health_logic(health: DataFrame, cfg: RunConfig) -> DataFrame:
    """Accounts whose health status contradicts their own signals.

    Past due is read from the cleaned status here, not from the raw flag,
    so a status delivered as 'Past_Due ' is reported on a healthy account.
    """
    status = c("health_status")
    risk = (
        (c("overdue_invoices") > 0)
        | (c("urgent_open_tickets") > 0)
        | (c("subscription_status") == "past_due")
        | (c("avg_response_hours") > F.lit(float(cfg.at_risk_response_hours)))
        | (c("open_tickets") > cfg.at_risk_open_tickets)
        | (c("last_active_at") < days_before(cfg.as_of, cfg.at_risk_days_since_active))
    )
    cases = [
        ("churned_but_not_cancelled", (status == "churned") & (c("subscription_status") != "cancelled")),
        ("healthy_but_has_risk", (status == "healthy") & risk),
        (
            "inactive_but_recent_activity",
            (status == "inactive")
            & (c("last_active_at") >= days_before(cfg.as_of, cfg.inactive_days_threshold)),
        ),
    ]
    parts = [
        health.where(cond).select(
            "account_id", "account_name", "health_status", F.lit(name).alias("violation_type")
        )
        for name, cond in cases
    ]
    return stack_violations(*parts)


def check_waterfall(waterfall: DataFrame, cfg: RunConfig | None = None) -> DataFrame:
    """Months whose total is more than the tolerance from previous total + movements."""
    tol = cfg.waterfall_tolerance if cfg else 5000

    def z(name: str) -> Column:
        return F.coalesce(c(name), F.lit(0))

    calculated = (
        c("previous_total_mrr")
        + z("new_mrr")
        + z("expansion_mrr")
        - z("contraction_mrr")
        - z("churned_mrr")
    ).cast(MONEY)
    difference = F.abs(z("total_mrr") - c("calculated_mrr")).cast(MONEY)
    return (
        waterfall.where(c("previous_total_mrr").isNotNull())
        .withColumn("calculated_mrr", calculated)
        .withColumn("difference", difference)
        .where(c("difference") > tol)
        .select("revenue_month", "total_mrr", "calculated_mrr", "difference")
    )


def stack_violations(*frames: DataFrame) -> DataFrame:
    """UNION ALL of labelled violation sets with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- Freshness --------------------------------------------------------------

# Hours after which a table's latest load is stale enough to warn; tables
# not listed warn after 24 hours.  Every table errors after 48 hours.
FRESHNESS_WARN_HOURS = {"accounts": 6, "leads": 6, "product_events": 2}
DEFAULT_WARN_HOURS = 24
ERROR_HOURS = 48


def source_freshness(
    tables: Mapping[str, DataFrame],
    as_of: dt.datetime,
    warn_hours: Mapping[str, float] = FRESHNESS_WARN_HOURS,
    default_warn: float = DEFAULT_WARN_HOURS,
    error_after: float = ERROR_HOURS,
) -> DataFrame:
    """Per table: latest load, its age in hours at ``as_of`` and pass / warn / error.

    Each table contributes one ``max`` over its load-time column; an empty
    table has no latest load and is an error.
    """
    parts = []
    for name, df in tables.items():
        latest = df.agg(F.max("_loaded_at").alias("latest_loaded_at"))
        age = (
            F.timestamp_diff("MICROSECOND", c("latest_loaded_at"), ntz(as_of)).cast("double")
            / F.lit(3_600_000_000.0)
        )
        warn = float(warn_hours.get(name, default_warn))
        parts.append(
            latest.select(
                F.lit(name).alias("table_name"),
                "latest_loaded_at",
                age.alias("age_hours"),
            ).withColumn(
                "status",
                F.when(c("age_hours").isNull(), F.lit("error"))
                .when(c("age_hours") > error_after, F.lit("error"))
                .when(c("age_hours") > warn, F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    return stack_violations(*parts)


def rows_ranked_after_first(df: DataFrame, table: str, rank_col: str) -> DataFrame:
    """Rows whose rank is 2 or more: table_name, id, rank_value."""
    return df.where(c(rank_col) >= 2).select(
        F.lit(table).alias("table_name"), "id", c(rank_col).cast("int").alias("rank_value")
    )

