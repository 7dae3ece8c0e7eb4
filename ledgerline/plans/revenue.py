"""Recurring-revenue models: movements, monthly waterfall, trend, bridge and
cohort retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.classify import mrr_type
from ledgerline.functions.dates import month_start, ntz
from ledgerline.operators.joins import left_join_skip_null_keys
from ledgerline.operators.ranking import lag_within
from ledgerline.plans.accounts import consistent_subscriptions

c = F.col
MONEY = "decimal(18,2)"

MONTH_TOTALS = [
    "total_mrr_that_month",
    "new_mrr_that_month",
    "expansion_mrr_that_month",
    "contraction_mrr_that_month",
    "churned_mrr_that_month",
]

REVENUE_COLUMNS = [
    "revenue_month",
    "account_id",
    "account_name",
    "account_segment",
    "plan",
    "status",
    "mrr",
    "arr",
    "mrr_type",
    "prev_mrr",
    "mrr_change",
    *MONTH_TOTALS,
    "updated_at",
]


def subscription_movements(
    subs: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """One row per consistent subscription in its start month, typed against
    the account's previous subscription (by ``started_at``, NULL last, then id).

    Subscriptions without an account form one group, as the lag sees them;
    the lag is a rank-and-join so that group never sits on one task.
    """
    order = [c("started_at").asc_nulls_last(), c("id").asc()]
    consistent = consistent_subscriptions(subs).select(
        "id", "account_id", "plan", "status", "mrr", "started_at"
    )
    with_prev = lag_within(
        consistent, ["account_id"], order, "mrr", "prev_mrr"
    )
    rows = with_prev.select(
        F.coalesce(month_start(c("started_at")), F.lit(cfg.today)).alias("revenue_month"),
        "account_id",
        "plan",
        "status",
        "mrr",
        "prev_mrr",
    )
    return rows.select(
        "revenue_month",
        "account_id",
        "plan",
        "status",
        "mrr",
        (c("mrr") * 12).cast(MONEY).alias("arr"),
        mrr_type(c("status"), c("mrr"), c("prev_mrr")).alias("mrr_type"),
        "prev_mrr",
        (c("mrr") - F.coalesce(c("prev_mrr"), F.lit(0))).cast(MONEY).alias("mrr_change"),
    )


def month_totals(movements: DataFrame) -> DataFrame:
    """Per revenue month: total MRR and the MRR of each movement type.

    Rows of another type add 0; a total is NULL only if every row adds NULL.
    """
    t = c("mrr_type")
    zero = F.lit(0)
    return movements.groupBy("revenue_month").agg(
        F.sum("mrr").cast(MONEY).alias("total_mrr_that_month"),
        F.sum(F.when(t == "new", c("mrr")).otherwise(zero)).cast(MONEY).alias("new_mrr_that_month"),
        F.sum(F.when(t == "expansion", c("mrr") - c("prev_mrr")).otherwise(zero))
        .cast(MONEY)
        .alias("expansion_mrr_that_month"),
        F.sum(F.when(t == "contraction", c("prev_mrr") - c("mrr")).otherwise(zero))
        .cast(MONEY)
        .alias("contraction_mrr_that_month"),
        F.sum(F.when(t == "churned", c("prev_mrr")).otherwise(zero))
        .cast(MONEY)
        .alias("churned_mrr_that_month"),
    )


def movements_with_totals(subs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Subscription movements with the totals of their month.

    Month totals are a ``groupBy`` joined back by broadcast (one row per
    month), not a window over a whole month in one task.
    """
    moves = subscription_movements(subs, cfg)
    totals = month_totals(moves).withColumnRenamed("revenue_month", "_tm")
    # One row per month: small by construction.
    return moves.join(F.broadcast(totals), c("revenue_month") == c("_tm"), "left").drop("_tm")


def revenue_movements(
    subs: DataFrame, dimension: DataFrame, cfg: RunConfig
) -> DataFrame:
    """The revenue fact: movements with month totals and account labels."""
    labels = dimension.select(
        c("account_id").alias("_l_account_id"), "account_name", "account_segment"
    )
    labelled = left_join_skip_null_keys(movements_with_totals(subs, cfg), labels, "account_id", "_l_account_id")
    return labelled.withColumn("updated_at", ntz(cfg.as_of)).select(*REVENUE_COLUMNS)


def monthly_waterfall(revenue: DataFrame) -> DataFrame:
    """One row per revenue month with its totals and the previous month's total.

    The previous month is the latest earlier month present; gaps are not
    filled.  The window runs over one row per month.
    """
    per_month = revenue.groupBy("revenue_month").agg(
        F.max("total_mrr_that_month").alias("total_mrr"),
        F.max("new_mrr_that_month").alias("new_mrr"),
        F.max("expansion_mrr_that_month").alias("expansion_mrr"),
        F.max("contraction_mrr_that_month").alias("contraction_mrr"),
        F.max("churned_mrr_that_month").alias("churned_mrr"),
    )
    w = Window.orderBy("revenue_month")
    return per_month.withColumn("previous_total_mrr", F.lag("total_mrr").over(w))


def mrr_trend(revenue: DataFrame) -> DataFrame:
    """Total MRR and subscription rows per revenue month."""
    return revenue.groupBy("revenue_month").agg(
        F.sum("mrr").cast(MONEY).alias("mrr"),
        F.count(F.lit(1)).cast("bigint").alias("subscriptions"),
    )


def running_at(t: dt.datetime):
    """Condition: a subscription is running at time ``t``."""
    at = ntz(t)
    return (c("started_at") <= at) & (c("cancelled_at").isNull() | (c("cancelled_at") > at))


def mrr_bridge(subs: DataFrame, prior: dt.datetime, current: dt.datetime) -> DataFrame:
    """Signed MRR change per account between two times.

    An account's MRR at T is the sum of MRR (NULL as 0) of its consistent
    subscriptions running at T.  Movement: new (nothing ran at ``prior``),
    churned (nothing runs at ``current``), else expansion, contraction or
    none by the sign of the change.  The changes sum to the change in total.
    """
    mrr = F.coalesce(c("mrr"), F.lit(0))
    at_prior = running_at(prior)
    at_current = running_at(current)
    per_account = (
        consistent_subscriptions(subs)
        .where(c("account_id").isNotNull() & (at_prior | at_current))
        .groupBy("account_id")
        .agg(
            F.sum(F.when(at_prior, mrr).otherwise(0)).cast(MONEY).alias("prior_mrr"),
            F.sum(F.when(at_current, mrr).otherwise(0)).cast(MONEY).alias("current_mrr"),
            F.max(at_prior.cast("int")).alias("_ran_prior"),
            F.max(at_current.cast("int")).alias("_ran_current"),
        )
    )
    return _with_movement(per_account).drop("_ran_prior", "_ran_current")


def _with_movement(per_account: DataFrame) -> DataFrame:
    """Add the signed change in MRR and its movement."""
    change = (c("current_mrr") - c("prior_mrr")).cast(MONEY)
    movement = (
        F.when(c("_ran_prior") == 0, F.lit("new"))
        .when(c("_ran_current") == 0, F.lit("churned"))
        .when(change > 0, F.lit("expansion"))
        .when(change < 0, F.lit("contraction"))
        .otherwise(F.lit("none"))
    )
    return per_account.withColumn("mrr_change", change).withColumn("movement", movement)


def mrr_at_starts(subs: DataFrame, unit: str, last: dt.date) -> DataFrame:
    """MRR of each account at every start of a ``unit`` (week or month) up to ``last``.

    One row per account and start at which a consistent subscription runs:
    account_id, start_date, mrr.  The sums are taken where subscriptions begin or
    end and then expanded over the starts between, so no task holds those.
    """
    step = F.expr(f"INTERVAL 1 {unit}")

    def start_of(time: Column) -> Column:
        return F.trunc(F.to_date(time), unit)

    started, cancelled = start_of(c("started_at")), start_of(c("cancelled_at"))
    first = F.when(started.cast("timestamp_ntz") == c("started_at"), started).otherwise(started + step)
    final = F.when(cancelled.cast("timestamp_ntz") == c("cancelled_at"), cancelled - step).otherwise(cancelled)
    mrr = F.coalesce(c("mrr"), F.lit(0))
    periods = (
        consistent_subscriptions(subs)
        .where(c("account_id").isNotNull())
        .select(
            "account_id",
            mrr.alias("mrr"),
            first.cast("date").alias("_first"),
            F.least(final.cast("date"), F.lit(last)).alias("_final"),
        )
        .where(c("_first") <= c("_final"))
    )
    begun = periods.select("account_id", c("_first").alias("_at"), "mrr", F.lit(1).alias("_runs"))
    ended = periods.select(
        "account_id", (c("_final") + step).cast("date").alias("_at"), (-c("mrr")).alias("mrr"), F.lit(-1).alias("_runs")
    )
    # A fixed number of parts: Spark would merge these few rows into one part, which then expands.
    parts = int(subs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("account_id").orderBy("_at")
    starts = F.sequence("_at", (c("_next") - step).cast("date"), step)
    return (
        begun.unionByName(ended)
        .repartition(parts, "account_id")
        .groupBy("account_id", "_at")
        .agg(F.sum("mrr").alias("mrr"), F.sum("_runs").alias("_runs"))
        .select(
            "account_id",
            "_at",
            F.lead("_at").over(in_order).alias("_next"),
            F.sum("mrr").over(in_order).cast(MONEY).alias("mrr"),
            F.sum("_runs").over(in_order).alias("_runs"),
        )
        .where("_runs > 0")
        .select("account_id", F.explode(starts).alias("start_date"), "mrr")
    )


def monthly_churn(subs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Account churn and a balanced MRR waterfall for every complete month.

    Each month compares the accounts running at its first instant with those
    running at the next month's, as :func:`mrr_bridge` does, so a month ends
    with the MRR that the next one starts with.
    """
    end = cfg.today.replace(day=1)
    at = mrr_at_starts(subs, "month", end)
    none = F.lit(0).cast(MONEY)
    opening = at.where(c("start_date") < F.lit(end)).select(
        "account_id", c("start_date").alias("month"), c("mrr").alias("prior_mrr"), none.alias("current_mrr"),
        F.lit(1).alias("_ran_prior"), F.lit(0).alias("_ran_current"),
    )
    closing = at.select(
        "account_id", F.add_months("start_date", -1).alias("month"), none.alias("prior_mrr"),
        c("mrr").alias("current_mrr"), F.lit(0).alias("_ran_prior"), F.lit(1).alias("_ran_current"),
    )
    both = opening.unionByName(closing).groupBy("account_id", "month").agg(
        *(F.sum(x).cast(MONEY).alias(x) for x in ("prior_mrr", "current_mrr")),
        *(F.max(x).alias(x) for x in ("_ran_prior", "_ran_current")),
    )

    def moved(kind: str, sign: int) -> Column:
        change = F.sum(F.when(c("movement") == kind, c("mrr_change") * sign).otherwise(0))
        return change.cast(MONEY).alias(f"{kind}_mrr")

    churned = F.count_if(c("movement") == "churned")
    running = F.sum("_ran_prior")
    return _with_movement(both).groupBy("month").agg(
        running.alias("accounts_at_start"),
        churned.alias("churned_accounts"),
        F.try_divide(churned.cast("double"), running.cast("double")).alias("churn_rate"),
        F.sum("prior_mrr").cast(MONEY).alias("mrr_at_start"),
        moved("new", 1),
        moved("expansion", 1),
        moved("contraction", -1),
        moved("churned", -1),
        F.sum("current_mrr").cast(MONEY).alias("mrr_at_end"),
    )


def cohort_retention(accounts: DataFrame, subs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Monthly account retention by sign-up cohort.

    Cohort: the month an account was created.  An account is retained in a
    month when one of its consistent, non-trial subscriptions runs at the end
    of that month (or at ``as_of`` for the current month).  One row per
    (cohort_month, months_since_signup) from 0 to the current month:
    cohort_accounts, retained_accounts and retention_rate.  Each
    subscription expands only over the months it runs.
    """
    as_of = ntz(cfg.as_of)
    as_of_month = F.lit(cfg.today.replace(day=1))
    cohorts = accounts.where(c("created_at").isNotNull()).select(
        c("id").alias("account_id"), month_start(c("created_at")).alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_accounts")
    )
    paying = consistent_subscriptions(subs).where(
        c("account_id").isNotNull()
        & c("started_at").isNotNull()
        & (c("started_at") <= as_of)
        & ~F.coalesce(c("status"), F.lit("")).isin("trialing")
    )
    first_month = month_start(c("started_at"))
    last_month = F.greatest(
        first_month, month_start(F.least(F.coalesce(c("cancelled_at"), as_of), as_of))
    )
    months = paying.select(
        "account_id",
        "started_at",
        "cancelled_at",
        F.explode(
            F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    month_end = F.least(
        F.to_timestamp_ntz(F.date_format(F.add_months(c("month"), 1), "yyyy-MM-dd")), as_of
    )
    active = months.where(
        (c("started_at") < month_end) & (c("cancelled_at").isNull() | (c("cancelled_at") >= month_end))
    ).select("account_id", "month").distinct()
    retained = (
        active.join(cohorts, "account_id", "inner")
        .where(c("month") >= c("cohort_month"))
        .withColumn(
            "months_since_signup",
            F.months_between(c("month"), c("cohort_month")).cast("int"),
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).cast("bigint").alias("retained_accounts"))
    )
    grid = cohort_sizes.select(
        "cohort_month",
        "cohort_accounts",
        F.explode(
            F.sequence(
                F.lit(0),
                F.greatest(F.months_between(as_of_month, c("cohort_month")).cast("int"), F.lit(0)),
            )
        ).alias("months_since_signup"),
    )
    out = grid.join(retained, ["cohort_month", "months_since_signup"], "left").withColumn(
        "retained_accounts", F.coalesce(c("retained_accounts"), F.lit(0).cast("bigint"))
    )
    return out.withColumn(
        "retention_rate", c("retained_accounts").cast("double") / c("cohort_accounts").cast("double")
    ).select(
        "cohort_month", "months_since_signup", "cohort_accounts", "retained_accounts", "retention_rate"
    )
