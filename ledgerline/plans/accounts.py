"""Account models: base signals, health, and the account dimension.

Inputs are raw tables already reduced to one version per id.  Every child
table meets the accounts only after it has been rolled up to one row per
account, so all joins here are 1:1 on ``account_id`` and Spark can keep one
hash partitioning on that key through the whole chain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.classify import account_segment, health_status
from ledgerline.functions.dates import days_before, ntz
from ledgerline.functions.text import clean_lower, clean_upper, strip_spaces
from ledgerline.operators.cleaning import clean_subscriptions
from ledgerline.operators.ranking import first_per_group
from ledgerline.operators.rollups import (
    contact_rollup,
    invoice_rollup,
    opportunity_rollup,
    recent_event_rollup,
    ticket_rollup,
    user_rollup,
)
from ledgerline.sources.readers import PAYLOAD_COLUMNS

c = F.col


def consistent_subscriptions(subs: DataFrame) -> DataFrame:
    """Cleaned subscriptions without status conflicts (raw 'active' with a
    cancellation time).  A NULL conflict flag is kept."""
    return clean_subscriptions(subs).where(~F.coalesce(c("is_status_conflict"), F.lit(False)))


def account_subscription(subs: DataFrame, policy: str = "latest") -> DataFrame:
    """The subscription that describes each account.

    ``latest``: the consistent subscription with the greatest ``started_at``
    (NULL last), then the greatest id.  ``all``: every consistent
    subscription, so an account with k subscriptions gets k rows.
    """
    consistent = consistent_subscriptions(subs).where(c("account_id").isNotNull())
    if policy == "latest":
        consistent = first_per_group(
            consistent, ["account_id"], [c("started_at").desc_nulls_last(), c("id").desc()]
        )
    elif policy != "all":
        raise ValueError(f"unknown subscription policy {policy!r}")
    return consistent.select(
        c("account_id").alias("_sub_account_id"),
        c("mrr").alias("_sub_mrr"),
        c("plan").alias("product_plan"),
        c("status").alias("subscription_status"),
        "is_past_due",
        "is_mrr_zero",
        "trial_start",
        "trial_end",
        c("started_at").alias("subscription_started_at"),
        c("cancelled_at").alias("subscription_cancelled_at"),
    )


def account_seats(companies: DataFrame) -> DataFrame:
    """Seats of each account's lowest-id product company."""
    linked = companies.where(c("account_id").isNotNull())
    first = first_per_group(linked, ["account_id"], [c("id").asc()])
    return first.select(c("account_id").alias("_seat_account_id"), c("seat_count").alias("_seats"))


def account_base(
    accounts: DataFrame,
    subs: DataFrame,
    companies: DataFrame,
    tickets: DataFrame,
    invoices: DataFrame,
    cfg: RunConfig,
    now: Column | None = None,
) -> DataFrame:
    """Per account: identity, current subscription, seats, support and invoice signals.

    ``now`` replaces the run time; it may read the account's id.
    """
    acc = accounts.select(
        c("id").alias("account_id"),
        strip_spaces("name").alias("account_name"),
        clean_lower("domain").alias("domain"),
        clean_lower("industry").alias("industry"),
        clean_upper("country").alias("country"),
        "employee_count",
        "owner_id",
        c("created_at").alias("account_created_at"),
        c("industry").isNull().alias("is_industry_null"),
        c("owner_id").isNull().alias("is_owner_null"),
    )
    sub = account_subscription(subs, cfg.subscription_policy)
    seats = account_seats(companies)
    tix = ticket_rollup(tickets).withColumnRenamed("account_id", "_t_account_id")
    inv = invoice_rollup(invoices, cfg.as_of if now is None else now).withColumnRenamed("account_id", "_i_account_id")
    joined = (
        acc.join(sub, acc.account_id == sub._sub_account_id, "left")
        .join(seats, c("account_id") == c("_seat_account_id"), "left")
        .join(tix, c("account_id") == c("_t_account_id"), "left")
        .join(inv, c("account_id") == c("_i_account_id"), "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "account_id",
        "account_name",
        "domain",
        "industry",
        "country",
        "employee_count",
        "owner_id",
        "account_created_at",
        "is_industry_null",
        "is_owner_null",
        F.coalesce(c("_sub_mrr"), F.lit(0)).cast("decimal(18,2)").alias("mrr"),
        "product_plan",
        "subscription_status",
        "is_past_due",
        "is_mrr_zero",
        "trial_start",
        "trial_end",
        "subscription_started_at",
        "subscription_cancelled_at",
        F.coalesce(c("_seats"), F.lit(0)).cast("int").alias("seat_count"),
        F.coalesce(c("total_tickets"), zero).alias("total_tickets"),
        F.coalesce(c("open_tickets"), zero).alias("open_tickets"),
        F.coalesce(c("urgent_open_tickets"), zero).alias("urgent_open_tickets"),
        "avg_response_hours",
        F.coalesce(c("overdue_invoices"), zero).alias("overdue_invoices"),
        F.coalesce(c("zero_amount_invoices"), zero).alias("zero_amount_invoices"),
    )


HEALTH_COLUMNS = [
    "account_id",
    "account_name",
    "industry",
    "country",
    "mrr",
    "product_plan",
    "subscription_status",
    "is_past_due",
    "subscription_started_at",
    "subscription_cancelled_at",
    "open_tickets",
    "urgent_open_tickets",
    "avg_response_hours",
    "overdue_invoices",
    "total_users",
    "active_users",
    "last_active_at",
    "events_last_30d",
    "health_status",
]


def account_health(
    base: DataFrame, users: DataFrame, events: DataFrame, cfg: RunConfig, keep_base: bool = False
) -> DataFrame:
    """``account_base`` plus product-usage signals and ``health_status``."""
    ur = user_rollup(users).withColumnRenamed("account_id", "_u_account_id")
    er = recent_event_rollup(events, users, cfg).withColumnRenamed("account_id", "_e_account_id")
    zero = F.lit(0).cast("bigint")
    joined = (
        base.join(ur, c("account_id") == c("_u_account_id"), "left")
        .join(er, c("account_id") == c("_e_account_id"), "left")
        .withColumn("total_users", F.coalesce(c("total_users"), zero))
        .withColumn("active_users", F.coalesce(c("active_users"), zero))
        .withColumn("events_last_30d", F.coalesce(c("events_last_30d"), zero))
        .withColumn("health_status", health_status(cfg))
    )
    if keep_base:
        extra = [x for x in base.columns if x not in HEALTH_COLUMNS]
        return joined.select(*HEALTH_COLUMNS, *extra)
    return joined.select(*HEALTH_COLUMNS)


DIMENSION_COLUMNS = [
    "account_id",
    "account_name",
    "industry",
    "country",
    "mrr",
    "arr",
    "product_plan",
    "subscription_status",
    "is_past_due",
    "subscription_started_at",
    "subscription_cancelled_at",
    "account_segment",
    "total_users",
    "active_users",
    "events_last_30d",
    "last_active_at",
    "health_status",
    "urgent_open_tickets",
    "open_tickets",
    "avg_response_hours",
    "overdue_invoices",
    "total_contacts",
    "primary_contact_name",
    "primary_lead_source",
    "open_opportunities",
    "total_won_amount",
    "last_won_date",
    "updated_at",
]


def account_dimension(
    health: DataFrame, attribution: DataFrame, opps: DataFrame, cfg: RunConfig
) -> DataFrame:
    """The account dimension: health, ARR, segment, contact and opportunity roll-ups."""
    cr = contact_rollup(attribution).withColumnRenamed("account_id", "_c_account_id")
    orr = opportunity_rollup(opps).withColumnRenamed("account_id", "_o_account_id")
    zero = F.lit(0).cast("bigint")
    return (
        health.join(cr, c("account_id") == c("_c_account_id"), "left")
        .join(orr, c("account_id") == c("_o_account_id"), "left")
        .select(
            "account_id",
            "account_name",
            "industry",
            "country",
            "mrr",
            (c("mrr") * 12).cast("decimal(18,2)").alias("arr"),
            "product_plan",
            "subscription_status",
            "is_past_due",
            "subscription_started_at",
            "subscription_cancelled_at",
            account_segment(F.coalesce(c("mrr"), F.lit(0)), cfg).alias("account_segment"),
            "total_users",
            "active_users",
            "events_last_30d",
            "last_active_at",
            "health_status",
            "urgent_open_tickets",
            "open_tickets",
            "avg_response_hours",
            "overdue_invoices",
            F.coalesce(c("total_contacts"), zero).alias("total_contacts"),
            "primary_contact_name",
            "primary_lead_source",
            F.coalesce(c("open_opportunities"), zero).alias("open_opportunities"),
            F.coalesce(c("total_won_amount"), F.lit(0)).cast("decimal(18,2)").alias(
                "total_won_amount"
            ),
            "last_won_date",
            ntz(cfg.as_of).alias("updated_at"),
        )
    )


# --- Health read-outs -------------------------------------------------------


def red_flag_health(health: DataFrame, cfg: RunConfig) -> DataFrame:
    """A stricter health reading: at risk only on two or more red flags.

    Flags (a NULL test counts 0): past due, more than the open-ticket limit,
    idle past the at-risk window, slow mean response.
    """
    flags = [
        c("is_past_due"),
        c("open_tickets") > cfg.at_risk_open_tickets,
        c("last_active_at") < days_before(cfg.as_of, cfg.at_risk_days_since_active),
        c("avg_response_hours") > F.lit(float(cfg.at_risk_response_hours)),
    ]
    red_flags = sum((F.when(f, 1).otherwise(0) for f in flags), F.lit(0)).cast("int")
    status = (
        F.when(c("subscription_status") == "cancelled", F.lit("churned"))
        .when(
            (c("last_active_at") < days_before(cfg.as_of, cfg.inactive_days_threshold))
            & (c("open_tickets") == 0),
            F.lit("inactive"),
        )
        .when(red_flags >= 2, F.lit("at_risk"))
        .otherwise(F.lit("healthy"))
    )
    return health.select("account_id", red_flags.alias("red_flags"), status.alias("red_flag_status"))


def health_scorecard(health: DataFrame) -> DataFrame:
    """Accounts and total MRR per health status."""
    return health.groupBy("health_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("mrr").cast("decimal(18,2)").alias("total_mrr"),
    )


def at_risk_accounts(health: DataFrame, cfg: RunConfig) -> DataFrame:
    """At-risk accounts by MRR, with one Boolean per signal that can put them there."""
    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    return (
        health.where(c("health_status") == "at_risk")
        .select(
            "account_id",
            "account_name",
            "mrr",
            flag(c("is_past_due")).alias("past_due"),
            flag(c("urgent_open_tickets") > 0).alias("urgent_tickets"),
            flag(c("overdue_invoices") > 0).alias("overdue_invoices_flag"),
            flag(c("avg_response_hours") > F.lit(float(cfg.at_risk_response_hours))).alias(
                "slow_response"
            ),
            flag(c("open_tickets") > cfg.at_risk_open_tickets).alias("many_open_tickets"),
            flag(
                c("last_active_at") < days_before(cfg.as_of, cfg.at_risk_days_since_active)
            ).alias("idle"),
        )
        .orderBy(c("mrr").desc_nulls_last(), c("account_id").asc())
    )


def expansion_candidates(health: DataFrame, base: DataFrame) -> DataFrame:
    """Healthy accounts with more active users than paid seats."""
    seats = base.select(c("account_id").alias("_b_account_id"), "seat_count")
    return (
        health.join(seats, c("account_id") == c("_b_account_id"), "inner")
        .where((c("health_status") == "healthy") & (c("active_users") > c("seat_count")))
        .select(
            "account_id",
            "account_name",
            "mrr",
            "active_users",
            "seat_count",
            (c("active_users") - c("seat_count")).cast("bigint").alias("excess_users"),
        )
    )


def health_disagreements(health: DataFrame, red_flags: DataFrame) -> DataFrame:
    """Accounts whose model health differs from the two-red-flag reading.

    Columns: account_id, account_name, mrr, health_status, red_flag_status,
    red_flags.  Both inputs hold one row per account.
    """
    rf = red_flags.select(c("account_id").alias("_rf_account_id"), "red_flags", "red_flag_status")
    return (
        health.join(rf, c("account_id") == c("_rf_account_id"), "inner")
        .where(~c("health_status").eqNullSafe(c("red_flag_status")))
        .select("account_id", "account_name", "mrr", "health_status", "red_flag_status", "red_flags")
    )


def as_each_night_found(rows: DataFrame, nights: list, account: str = "account_id") -> DataFrame:
    """The latest version of every record loaded before each night.

    One pass finds how long each version was the latest one; it then stands
    once for every night in that time.  ``account`` becomes a struct of the
    night and the account, so the account models keep the nights apart.
    """
    ties = [c(x).asc_nulls_first() for x in rows.columns if x not in ("id", "_loaded_at", *PAYLOAD_COLUMNS)]
    versions = Window.partitionBy("id").orderBy(c("_loaded_at").asc(), *ties)
    current = F.filter(
        F.array(*map(ntz, nights)),
        lambda t: (c("_loaded_at") < t) & (c("_replaced").isNull() | (c("_replaced") >= t)),
    )
    return (
        rows.withColumn("_replaced", F.lead("_loaded_at").over(versions))
        .withColumn("night", F.explode(current))
        .withColumn(account, F.when(c(account).isNotNull(), F.struct("night", c(account).alias("id"))))
    )


def health_over_nights(raw: Mapping[str, DataFrame], cfg: RunConfig, nights: list) -> DataFrame:
    """Health status and MRR of every account as each nightly run saw it.

    Each night sees only the rows loaded before it.  Columns: account_id,
    account_name, health_status, mrr, ``_loaded_at`` (the night).
    """
    accounts = as_each_night_found(raw["accounts"], nights, "id")
    subs, companies, tickets, invoices, users = (
        as_each_night_found(raw[t], nights)
        for t in ("subscriptions", "product_companies", "tickets", "invoices", "product_users")
    )
    night = c("account_id.night")
    base = account_base(accounts, subs, companies, tickets, invoices, cfg, night)
    seen = user_rollup(users).select(c("account_id").alias("_u_account_id"), "last_active_at")
    return base.join(seen, c("account_id") == c("_u_account_id"), "left").select(
        c("account_id.id").alias("account_id"),
        "account_name",
        health_status(cfg, night).alias("health_status"),
        "mrr",
        night.alias("_loaded_at"),
    )


def health_state_tenure(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """How long accounts stay in a health state, where they go next and with how much MRR.

    ``history`` holds versions of health status and MRR per account.  Versions
    in a row with one status are one stay; a stay that still lasts is measured
    to the run time and has no next status.
    """
    in_time = Window.partitionBy("account_id").orderBy("valid_from")
    moved = ~c("health_status").eqNullSafe(F.lag("health_status").over(in_time))
    stays = (
        history.withColumn("_moved", moved.cast("int"))
        .withColumn("_stay", F.sum("_moved").over(in_time))
        .groupBy("account_id", "_stay")
        .agg(
            F.min("valid_from").alias("_from"),
            F.max_by(F.struct("health_status", "valid_to", "mrr"), "valid_from").alias("_last"),
        )
        .withColumn("to_status", F.lead("_last.health_status").over(Window.partitionBy("account_id").orderBy("_stay")))
    )
    end = F.coalesce(c("_last.valid_to"), ntz(cfg.as_of))
    days = F.timestamp_diff("MICROSECOND", c("_from"), end) / F.lit(86_400_000_000.0)
    return stays.groupBy(c("_last.health_status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("account_id").alias("accounts"),
        F.avg(days).alias("avg_days"),
        F.coalesce(F.sum("_last.mrr"), F.lit(0)).cast("decimal(18,2)").alias("mrr"),
    )
