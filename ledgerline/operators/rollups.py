"""Per-account roll-ups of 1:N child tables.

Children are aggregated to one row per account *before* they meet the
account table, so joins never multiply rows and every aggregate runs with a
map-side partial step: a very large account costs one partial row per task,
not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.dates import days_before
from ledgerline.functions.text import clean_lower

c = F.col


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    """Per account: total, open and urgent open tickets, mean hours to first response.

    ``tickets`` are raw rows (one version per id).  The mean is an exact sum
    of microseconds divided once, so it does not depend on row order.
    """
    status = clean_lower("status")
    priority = clean_lower("priority")
    micros = F.timestamp_diff("MICROSECOND", c("created_at"), c("first_response_at"))
    return (
        tickets.where(c("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count_if(status == "open").alias("open_tickets"),
            F.count_if((status == "open") & (priority == "urgent")).alias("urgent_open_tickets"),
            F.sum(micros).alias("_resp_micros"),
            F.count(micros).alias("_resp_n"),
        )
        .select(
            "account_id",
            c("total_tickets").cast("bigint"),
            c("open_tickets").cast("bigint"),
            c("urgent_open_tickets").cast("bigint"),
            F.when(
                c("_resp_n") > 0,
                c("_resp_micros").cast("double") / c("_resp_n") / F.lit(3_600_000_000.0),
            ).alias("avg_response_hours"),
        )
    )


def invoice_rollup(invoices: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Per account: overdue (raw status exactly 'open', due before today) and zero-amount invoices."""
    today = F.to_date(as_of) if isinstance(as_of, Column) else F.lit(as_of.date())
    overdue = (c("status") == "open") & (c("due_date") < today)
    return (
        invoices.where(c("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(overdue).cast("bigint").alias("overdue_invoices"),
            F.count_if(c("amount") == 0).cast("bigint").alias("zero_amount_invoices"),
        )
    )


def user_rollup(users: DataFrame) -> DataFrame:
    """Per account: distinct users, distinct active users, latest time any user was seen.

    ``users`` holds one row per user id, so counting rows counts distinct ids
    without the row expansion a distinct aggregate needs.
    """
    return (
        users.where(c("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("id").cast("bigint").alias("total_users"),
            F.count_if(clean_lower("status") == "active").cast("bigint").alias("active_users"),
            F.max("last_seen_at").alias("last_active_at"),
        )
    )


def is_recent(cfg: RunConfig) -> Column:
    """Whether an event happened within the inactivity window before the run, or after the run."""
    cutoff = days_before(cfg.as_of, cfg.inactive_days_threshold)
    return c("occurred_at").isNotNull() & (c("occurred_at") >= cutoff)


def recent_event_rollup(events: DataFrame, users: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per account: events at or after ``as_of`` minus the inactivity window.

    Events are first counted per user (a partial aggregate absorbs even a
    user that sends a tenth of all events), then the per-user counts meet the
    users.  An account appears when any of its users has events at all.
    """
    per_user = (
        events.where(c("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_if(is_recent(cfg)).alias("_recent"))
    )
    u = users.where(c("account_id").isNotNull()).select(c("id").alias("user_id"), "account_id")
    return (
        per_user.join(u, "user_id", "inner")
        .groupBy("account_id")
        .agg(F.sum("_recent").cast("bigint").alias("events_last_30d"))
    )


def opportunity_rollup(opps: DataFrame) -> DataFrame:
    """Per account (NULL is one group), over opportunities with an amount:
    open count, total won amount (0 if none) and the last won close date."""
    stage = clean_lower("stage")
    won = stage == "closed_won"
    return (
        opps.where(c("amount").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(~stage.isin("closed_won", "closed_lost")).cast("bigint").alias(
                "open_opportunities"
            ),
            F.coalesce(F.sum(F.when(won, c("amount"))), F.lit(0)).cast("decimal(18,2)").alias(
                "total_won_amount"
            ),
            F.max(F.when(won, c("close_date"))).alias("last_won_date"),
        )
    )


def contact_rollup(attribution: DataFrame) -> DataFrame:
    """Per account (NULL is one group): distinct contacts and, among primary
    contacts, the greatest full name and the greatest lead source, each
    taken separately."""
    primary = F.coalesce(c("is_primary"), F.lit(False))
    full_name = F.concat(c("first_name"), F.lit(" "), c("last_name"))
    return attribution.groupBy("account_id").agg(
        # One attribution row per contact id, so a plain count is the distinct count.
        F.count("contact_id").cast("bigint").alias("total_contacts"),
        F.max(F.when(primary, full_name)).alias("primary_contact_name"),
        F.max(F.when(primary, c("lead_source"))).alias("primary_lead_source"),
    )
