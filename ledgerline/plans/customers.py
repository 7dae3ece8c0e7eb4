"""Customer reports that join billing, payments, product use and support."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.text import clean_lower
from ledgerline.plans.revenue import MONEY, mrr_at_starts

c = F.col


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def account_billing_status(
    accounts: DataFrame, invoices: DataFrame, payments: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Whether each account is paid up: money invoiced, received, outstanding and overdue.

    A successful payment belongs to the invoice it names.  Equal payments of
    one invoice are one charge taken repeatedly: one counts as received, the
    others as ``double_charged``.  What an invoice marked paid still lacks is
    ``unconfirmed``, not outstanding.  Draft and void invoices do not count.
    """
    amount = F.coalesce(c("amount"), F.lit(0))
    charges = (
        payments.where((clean_lower("status") == "succeeded") & c("invoice_id").isNotNull())
        .groupBy("invoice_id", amount.alias("_charge"))
        .agg(F.count(F.lit(1)).alias("_times"))
        .groupBy("invoice_id")
        .agg(
            F.sum("_charge").cast(MONEY).alias("_received"),
            F.sum(c("_charge") * (c("_times") - 1)).cast(MONEY).alias("_double"),
        )
    )
    status = clean_lower("status")
    received = F.coalesce(c("_received"), F.lit(0))
    missing = F.greatest(amount - received, F.lit(0).cast(MONEY))
    paid = status == "paid"
    per_account = (
        invoices.where(c("account_id").isNotNull() & status.isin("open", "paid", "uncollectible"))
        .join(charges, c("id") == c("invoice_id"), "left")
        .groupBy(c("account_id").alias("_account_id"))
        .agg(
            _sum_or_zero(amount).alias("invoiced"),
            _sum_or_zero(received).alias("received"),
            _sum_or_zero(c("_double")).alias("double_charged"),
            _sum_or_zero(F.when(~paid, missing)).alias("outstanding"),
            _sum_or_zero(F.when(~paid & (c("due_date") < F.lit(cfg.today)), missing)).alias("overdue"),
            _sum_or_zero(F.when(paid, missing)).alias("unconfirmed"),
        )
    )
    sums = ["invoiced", "received", "double_charged", "outstanding", "overdue", "unconfirmed"]
    return (
        accounts.select(c("id").alias("account_id"))
        .join(per_account, c("account_id") == c("_account_id"), "left")
        .select("account_id", *(F.coalesce(c(x), F.lit(0)).cast(MONEY).alias(x) for x in sums))
        .withColumn("is_paid_up", c("overdue") == 0)
    )


def weekly_account_report(
    subs: DataFrame, payments: DataFrame, events: DataFrame, users: DataFrame, tickets: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Each account's week: MRR at its end, money received, product use and new tickets.

    Weeks run from Monday; the last one is the last complete week of the run.
    Accounts that no table of accounts lists appear too.  A week without any
    of these has no row.
    """
    end = cfg.today - dt.timedelta(days=cfg.today.weekday())

    def week(time: str) -> Column:
        return F.trunc(F.to_date(time), "week").alias("week_start")

    mrr = mrr_at_starts(subs, "week", end).select(
        "account_id", F.date_sub("start_date", 7).alias("week_start"), "mrr"
    )
    received = (
        payments.where(clean_lower("status") == "succeeded")
        .groupBy("account_id", week("paid_at"))
        .agg(_sum_or_zero(c("amount")).alias("received"))
    )
    # Counted per user first, so a very busy user is one row per task and week.
    per_user = events.where(c("user_id").isNotNull()).groupBy("user_id", week("occurred_at")).agg(
        F.count(F.lit(1)).alias("_events")
    )
    used = (
        per_user.join(users.select(c("id").alias("user_id"), "account_id"), "user_id")
        .groupBy("account_id", "week_start")
        .agg(F.sum("_events").alias("events"), F.count(F.lit(1)).alias("active_users"))
    )
    asked = tickets.groupBy("account_id", week("created_at")).agg(F.count(F.lit(1)).alias("tickets"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [mrr, received, used, asked])
    return (
        parts.where(c("account_id").isNotNull() & (c("week_start") < F.lit(end)))
        .groupBy("account_id", "week_start")
        .agg(
            _sum_or_zero(c("mrr")).alias("mrr"),
            _sum_or_zero(c("received")).alias("received"),
            *(F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in ("events", "active_users", "tickets")),
        )
    )
