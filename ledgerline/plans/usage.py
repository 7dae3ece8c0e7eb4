"""Product usage, payments, account-id resolution and sales performance.

Product events are by far the largest table and one integration user may
send a tenth of them.  Events are therefore always aggregated per user (and
day or month) *before* they meet the users table: the map-side partial step
turns a hot user into one row per task, and the join then moves per-user
rows, not events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import PERSONAL_MAIL_DOMAINS, RunConfig
from ledgerline.functions.dates import days_before, month_start
from ledgerline.functions.text import clean_lower
from ledgerline.operators.joins import left_join_skip_null_keys
from ledgerline.operators.ranking import first_per_group

c = F.col


def _user_accounts(users: DataFrame) -> DataFrame:
    return users.where(c("account_id").isNotNull()).select(
        c("id").alias("_u_id"), c("account_id")
    )


def events_to_accounts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with the account of their user; events of NULL or unknown users
    are dropped and ``company_id`` is ignored.

    For counting, prefer aggregating per user first (``events_per_user``):
    this row-level form ships every event through the join.
    """
    return events.join(_user_accounts(users), c("user_id") == c("_u_id"), "inner").drop("_u_id")


def events_per_user(events: DataFrame, bucket) -> DataFrame:
    """Event counts per (user, time bucket); NULL users and times dropped."""
    return (
        events.where(c("user_id").isNotNull() & c("occurred_at").isNotNull())
        .groupBy("user_id", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("_events"))
    )


def daily_account_usage(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per (account, day): events and distinct active users."""
    per_user_day = events_per_user(events, F.to_date("occurred_at"))
    joined = per_user_day.join(_user_accounts(users), c("user_id") == c("_u_id"), "inner")
    # One row per (user, day) after the first aggregate: counting rows counts users.
    return joined.groupBy("account_id", c("bucket").alias("usage_date")).agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
    )


def approx_active_users(
    events: DataFrame, users: DataFrame, sketch_rsd: float | None = None
) -> DataFrame:
    """Per (account, month): distinct users with events (within 5%) and exact events.

    By default events are first reduced to one row per (user, month) by a
    partial aggregate; counting those rows per account gives the distinct
    users exactly, with no more shuffle than a sketch would need.  With
    ``sketch_rsd`` set, users are counted with ``approx_count_distinct``
    sketches (mergeable, fixed size per group) instead -- for volumes where
    even the per-(user, month) rows are too many.  Sketches can be off by a
    user or two on small groups.
    """
    per_user_month = events_per_user(events, month_start(c("occurred_at")))
    joined = per_user_month.join(_user_accounts(users), c("user_id") == c("_u_id"), "inner")
    users_col = (
        F.count(F.lit(1)) if sketch_rsd is None else F.approx_count_distinct("user_id", sketch_rsd)
    )
    return joined.groupBy("account_id", c("bucket").alias("usage_month")).agg(
        users_col.cast("bigint").alias("approx_users"),
        F.sum("_events").cast("bigint").alias("events"),
    )


def adoption_funnel(
    users: DataFrame, events: DataFrame, companies: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Product adoption funnel over users, one row per stage.

    1. ``signed_up``: users with a sign-up time.
    2. ``activated``: of those, users with at least one event.
    3. ``engaged``: of those, users with an event in the trailing inactivity
       window before ``as_of``.
    4. ``seat_limited``: of those, users whose account has more engaged users
       than the seats of its lowest-id product company -- the expansion
       signal.
    Columns: stage_order, stage, users, pct_of_signed_up, pct_of_previous.
    """
    cutoff = days_before(cfg.as_of, cfg.inactive_days_threshold)
    per_user = (
        events.where(c("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.count_if(c("occurred_at") >= cutoff).alias("_recent"),
        )
    )
    signed = users.where(c("signed_up_at").isNotNull()).select(c("id").alias("_uid"), "account_id")
    staged = signed.join(per_user, c("_uid") == c("user_id"), "left").select(
        "_uid",
        "account_id",
        (F.coalesce(c("_events"), F.lit(0)) > 0).alias("activated"),
        (F.coalesce(c("_recent"), F.lit(0)) > 0).alias("engaged"),
    )
    seats = first_per_group(
        companies.where(c("account_id").isNotNull()), ["account_id"], [c("id").asc()]
    ).select(c("account_id").alias("_s_account"), F.coalesce(c("seat_count"), F.lit(0)).alias("_seats"))
    engaged_per_account = (
        staged.where(c("engaged") & c("account_id").isNotNull())
        .groupBy(c("account_id").alias("_e_account"))
        .agg(F.count(F.lit(1)).alias("_engaged_users"))
        .join(seats, c("_e_account") == c("_s_account"), "left")
        .where(c("_engaged_users") > F.coalesce(c("_seats"), F.lit(0)))
        .select("_e_account")
    )
    limited = staged.join(
        engaged_per_account, c("account_id") == c("_e_account"), "left"
    ).withColumn("seat_limited", c("engaged") & c("_e_account").isNotNull())
    counts = limited.agg(
        F.count(F.lit(1)).alias("signed_up"),
        F.count_if(c("activated")).alias("activated"),
        F.count_if(c("activated") & c("engaged")).alias("engaged"),
        F.count_if(c("activated") & c("seat_limited")).alias("seat_limited"),
    )
    long = counts.select(
        F.expr(
            "stack(4, 1, 'signed_up', signed_up, 2, 'activated', activated,"
            " 3, 'engaged', engaged, 4, 'seat_limited', seat_limited) as (stage_order, stage, users)"
        ),
        c("signed_up").alias("_base"),
    )
    w = Window.orderBy("stage_order")
    return long.select(
        "stage_order",
        "stage",
        c("users").cast("bigint").alias("users"),
        F.when(c("_base") > 0, c("users") / c("_base")).alias("pct_of_signed_up"),
        F.when(
            F.lag("users").over(w) > 0, c("users") / F.lag("users").over(w)
        ).alias("pct_of_previous"),
    )


def resolve_account_ids(
    events: DataFrame, companies: DataFrame, subs: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Find the account of invoices (by subscription id) and product events
    (by product company id).

    matched: the key maps to exactly one distinct account; ambiguous: to
    several (account left NULL); unmatched: to none, or the key is NULL.
    """

    def mapping(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(c("id").isNotNull() & c("account_id").isNotNull())
            .groupBy(c("id").alias(f"{prefix}_key"))
            .agg(
                F.min("account_id").alias(f"{prefix}_account"),
                F.max("account_id").alias(f"{prefix}_account_max"),
            )
        )

    def resolve(records: DataFrame, table: str, key: str, m: DataFrame, prefix: str) -> DataFrame:
        r = records.select(c("id").alias("record_id"), c(key).alias("_rkey"))
        joined = left_join_skip_null_keys(r, m, "_rkey", f"{prefix}_key")
        acc, acc_max = c(f"{prefix}_account"), c(f"{prefix}_account_max")
        status = (
            F.when(acc.isNull(), F.lit("unmatched"))
            .when(acc == acc_max, F.lit("matched"))
            .otherwise(F.lit("ambiguous"))
        )
        return joined.select(
            F.lit(table).alias("source_table"),
            "record_id",
            F.when(status == "matched", acc).alias("resolved_account_id"),
            status.alias("match_status"),
        )

    inv = resolve(invoices, "invoices", "subscription_id", mapping(subs, "_sub"), "_sub")
    ev = resolve(events, "product_events", "company_id", mapping(companies, "_co"), "_co")
    return inv.unionByName(ev)


def resolve_lead_accounts(
    leads: DataFrame,
    contacts: DataFrame,
    users: DataFrame,
    accounts: DataFrame,
    personal_domains=PERSONAL_MAIL_DOMAINS,
) -> DataFrame:
    """Find the account of each lead from its e-mail address.

    First by the exact address of a contact or product user with an account,
    else by the address's domain against the accounts' domains (personal
    mail domains never match).  Addresses and domains compare cleaned (edge
    spaces stripped, lower case).  Each map is reduced per address or
    domain first (a partial aggregate), so a shared address is one row
    however many people use it.  Output per lead: lead_id, email,
    resolved_account_id, match_status -- matched (one account), ambiguous
    (several; account left NULL) or unmatched -- and match_method ('email',
    'domain' or NULL).
    """
    def reduce_map(df: DataFrame, key: str) -> DataFrame:
        return (
            df.where(c(key).isNotNull() & c("account_id").isNotNull())
            .groupBy(key)
            .agg(F.min("account_id").alias(f"{key}_acc"), F.max("account_id").alias(f"{key}_max"))
        )

    people = contacts.select(clean_lower("email").alias("_em"), "account_id").unionByName(
        users.select(clean_lower("email").alias("_em"), "account_id")
    )
    by_email = reduce_map(people, "_em")
    by_domain = reduce_map(
        accounts.select(clean_lower("domain").alias("_dom"), c("id").alias("account_id")).where(
            ~c("_dom").isin(*personal_domains)
        ),
        "_dom",
    )
    email = clean_lower("email")
    lds = leads.select(
        c("id").alias("lead_id"),
        email.alias("email"),
        F.when(email.contains("@"), F.substring_index(email, "@", -1)).alias("_lead_dom"),
    )
    joined = left_join_skip_null_keys(lds, by_email, "email", "_em")
    joined = left_join_skip_null_keys(joined, by_domain, "_lead_dom", "_dom")
    use_email = c("_em_acc").isNotNull()
    acc = F.when(use_email, c("_em_acc")).otherwise(c("_dom_acc"))
    acc_max = F.when(use_email, c("_em_max")).otherwise(c("_dom_max"))
    status = (
        F.when(acc.isNull(), F.lit("unmatched"))
        .when(acc == acc_max, F.lit("matched"))
        .otherwise(F.lit("ambiguous"))
    )
    method = F.when(use_email, F.lit("email")).when(c("_dom_acc").isNotNull(), F.lit("domain"))
    return joined.select(
        "lead_id",
        "email",
        F.when(status == "matched", acc).alias("resolved_account_id"),
        status.alias("match_status"),
        method.alias("match_method"),
    )


def session_frequency(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per account and month: product sessions, their users and mean length.

    A session is a run of one user's events with pauses of 30 minutes at most;
    it counts in the month of its first event.  Events of one half hour always
    share a session, so they become one row before the shuffle: a user that
    sends a tenth of all events leaves at most 48 rows a day.
    """
    at = c("occurred_at")
    spells = (
        events.where(c("user_id").isNotNull() & at.isNotNull())
        .groupBy("user_id", F.to_date(at).alias("_day"), F.hour(at).alias("_hour"), (F.minute(at) >= 30).alias("_half"))
        .agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    )
    in_time = Window.partitionBy("user_id").orderBy("_first")
    pause = F.timestamp_diff("MICROSECOND", F.lag("_last").over(in_time), c("_first"))
    per_user = (
        spells.withColumn("_new", F.coalesce((pause > 30 * 60_000_000).cast("int"), F.lit(1)))
        .withColumn("_session", F.sum("_new").over(in_time))
        .groupBy("user_id", "_session")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .groupBy("user_id", month_start(c("_first")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_sessions"),
            F.sum(F.timestamp_diff("MICROSECOND", c("_first"), c("_last"))).alias("_micros"),
        )
    )
    owners = users.where(c("account_id").isNotNull()).select(c("id").alias("user_id"), "account_id")
    sessions, n_users = F.sum("_sessions"), F.count(F.lit(1))
    return per_user.join(owners, "user_id").groupBy("account_id", "month").agg(
        sessions.alias("sessions"),
        n_users.alias("users"),
        (sessions.cast("double") / n_users).alias("sessions_per_user"),
        (F.sum("_micros").cast("double") / sessions / 60_000_000.0).alias("avg_minutes"),
    )


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Per account, the failed share of its payments (``payment_row_num = 1`` only)."""
    return (
        payments.where((c("payment_row_num") == 1) & c("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.count_if(c("is_failed")).cast("bigint").alias("failed"),
        )
        .withColumn("failure_rate", c("failed").cast("double") / c("payments").cast("double"))
    )


def sales_rep_performance(
    opps: DataFrame, accounts: DataFrame, leads: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Per sales owner: open deals and pipeline, wins, losses, win rate and activity.

    Activity is what the CRM records of a rep: accounts and leads owned, and
    deals created in the trailing inactivity window.  Deals without an owner
    are left out; an owner appears if any of the three tables names them.
    """
    stage = clean_lower("stage")
    closed = stage.isin("closed_won", "closed_lost")
    recent = c("created_at") >= days_before(cfg.as_of, cfg.inactive_days_threshold)
    deals = (
        opps.where(c("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count_if(~closed).cast("bigint").alias("open_deals"),
            F.coalesce(F.sum(F.when(~closed, c("amount"))), F.lit(0))
            .cast("decimal(18,2)")
            .alias("open_pipeline"),
            F.count_if(stage == "closed_won").cast("bigint").alias("won_deals"),
            F.coalesce(F.sum(F.when(stage == "closed_won", c("amount"))), F.lit(0))
            .cast("decimal(18,2)")
            .alias("won_amount"),
            F.count_if(stage == "closed_lost").cast("bigint").alias("lost_deals"),
            F.count_if(recent).cast("bigint").alias("deals_created_recently"),
        )
    )
    owned_accounts = (
        accounts.where(c("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("accounts_owned"))
    )
    owned_leads = (
        leads.where(c("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("leads_owned"))
    )
    zero = F.lit(0).cast("bigint")
    out = deals.join(owned_accounts, "owner_id", "full").join(owned_leads, "owner_id", "full")
    decided = F.coalesce(c("won_deals"), zero) + F.coalesce(c("lost_deals"), zero)
    return out.select(
        "owner_id",
        F.coalesce(c("open_deals"), zero).alias("open_deals"),
        F.coalesce(c("open_pipeline"), F.lit(0).cast("decimal(18,2)")).alias("open_pipeline"),
        F.coalesce(c("won_deals"), zero).alias("won_deals"),
        F.coalesce(c("won_amount"), F.lit(0).cast("decimal(18,2)")).alias("won_amount"),
        F.coalesce(c("lost_deals"), zero).alias("lost_deals"),
        F.when(decided > 0, F.coalesce(c("won_deals"), zero) / decided).alias("win_rate"),
        F.coalesce(c("accounts_owned"), zero).alias("accounts_owned"),
        F.coalesce(c("leads_owned"), zero).alias("leads_owned"),
        F.coalesce(c("deals_created_recently"), zero).alias("deals_created_recently"),
    )


def daily_run_times(as_of: dt.datetime, days: int) -> list[dt.datetime]:
    """The ``days`` nightly run times ending at ``as_of``, oldest first."""
    return [as_of - dt.timedelta(days=d) for d in range(days - 1, -1, -1)]
