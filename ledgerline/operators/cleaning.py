"""Staging cleaners: one ``select`` per raw table.

Each cleaner keeps every raw row (repeats included), normalises text, adds
Boolean quality flags and drops ``_loaded_at``.  Flags and ranking keys read
the *raw* value of a column, not its cleaned form: a status delivered as
``'Past_Due '`` is output as ``past_due`` while ``is_past_due`` stays false,
because the flag tests the exact delivered value.  A NULL operand gives a
NULL flag unless a rule says otherwise.

``lower``/``upper`` strip edge Unicode spaces and change case; ``trim`` only
strips.  Tabs are kept.  Cleaners that take ``keep`` pass those raw columns
through unchanged (for example the load time, for change history).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import PERSONAL_MAIL_DOMAINS
from ledgerline.functions.classify import email_issue
from ledgerline.functions.dates import hours_between
from ledgerline.functions.text import clean_lower, clean_upper, strip_spaces
from ledgerline.operators.ranking import row_number_within

c = F.col


def _today(as_of: dt.datetime) -> Column:
    return F.lit(as_of.date())


def clean_accounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        "id",
        strip_spaces("name").alias("name"),
        clean_lower("domain").alias("domain"),
        clean_lower("industry").alias("industry"),
        "employee_count",
        clean_upper("country").alias("country"),
        "website",
        "owner_id",
        "created_at",
        c("industry").isNull().alias("is_industry_null"),
        c("website").isNull().alias("is_website_null"),
        c("owner_id").isNull().alias("is_owner_null"),
        *keep,
    )


def contact_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned contact columns without the ranks."""
    return raw.select(
        "id",
        "account_id",
        "lead_id",
        clean_lower("email").alias("email"),
        strip_spaces("first_name").alias("first_name"),
        strip_spaces("last_name").alias("last_name"),
        strip_spaces("job_title").alias("job_title"),
        "is_primary",
        "created_at",
        c("lead_id").isNull().alias("is_lead_unlinked"),
        *keep,
    )


def oldest_first() -> list[Column]:
    """Oldest ``created_at`` first (NULL last), then ascending id."""
    return [c("created_at").asc_nulls_last(), c("id").asc()]


def newest_first() -> list[Column]:
    """Newest ``created_at`` first (NULL last), then ascending id."""
    return [c("created_at").desc_nulls_last(), c("id").asc()]


def _load_order(raw: DataFrame) -> list[str]:
    """Carry the load time for the final tie-break when the input has it."""
    return ["_loaded_at"] if "_loaded_at" in raw.columns else []


def _with_load_tiebreak(order: list[Column], raw: DataFrame, newest_first: bool) -> list[Column]:
    """Versions of one record share id and often created_at; the load time orders them."""
    if "_loaded_at" not in raw.columns:
        return order
    last = c("_loaded_at").desc_nulls_last() if newest_first else c("_loaded_at").asc_nulls_last()
    return [*order, last]


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Contacts with ``primary_row_num`` per (account, primary flag) and
    ``email_row_num`` per cleaned e-mail, both oldest first."""
    base = contact_columns(raw, keep=_load_order(raw))
    order = _with_load_tiebreak(oldest_first(), raw, newest_first=False)
    ranked = row_number_within(
        base, ["account_id", "is_primary"], order, "primary_row_num"
    )
    # The cleaned e-mail is already lower-cased and stripped: it is the group key.
    # Exact re-deliveries tie on every column; the primary rank orders them
    # the same way in both ranks, so the output does not depend on chance.
    out = row_number_within(
        ranked, ["email"], [*order, c("primary_row_num").asc()], "email_row_num"
    )
    return out.drop(*_load_order(raw))


def opportunity_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned opportunity columns that do not depend on the day of the run."""
    return raw.select(
        "id",
        "account_id",
        "contact_id",
        "lead_id",
        strip_spaces("name").alias("name"),
        clean_lower("stage").alias("stage"),
        "amount",
        "close_date",
        "owner_id",
        "created_at",
        c("amount").isNull().alias("is_amount_null"),
        c("owner_id").isNull().alias("is_owner_null"),
        *keep,
    )


def clean_opportunities(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    is_open = ~c("stage").isin("closed_won", "closed_lost")
    past = (c("close_date") < _today(as_of)) & is_open
    return opportunity_columns(raw.withColumn("is_close_date_past", past), keep=["is_close_date_past"])


def clean_activities(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "contact_id",
        "opportunity_id",
        clean_lower("type").alias("type"),
        "subject",
        "occurred_at",
        "owner_id",
        c("type").isNull().alias("is_type_null"),
        c("occurred_at").isNull().alias("is_date_null"),
    )


def lead_columns(
    raw: DataFrame, personal_domains=PERSONAL_MAIL_DOMAINS, keep: Sequence[str] = ()
) -> DataFrame:
    """Cleaned lead columns and flags, without the e-mail rank.

    Keeps the raw e-mail lower-cased but unstripped in ``_email_group``.
    """
    return raw.select(
        "id",
        clean_lower("email").alias("email"),
        strip_spaces("first_name").alias("first_name"),
        strip_spaces("last_name").alias("last_name"),
        strip_spaces("company").alias("company"),
        strip_spaces("job_title").alias("job_title"),
        clean_lower("source").alias("source"),
        clean_lower("status").alias("status"),
        F.coalesce(c("lead_score"), F.lit(0)).alias("lead_score"),
        clean_upper("country").alias("country"),
        "created_at",
        "owner_id",
        email_issue(c("email"), personal_domains).alias("email_issue"),
        c("source").isNull().alias("source_null"),
        ((c("lead_score") == 0) & (F.lower(c("status")) == "sql")).alias("score_status_mismatch"),
        F.lower(c("email")).alias("_email_group"),
        *keep,
    )


def clean_leads(
    raw: DataFrame,
    personal_domains=PERSONAL_MAIL_DOMAINS,
) -> DataFrame:
    """Leads with ``email_row_num`` per lower-cased, unstripped e-mail, newest first."""
    base = lead_columns(raw, personal_domains, keep=_load_order(raw))
    order = _with_load_tiebreak(newest_first(), raw, newest_first=True)
    return row_number_within(
        base, ["_email_group"], order, "email_row_num"
    ).drop("_email_group", *_load_order(raw))


def clean_campaigns(raw: DataFrame) -> DataFrame:
    spend_pct = F.when(
        c("budget") > 0,
        F.round(c("spend_actual") * F.lit(100) / c("budget"), 1).cast("double"),
    )
    return raw.select(
        "id",
        strip_spaces("name").alias("name"),
        clean_lower("type").alias("type"),
        clean_lower("channel").alias("channel"),
        "budget",
        "spend_actual",
        "start_date",
        "end_date",
        clean_lower("status").alias("status"),
        "created_at",
        c("budget").isNull().alias("is_budget_null"),
        (c("end_date") < c("start_date")).alias("is_date_broken"),
        spend_pct.alias("spend_pct"),
    )


def clean_campaign_members(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "lead_id",
        "campaign_id",
        "first_touch_at",
        "last_touch_at",
        "responded",
        "converted",
        "created_at",
        (c("last_touch_at") < c("first_touch_at")).alias("is_touch_date_broken"),
    )


def clean_subscriptions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        "id",
        "account_id",
        clean_lower("plan").alias("plan"),
        clean_lower("status").alias("status"),
        "mrr",
        "trial_start",
        "trial_end",
        "started_at",
        "cancelled_at",
        ((c("status") == "active") & c("cancelled_at").isNotNull()).alias("is_status_conflict"),
        (c("status") == "past_due").alias("is_past_due"),
        (~c("status").isin("trialing", "cancelled") & (c("mrr") == 0)).alias("is_mrr_zero"),
        *keep,
    )


def clean_invoices(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return raw.select(
        "id",
        "subscription_id",
        "account_id",
        "amount",
        clean_lower("status").alias("status"),
        "due_date",
        "paid_at",
        ((c("status") == "open") & (c("due_date") < _today(as_of))).alias("is_overdue"),
        ((c("status") == "paid") & c("paid_at").isNull()).alias("is_paid_missing_date"),
        (c("amount") == 0).alias("is_zero_amount"),
    )


def payment_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned payment columns without the repeat rank; keeps ``_raw_status``."""
    return raw.select(
        "id",
        "invoice_id",
        "account_id",
        "amount",
        clean_upper("currency").alias("currency"),
        clean_lower("status").alias("status"),
        "paid_at",
        (c("status") == "failed").alias("is_failed"),
        c("status").alias("_raw_status"),
        *keep,
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with ``payment_row_num`` per (invoice, amount, raw status), earliest first."""
    base = payment_columns(raw, keep=_load_order(raw))
    order = _with_load_tiebreak([c("paid_at").asc_nulls_last(), c("id").asc()], raw, False)
    return row_number_within(
        base, ["invoice_id", "amount", "_raw_status"], order, "payment_row_num"
    ).drop("_raw_status", *_load_order(raw))


def clean_product_companies(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "account_id",
        strip_spaces("name").alias("name"),
        clean_lower("plan").alias("plan"),
        "seat_count",
        c("plan").isNull().alias("is_plan_null"),
        c("seat_count").isNull().alias("is_seat_null"),
        c("account_id").isNull().alias("is_account_unlinked"),
    )


def clean_product_users(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    return raw.select(
        "id",
        "account_id",
        clean_lower("email").alias("email"),
        clean_lower("role").alias("role"),
        clean_lower("status").alias("status"),
        "signed_up_at",
        "last_seen_at",
        c("signed_up_at").isNull().alias("is_signup_null"),
        c("last_seen_at").isNull().alias("is_last_seen_null"),
        F.datediff(_today(as_of), F.to_date(c("last_seen_at"))).alias("days_since_seen"),
    )


def clean_product_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid on a batch or a streaming DataFrame: a projection only."""
    return raw.select(
        "id",
        "user_id",
        "company_id",
        clean_lower("event_name").alias("event_name"),
        "properties",
        "occurred_at",
        c("occurred_at").isNull().alias("is_date_null"),
        c("properties").isNull().alias("is_properties_null"),
        *keep,
    )


def ticket_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned ticket columns without the repeat rank; keeps ``_raw_status``."""
    return raw.select(
        "id",
        "account_id",
        "contact_id",
        "subject",
        clean_lower("status").alias("status"),
        clean_lower("priority").alias("priority"),
        clean_lower("category").alias("category"),
        "created_at",
        "first_response_at",
        "solved_at",
        "agent_id",
        c("category").isNull().alias("is_category_null"),
        c("agent_id").isNull().alias("is_agent_null"),
        c("first_response_at").isNull().alias("is_no_response"),
        (c("status").isin("solved", "closed") & c("solved_at").isNull()).alias(
            "is_solved_date_missing"
        ),
        hours_between(c("created_at"), c("first_response_at")).alias("hours_to_first_response"),
        c("status").alias("_raw_status"),
        *keep,
    )


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Tickets with ``ticket_row_num`` per (account, subject, raw status), oldest first."""
    base = ticket_columns(raw, keep=_load_order(raw))
    order = _with_load_tiebreak(oldest_first(), raw, newest_first=False)
    return row_number_within(
        base, ["account_id", "subject", "_raw_status"], order, "ticket_row_num"
    ).drop("_raw_status", *_load_order(raw))


def clean_ticket_comments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "ticket_id",
        clean_lower("author_type").alias("author_type"),
        "body",
        "created_at",
        c("author_type").isNull().alias("is_author_null"),
        c("body").isNull().alias("is_body_null"),
    )
