"""Declared schemas of the raw source tables.

Identifiers are bigint, times are timestamps without zone, money is
decimal(18,2), dates are dates, flags are booleans and a few counts are int;
everything else is text.  Every raw table carries ``_loaded_at``, the time
the loader wrote the row.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

_TYPES = {
    "id": T.LongType(),
    "ts": TS,
    "money": MONEY,
    "date": T.DateType(),
    "bool": T.BooleanType(),
    "int": T.IntegerType(),
    "str": T.StringType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    fields.append(T.StructField("_loaded_at", TS, True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        "id id, name str, domain str, industry str, employee_count int, country str,"
        " website str, owner_id id, created_at ts"
    ),
    "contacts": _schema(
        "id id, account_id id, lead_id id, email str, first_name str, last_name str,"
        " job_title str, is_primary bool, created_at ts"
    ),
    "leads": _schema(
        "id id, email str, first_name str, last_name str, company str, job_title str,"
        " source str, status str, lead_score int, country str, created_at ts, owner_id id"
    ),
    "campaigns": _schema(
        "id id, name str, type str, channel str, budget money, spend_actual money,"
        " start_date date, end_date date, status str, created_at ts"
    ),
    "campaign_members": _schema(
        "id id, lead_id id, campaign_id id, first_touch_at ts, last_touch_at ts,"
        " responded bool, converted bool, created_at ts"
    ),
    "opportunities": _schema(
        "id id, account_id id, contact_id id, lead_id id, name str, stage str,"
        " amount money, close_date date, owner_id id, created_at ts"
    ),
    "subscriptions": _schema(
        "id id, account_id id, plan str, status str, mrr money, trial_start date,"
        " trial_end date, started_at ts, cancelled_at ts"
    ),
    "invoices": _schema(
        "id id, subscription_id id, account_id id, amount money, status str,"
        " due_date date, paid_at ts"
    ),
    "product_companies": _schema(
        "id id, account_id id, name str, plan str, seat_count int"
    ),
    "product_users": _schema(
        "id id, account_id id, email str, role str, status str, signed_up_at ts,"
        " last_seen_at ts"
    ),
    "product_events": _schema(
        "id id, user_id id, company_id id, event_name str, properties str, occurred_at ts"
    ),
    "tickets": _schema(
        "id id, account_id id, contact_id id, subject str, status str, priority str,"
        " category str, created_at ts, first_response_at ts, solved_at ts, agent_id id"
    ),
    # Tables that are staged when a deployment has them.
    "activities": _schema(
        "id id, contact_id id, opportunity_id id, type str, subject str,"
        " occurred_at ts, owner_id id"
    ),
    "payments": _schema(
        "id id, invoice_id id, account_id id, amount money, currency str, status str,"
        " paid_at ts"
    ),
    "ticket_comments": _schema(
        "id id, ticket_id id, author_type str, body str, created_at ts"
    ),
}

# The twelve tables every deployment lands.
CORE_TABLES = (
    "accounts",
    "contacts",
    "leads",
    "campaigns",
    "campaign_members",
    "opportunities",
    "subscriptions",
    "invoices",
    "product_companies",
    "product_users",
    "product_events",
    "tickets",
)


def data_columns(table: str) -> list[str]:
    """Declared columns of a raw table without the load time."""
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name != "_loaded_at"]
