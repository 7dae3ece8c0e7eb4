import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.classify import account_segment
from ledgerline.operators.rollups import (
    contact_rollup,
    opportunity_rollup,
    recent_event_rollup,
    ticket_rollup,
)
from ledgerline.plans import accounts as acc
from ledgerline.plans import attribution as attr
from rows import CFG, raw, ts


def test_ticket_rollup_mean_over_answered(spark):
    tix = raw(spark, "tickets", [
        {"id": 1, "account_id": 7, "status": "open", "created_at": ts(2024, 1, 1, 10),
         "first_response_at": ts(2024, 1, 1, 11, 30)},
        {"id": 2, "account_id": 7, "status": "pending", "created_at": ts(2024, 1, 1, 10),
         "first_response_at": ts(2024, 1, 1, 10, 30)},
        {"id": 3, "account_id": 7, "status": "Open ", "priority": "URGENT", "created_at": ts(2024, 1, 1)},
    ])
    row = ticket_rollup(tix).first()
    assert row.total_tickets == 3 and row.avg_response_hours == 1.0
    assert row.open_tickets == 2 and row.urgent_open_tickets == 1


def test_recent_events_window_has_no_upper_bound(spark):
    users = raw(spark, "product_users", [{"id": 1, "account_id": 7}])
    events = raw(spark, "product_events", [
        {"id": 1, "user_id": 1, "occurred_at": ts(2024, 1, 10, 23, 59, 59)},
        {"id": 2, "user_id": 1, "occurred_at": ts(2024, 1, 11)},
        {"id": 3, "user_id": 1, "occurred_at": ts(2024, 2, 20)},
        {"id": 4, "user_id": 1, "occurred_at": None},
        {"id": 5, "user_id": 99, "occurred_at": ts(2024, 2, 1)},
    ])
    row = recent_event_rollup(events, users, CFG).first()
    assert row.account_id == 7 and row.events_last_30d == 2


def _health(spark, cfg, sub_status="active", open_tickets=0, response_hours=None, last_seen=None):
    accounts = raw(spark, "accounts", [{"id": 1, "name": "A"}])
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 1, "status": sub_status, "mrr": Decimal("10"), "started_at": ts(2023, 1, 1)}
    ])
    tickets = []
    for i in range(open_tickets):
        t = {"id": 100 + i, "account_id": 1, "status": "open", "created_at": ts(2024, 1, 1)}
        if response_hours is not None:
            t["first_response_at"] = ts(2024, 1, 1) + dt.timedelta(hours=response_hours)
        tickets.append(t)
    tickets = raw(spark, "tickets", tickets)
    users = raw(spark, "product_users", [{"id": 1, "account_id": 1, "last_seen_at": last_seen}])
    base = acc.account_base(accounts, subs, raw(spark, "product_companies", []), tickets,
                            raw(spark, "invoices", []), cfg)
    return acc.account_health(base, users, raw(spark, "product_events", []), cfg).first().health_status


def test_health_thresholds(spark):
    recent = ts(2024, 2, 9)
    assert _health(spark, CFG, open_tickets=3, last_seen=recent) == "healthy"
    assert _health(spark, CFG, open_tickets=4, last_seen=recent) == "at_risk"
    assert _health(spark, CFG, open_tickets=1, response_hours=24, last_seen=recent) == "healthy"
    assert _health(spark, CFG, last_seen=ts(2024, 1, 27)) == "healthy"
    assert _health(spark, CFG, sub_status="cancelled") == "churned"
    # An account with no signals at all is healthy.
    assert _health(spark, CFG) == "healthy"


def test_inactive_needs_a_looser_risk_window(spark):
    idle = ts(2023, 12, 31)
    assert _health(spark, CFG, sub_status="trialing", last_seen=idle) == "at_risk"
    loose = replace(CFG, at_risk_days_since_active=60)
    assert _health(spark, loose, sub_status="trialing", last_seen=idle) == "inactive"


def test_segments(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["2000", "1999.99", "500", "0.01", "0", "-5"]],
                               "mrr decimal(18,2)")
    got = [r.s for r in df.select(account_segment(F.col("mrr"), CFG).alias("s")).collect()]
    assert got == ["enterprise", "mid_market", "mid_market", "smb", "unmonetized", "unmonetized"]


def test_opportunity_rollup_skips_null_amounts(spark):
    opps = raw(spark, "opportunities", [
        {"id": 1, "account_id": 5, "stage": "proposal", "amount": None},
        {"id": 2, "account_id": 5, "stage": "proposal", "amount": Decimal("10")},
        {"id": 3, "account_id": 5, "stage": "Closed_Won", "amount": Decimal("40"),
         "close_date": dt.date(2024, 1, 3)},
    ])
    row = opportunity_rollup(opps).first()
    assert row.open_opportunities == 1 and row.total_won_amount == Decimal("40.00")
    assert row.last_won_date == dt.date(2024, 1, 3)


def test_primary_name_and_source_are_separate_maxima(spark):
    df = spark.createDataFrame(
        [(1, 9, "Zoe", "Ash", True, "ads"), (2, 9, "Al", "Berg", True, "web"), (3, 9, "Zz", None, True, None)],
        "contact_id long, account_id long, first_name string, last_name string, is_primary boolean,"
        " lead_source string",
    )
    row = contact_rollup(df).first()
    assert row.primary_contact_name == "Zoe Ash" and row.primary_lead_source == "web"
    assert row.total_contacts == 3


def test_one_contact_survives_among_null_emails(spark):
    contacts = raw(spark, "contacts", [
        {"id": 1, "account_id": 1, "email": None, "created_at": ts(2020, 1, 2)},
        {"id": 2, "account_id": 2, "email": None, "created_at": ts(2020, 1, 1)},
    ])
    assert [r.id for r in attr.canonical_contacts(contacts).collect()] == [2]
    assert [r.id for r in attr.canonical_contact_rows(contacts).collect()] == [2]


def test_first_touch_ignores_touch_without_last_time(spark):
    members = raw(spark, "campaign_members", [
        {"id": 1, "lead_id": 3, "campaign_id": 10, "first_touch_at": ts(2024, 1, 1), "last_touch_at": None},
        {"id": 2, "lead_id": 3, "campaign_id": 20, "first_touch_at": ts(2024, 1, 5),
         "last_touch_at": ts(2024, 1, 6)},
    ])
    assert attr.first_touch(members).first().campaign_id == 20


def test_missing_campaign_keeps_id_without_default_in_attribution(spark):
    contacts = raw(spark, "contacts", [{"id": 1, "account_id": 1, "lead_id": 5, "email": "c@x.io"}])
    leads = raw(spark, "leads", [{"id": 5, "email": "l@corp.io", "source": "ads"}])
    members = raw(spark, "campaign_members", [
        {"id": 1, "lead_id": 5, "campaign_id": 99, "first_touch_at": ts(2024, 1, 1),
         "last_touch_at": ts(2024, 1, 1)},
    ])
    row = attr.contact_attribution(contacts, leads, members, raw(spark, "campaigns", [])).first()
    assert row.first_campaign_id == 99 and row.first_campaign_name is None
    funnel = attr.lead_funnel(leads, contacts, members, raw(spark, "campaigns", []),
                              raw(spark, "opportunities", []), CFG).first()
    assert funnel.first_campaign_name == "Organic" and funnel.first_campaign_channel == "Direct"
