"""Account, revenue, attribution and usage models on made-up rows, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators.cleaning import clean_payments
from ledgerline.operators.rollups import invoice_rollup, user_rollup
from ledgerline.plans import accounts, attribution, revenue, usage
from rows import AS_OF, CFG, raw, ts

HEALTH = (
    "account_id long, account_name string, mrr decimal(18,2), subscription_status string, is_past_due boolean,"
    " open_tickets long, urgent_open_tickets long, avg_response_hours double, overdue_invoices long,"
    " active_users long, last_active_at timestamp_ntz, health_status string"
)


@pytest.fixture(scope="module")
def health(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    return spark.createDataFrame([
        (1, "A", Decimal(10), "active", False, 0, 0, None, 0, 5, day(1), "healthy"),
        (2, "B", Decimal(20), "active", True, 4, 1, 25.0, 1, 5, day(14), "at_risk"),
        (3, "C", Decimal(30), "active", None, 0, 0, 24.0, 0, 1, day(15), "at_risk"),
        (4, "D", Decimal(0), "cancelled", True, 9, 0, 99.0, 0, 0, day(40), "churned"),
        (5, "E", Decimal(5), "trialing", False, 0, 0, None, 0, 2, day(31), "at_risk"),
        (6, "F", None, None, None, 5, 0, 30.0, 0, 2, None, "at_risk"),
    ], HEALTH)


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_two_red_flags_make_an_account_at_risk(health):
    assert by_first(accounts.red_flag_health(health, CFG)) == {
        1: (0, "healthy"),
        2: (3, "at_risk"),  # seen 14 days ago: not idle yet
        3: (1, "healthy"),
        4: (4, "churned"),
        5: (1, "inactive"),
        6: (2, "at_risk"),
    }


def test_scorecard_sums_accounts_and_revenue(health):
    assert by_first(accounts.health_scorecard(health)) == {
        "healthy": (1, Decimal(10)), "at_risk": (4, Decimal(55)), "churned": (1, Decimal(0)),
    }


def test_at_risk_accounts_show_the_signals_that_fired(health):
    got = [tuple(r) for r in accounts.at_risk_accounts(health, CFG).collect()]
    assert got == [
        (3, "C", Decimal(30), False, False, False, False, False, True),
        (2, "B", Decimal(20), True, True, True, True, True, False),
        (5, "E", Decimal(5), False, False, False, False, False, True),
        (6, "F", None, False, False, False, True, True, False),
    ]


def test_expansion_needs_more_active_users_than_seats(spark, health):
    seats = spark.createDataFrame([(1, 3), (2, 0), (3, 0)], "account_id long, seat_count int")
    assert [tuple(r) for r in accounts.expansion_candidates(health, seats).collect()] == [(1, "A", Decimal(10), 5, 3, 2)]
    enough = spark.createDataFrame([(1, 5)], "account_id long, seat_count int")
    assert accounts.expansion_candidates(health, enough).count() == 0


def test_one_valid_lead_per_address(spark):
    leads = raw(spark, "leads", [
        {"id": 1, "email": "a@corp.io", "created_at": ts(2024, 1, 1)},
        {"id": 2, "email": "A@corp.io", "created_at": ts(2024, 1, 2)},
        {"id": 3, "email": "b@gmail.com", "created_at": ts(2024, 1, 2)},
        {"id": 4, "email": None, "created_at": ts(2024, 1, 2)},
    ])
    assert [r.id for r in attribution.canonical_leads(leads).collect()] == [2]


def test_account_of_a_lead_is_that_of_its_oldest_contact(spark):
    contacts = raw(spark, "contacts", [
        {"id": 3, "lead_id": 5, "account_id": 8, "created_at": ts(2024, 1, 2)},
        {"id": 4, "lead_id": 5, "account_id": 7, "created_at": ts(2024, 1, 1)},
        {"id": 5, "lead_id": None, "account_id": 9, "created_at": ts(2024, 1, 1)},
    ])
    assert by_first(attribution.lead_account_link(contacts)) == {5: (7,)}


def test_users_are_rolled_up_per_account(spark):
    users = raw(spark, "product_users", [
        {"id": 1, "account_id": 7, "status": " Active", "last_seen_at": ts(2024, 1, 1)},
        {"id": 2, "account_id": 7, "status": "churned", "last_seen_at": ts(2024, 1, 5)},
        {"id": 3, "account_id": None, "status": "active"},
    ])
    assert by_first(user_rollup(users)) == {7: (2, 1, ts(2024, 1, 5))}


def test_conflicting_subscriptions_are_dropped_by_their_exact_status(spark):
    ended = {"cancelled_at": ts(2024, 1, 1)}
    subs = [{"id": 1, "status": "active", **ended}, {"id": 2, "status": " active", **ended}, {"id": 3, "status": None, **ended},
            {"id": 4, "status": "active"}, {"id": 5, "status": "ACTIVE", **ended}]
    kept = accounts.consistent_subscriptions(raw(spark, "subscriptions", subs))
    assert {r.id for r in kept.collect()} == {2, 3, 4, 5}


def test_invoices_count_as_overdue_from_the_day_after(spark):
    due = lambda n: AS_OF.date() + dt.timedelta(days=n)
    invoices = raw(spark, "invoices", [
        {"id": 1, "account_id": 7, "status": "open", "due_date": due(-1), "amount": Decimal(0)},
        {"id": 2, "account_id": 7, "status": "open", "due_date": due(0), "amount": Decimal(0)},
        {"id": 3, "account_id": 7, "status": "Open", "due_date": due(-9), "amount": Decimal(4)},
        {"id": 4, "account_id": 8, "status": "open", "due_date": None, "amount": None},
        {"id": 5, "account_id": None, "status": "open", "due_date": due(-1)},
    ])
    assert by_first(invoice_rollup(invoices, AS_OF)) == {7: (1, 2), 8: (0, 0)}


def test_account_dimension(spark):
    subs = [{"id": i, "account_id": i, "status": "active", "mrr": Decimal(m), "started_at": ts(2023, 1, 1)}
            for i, m in ((1, "2000"), (2, "1999.99"), (3, "499.99"), (4, "0"))]
    base = accounts.account_base(
        raw(spark, "accounts", [{"id": i, "name": f" A{i} "} for i in range(1, 6)]),
        raw(spark, "subscriptions", subs),
        *(raw(spark, t, []) for t in ("product_companies", "tickets", "invoices")),
        CFG,
    )
    users, events = raw(spark, "product_users", []), raw(spark, "product_events", [])
    contacts = raw(spark, "contacts", [
        {"id": 1, "account_id": 1, "is_primary": True, "first_name": "Zoe", "last_name": None, "email": "z@corp.io", "lead_id": 8},
        {"id": 2, "account_id": 1, "is_primary": True, "first_name": "Bo", "last_name": "Li", "email": "b@corp.io"},
        {"id": 3, "account_id": 1, "is_primary": False, "first_name": "Xi", "last_name": "Xu", "email": "x@corp.io"},
    ])
    leads = raw(spark, "leads", [{"id": 8, "email": "z@corp.io", "source": "Web", "created_at": ts(2023, 1, 1)}])
    touches = attribution.contact_attribution(contacts, leads, raw(spark, "campaign_members", []), raw(spark, "campaigns", []))
    won = {"account_id": 1, "stage": "Closed_Won"}
    opps = raw(spark, "opportunities", [
        {"id": 1, **won, "amount": Decimal(5), "close_date": dt.date(2024, 1, 2)},
        {"id": 2, **won, "amount": Decimal(6), "close_date": dt.date(2023, 1, 2)},
        {"id": 3, **won, "amount": None, "close_date": dt.date(2024, 2, 2)},
        {"id": 4, "account_id": 1, "stage": "proposal", "amount": Decimal(1)},
        {"id": 5, "account_id": 1, "stage": None, "amount": Decimal(1)},
        {"id": 6, "account_id": 2, "stage": "closed_lost", "amount": Decimal(1)},
    ])
    dim = accounts.account_dimension(accounts.account_health(base, users, events, CFG), touches, opps, CFG)
    got = {r.account_id: r for r in dim.collect()}
    assert [got[i].account_segment for i in range(1, 6)] == ["enterprise", "mid_market", "smb", "unmonetized", "unmonetized"]
    one = got[1]
    assert (one.account_name, one.arr, one.updated_at) == ("A1", Decimal(24000), AS_OF)
    # Greatest full name and greatest source of the primary contacts, each by itself.
    assert (one.total_contacts, one.primary_contact_name, one.primary_lead_source) == (3, "Bo Li", "web")
    assert (one.open_opportunities, one.total_won_amount, one.last_won_date) == (1, Decimal(11), dt.date(2024, 1, 2))
    five = got[5]
    assert (five.mrr, five.total_contacts, five.open_opportunities, five.total_won_amount, five.last_won_date) == (0, 0, 0, 0, None)


def test_campaign_touches(spark):
    campaigns = raw(spark, "campaigns", [{"id": 1, "name": " Spring ", "budget": Decimal(50)}, {"id": 2, "name": "Empty"}])
    members = raw(spark, "campaign_members", [
        {"id": 10, "campaign_id": 1, "lead_id": 5, "first_touch_at": ts(2024, 1, 3), "last_touch_at": ts(2024, 1, 2)},
        {"id": 11, "campaign_id": 1, "lead_id": 99},
        {"id": 12, "campaign_id": 1, "lead_id": None},
        {"id": 13, "campaign_id": 77, "lead_id": 5},
        {"id": 14, "campaign_id": None, "lead_id": 5},
    ])
    leads = raw(spark, "leads", [{"id": 5, "email": "a@gmail.com", "owner_id": 3}])
    got = [(r.campaign_id, r.campaign_name, r.campaign_budget, r.campaign_member_id, r.is_touch_date_broken, r.lead_id, r.email_issue)
           for r in attribution.campaign_touches(campaigns, members, leads).collect()]
    assert sorted(got, key=str) == [
        (1, "Spring", Decimal(50), 10, True, 5, "personal_domain"),
        (1, "Spring", Decimal(50), 11, None, None, None),
        (1, "Spring", Decimal(50), 12, None, None, None),
        (2, "Empty", None, None, None, None, None),
    ]


def test_channel_conversion_counts_leads_once(spark):
    funnel = spark.createDataFrame(
        [("paid", 1, "won"), ("paid", 1, "lost"), ("paid", 2, "lead"), ("Direct", 3, "mql"), ("Direct", None, "won")],
        "first_campaign_channel string, lead_id long, funnel_stage string",
    )
    assert by_first(attribution.channel_conversion(funnel)) == {"paid": (2, 1, 0.5), "Direct": (1, 0, 0.0)}


def test_revenue_trend(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    movements = spark.createDataFrame([(jan, Decimal(5)), (jan, None), (feb, Decimal(7))], "revenue_month date, mrr decimal(18,2)")
    assert by_first(revenue.mrr_trend(movements)) == {jan: (Decimal(5), 2), feb: (Decimal(7), 1)}


def test_accounts_of_invoices_and_events(spark):
    subs = raw(spark, "subscriptions", [{"id": 1, "account_id": 7}, {"id": 2, "account_id": 7}, {"id": 2, "account_id": 8}, {"id": 3}])
    companies = raw(spark, "product_companies", [{"id": 1, "account_id": 9}])
    invoices = raw(spark, "invoices", [{"id": 10 + i, "subscription_id": s} for i, s in enumerate((1, 2, 3, 4, None))])
    events = raw(spark, "product_events", [{"id": 20, "company_id": 1}, {"id": 21, "company_id": 2}])
    found = usage.resolve_account_ids(events, companies, subs, invoices).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {
        ("invoices", 10): (7, "matched"),
        ("invoices", 11): (None, "ambiguous"),
        ("invoices", 12): (None, "unmatched"),
        ("invoices", 13): (None, "unmatched"),
        ("invoices", 14): (None, "unmatched"),
        ("product_events", 20): (9, "matched"),
        ("product_events", 21): (None, "unmatched"),
    }


def test_repeated_payments_do_not_count_as_failures(spark):
    pay = lambda i, invoice, status, account=7: {
        "id": i, "invoice_id": invoice, "account_id": account, "amount": Decimal(5), "status": status, "paid_at": ts(2024, 1, i),
    }
    payments = [pay(1, 1, "failed"), pay(2, 1, "failed"), pay(3, 1, "succeeded"), pay(4, 2, "Failed"), pay(5, 3, "failed", None)]
    assert by_first(usage.payment_failure_rate(clean_payments(raw(spark, "payments", payments)))) == {7: (3, 1, 1 / 3)}
