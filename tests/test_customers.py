"""Customer reports on small made-up tables with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal as D

from ledgerline.jobs import models
from ledgerline.plans import customers, revenue, usage
from ledgerline.plans.accounts import health_over_nights, health_state_tenure
from rows import CFG, raw, ts


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_billing_status(spark):
    day = dt.date
    invoices = raw(spark, "invoices", [
        {"id": 1, "account_id": 7, "amount": D(100), "status": "paid", "due_date": day(2024, 1, 1)},
        {"id": 2, "account_id": 7, "amount": D(50), "status": " Open", "due_date": day(2024, 2, 9)},
        {"id": 3, "account_id": 7, "amount": D(30), "status": "open", "due_date": day(2024, 2, 10)},
        {"id": 4, "account_id": 7, "amount": D(99), "status": "void", "due_date": day(2024, 1, 1)},
        {"id": 5, "account_id": 7, "amount": D(10), "status": "paid", "due_date": None},
        {"id": 6, "account_id": 8, "amount": None, "status": "open", "due_date": day(2024, 1, 1)},
    ])
    payments = raw(spark, "payments", [
        {"id": 1, "invoice_id": 1, "account_id": 9, "amount": D(60), "status": "succeeded"},
        {"id": 2, "invoice_id": 1, "account_id": 7, "amount": D(40), "status": "Succeeded "},
        {"id": 3, "invoice_id": 1, "account_id": 7, "amount": D(40), "status": "succeeded"},
        {"id": 4, "invoice_id": 2, "account_id": 7, "amount": D(20), "status": "succeeded"},
        {"id": 5, "invoice_id": 2, "account_id": 7, "amount": D(30), "status": "failed"},
    ])
    accounts = raw(spark, "accounts", [{"id": 7}, {"id": 8}, {"id": 9}])
    zero = [D(0)] * 6
    assert found(customers.account_billing_status(accounts, invoices, payments, CFG)) == [
        (7, D(190), D(120), D(40), D(60), D(30), D(10), False),
        (8, *zero, True),
        (9, *zero, True),
    ]


def test_weekly_report(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 7, "status": "active", "mrr": D(5), "started_at": ts(2024, 1, 22)},
        {"id": 2, "account_id": 8, "status": "cancelled", "mrr": D(0), "started_at": ts(2024, 1, 23),
         "cancelled_at": ts(2024, 2, 5)},
    ])
    payments = raw(spark, "payments", [
        {"id": 1, "account_id": 7, "amount": D(9), "status": "succeeded", "paid_at": ts(2024, 2, 4, 23, 59)},
        {"id": 2, "account_id": 7, "amount": D(9), "status": "succeeded", "paid_at": ts(2024, 2, 5)},
    ])
    users = raw(spark, "product_users", [{"id": 1, "account_id": 7}, {"id": 2, "account_id": 7}, {"id": 3}])
    events = raw(spark, "product_events", [
        {"id": i, "user_id": u, "occurred_at": ts(2024, 1, 29)} for i, u in enumerate([1, 1, 2, 3, None])
    ])
    tickets = raw(spark, "tickets", [{"id": 1, "account_id": 99, "created_at": ts(2024, 1, 1)}, {"id": 2, "account_id": 99}])
    got = found(customers.weekly_account_report(subs, payments, events, users, tickets, CFG))
    assert got == [
        (7, dt.date(2024, 1, 15), D(5), D(0), 0, 0, 0),
        (7, dt.date(2024, 1, 22), D(5), D(0), 0, 0, 0),
        (7, dt.date(2024, 1, 29), D(5), D(9), 3, 2, 0),
        (8, dt.date(2024, 1, 22), D(0), D(0), 0, 0, 0),
        (99, dt.date(2024, 1, 1), D(0), D(0), 0, 0, 1),
    ]


def test_weekly_revenue_expands_after_its_sums(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 7, "status": "active", "mrr": D(5), "started_at": ts(2024, 1, 1)},
        {"id": 2, "account_id": 7, "status": "cancelled", "mrr": D(3), "started_at": ts(2024, 1, 8),
         "cancelled_at": ts(2024, 1, 16)},
        {"id": 3, "account_id": 8, "status": "cancelled", "mrr": None, "started_at": ts(2024, 1, 1),
         "cancelled_at": ts(2024, 1, 8)},
        {"id": 4, "account_id": 8, "status": "active", "mrr": D(2), "started_at": ts(2024, 1, 22)},
    ])
    at = revenue.mrr_at_starts(subs, "week", dt.date(2024, 1, 22))
    day = dt.date
    assert sorted(map(tuple, at.collect())) == [
        (7, day(2024, 1, 1), D(5)),
        (7, day(2024, 1, 8), D(8)),
        (7, day(2024, 1, 15), D(8)),
        (7, day(2024, 1, 22), D(5)),
        (8, day(2024, 1, 1), D(0)),
        (8, day(2024, 1, 22), D(2)),
    ]
    plan = at._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(") < plan.index("Aggregate")


def test_monthly_churn_balances_and_equals_the_bridge(spark, data_dir):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 1, "status": "active", "mrr": D(10), "started_at": ts(2023, 12, 1)},
        {"id": 2, "account_id": 1, "status": "active", "mrr": D(5), "started_at": ts(2024, 1, 9)},
        {"id": 3, "account_id": 2, "status": "cancelled", "mrr": D(7), "started_at": ts(2023, 12, 2),
         "cancelled_at": ts(2024, 2, 1)},
    ])
    assert found(revenue.monthly_churn(subs, CFG)) == [
        (dt.date(2023, 11, 1), 0, 0, None, D(0), D(10), D(0), D(0), D(0), D(10)),
        (dt.date(2023, 12, 1), 1, 0, 0.0, D(10), D(7), D(0), D(0), D(0), D(17)),
        (dt.date(2024, 1, 1), 2, 1, 0.5, D(17), D(0), D(5), D(0), D(7), D(15)),
    ]
    sf = os.path.join(data_dir, "sf0.001")
    january = models.monthly_churn(spark, sf).where("month = DATE '2024-01-01'").first()
    loaded = models.open_run(spark, sf).latest("subscriptions")
    bridge = revenue.mrr_bridge(loaded, ts(2024, 1, 1), ts(2024, 2, 1)).collect()
    assert january.churned_accounts == sum(r.movement == "churned" for r in bridge)
    assert january.mrr_at_start == sum(r.prior_mrr for r in bridge)
    assert january.expansion_mrr == sum(r.mrr_change for r in bridge if r.movement == "expansion")


def test_sessions(spark):
    times = [ts(2024, 1, 31, 23, 50), ts(2024, 2, 1, 0, 20), ts(2024, 2, 1, 0, 50, 1), ts(2024, 2, 1, 0, 55, 1)]
    events = raw(spark, "product_events", [
        *({"id": i, "user_id": 1, "occurred_at": t} for i, t in enumerate(times)),
        {"id": 10, "user_id": 2, "occurred_at": ts(2024, 2, 3)},
        {"id": 11, "user_id": 3, "occurred_at": ts(2024, 2, 3)},
        {"id": 12, "user_id": 2, "occurred_at": None},
    ])
    users = raw(spark, "product_users", [{"id": 1, "account_id": 7}, {"id": 2, "account_id": 7}, {"id": 3}])
    assert found(usage.session_frequency(events, users)) == [
        (7, dt.date(2024, 1, 1), 1, 1, 1.0, 30.0),
        (7, dt.date(2024, 2, 1), 2, 2, 1.0, 2.5),
    ]
