import datetime as dt

from ledgerline.operators.quality import check_relationship, source_freshness
from ledgerline.plans import attribution as attr
from rows import AS_OF, CFG, raw, ts


def test_funnel_has_a_row_per_opportunity_with_day_counts(spark):
    leads = raw(spark, "leads", [{"id": 1, "email": "l@corp.io", "created_at": ts(2024, 1, 1)}])
    opps = raw(spark, "opportunities", [
        {"id": 10, "lead_id": 1, "stage": "proposal", "created_at": ts(2024, 1, 4), "close_date": dt.date(2024, 1, 14)},
        {"id": 11, "lead_id": 1, "stage": "Closed_Won", "created_at": ts(2024, 1, 4), "close_date": dt.date(2024, 1, 14)},
    ])
    rows = attr.lead_funnel(leads, raw(spark, "contacts", []), raw(spark, "campaign_members", []),
                            raw(spark, "campaigns", []), opps, CFG).collect()
    assert len(rows) == 2
    assert {(r.days_lead_to_opp, r.days_opp_to_close) for r in rows} == {(3, 10)}
    assert {r.funnel_stage for r in rows} == {"in_pipeline", "won"}


def test_lead_keeps_its_own_first_campaign(spark):
    # The lead came from campaign A; the account's primary contact from campaign B.
    leads = raw(spark, "leads", [
        {"id": 1, "email": "lead@corp.io", "created_at": ts(2024, 1, 1)},
        {"id": 2, "email": "boss@corp.io", "created_at": ts(2024, 1, 1)},
    ])
    contacts = raw(spark, "contacts", [
        {"id": 5, "account_id": 9, "lead_id": 2, "email": "boss@corp.io", "is_primary": True},
        {"id": 6, "account_id": 9, "lead_id": 1, "email": "lead@corp.io", "is_primary": False},
    ])
    members = raw(spark, "campaign_members", [
        {"id": 1, "lead_id": 1, "campaign_id": 100, "first_touch_at": ts(2024, 1, 2), "last_touch_at": ts(2024, 1, 2)},
        {"id": 2, "lead_id": 2, "campaign_id": 200, "first_touch_at": ts(2024, 1, 2), "last_touch_at": ts(2024, 1, 2)},
    ])
    campaigns = raw(spark, "campaigns", [{"id": 100, "name": "A"}, {"id": 200, "name": "B"}])
    funnel = {r.lead_id: r for r in attr.lead_funnel(leads, contacts, members, campaigns,
                                                      raw(spark, "opportunities", []), CFG).collect()}
    assert funnel[1].first_campaign_name == "A" and funnel[2].first_campaign_name == "B"
    assert funnel[1].account_id == 9


def test_contact_without_account_is_kept_and_not_an_orphan(spark):
    contacts = raw(spark, "contacts", [{"id": 1, "account_id": None, "email": "x@corp.io"}])
    accounts = raw(spark, "accounts", [{"id": 9}])
    assert attr.contact_attribution(contacts, raw(spark, "leads", []), raw(spark, "campaign_members", []),
                                    raw(spark, "campaigns", [])).count() == 1
    assert check_relationship(contacts, "contacts", "account_id", accounts).count() == 0


def test_freshness_limits(spark):
    three_hours = AS_OF - dt.timedelta(hours=3)
    tables = {
        "product_events": raw(spark, "product_events", [{"id": 1, "_loaded_at": three_hours}]),
        "invoices": raw(spark, "invoices", [{"id": 1, "_loaded_at": three_hours}]),
        "leads": raw(spark, "leads", [{"id": 1, "_loaded_at": AS_OF - dt.timedelta(hours=49)}]),
        "tickets": raw(spark, "tickets", []),
    }
    got = {r.table_name: (r.status, r.age_hours) for r in source_freshness(tables, AS_OF).collect()}
    assert got["product_events"] == ("warn", 3.0)
    assert got["invoices"] == ("pass", 3.0)
    assert got["leads"][0] == "error"
    assert got["tickets"] == ("error", None)
