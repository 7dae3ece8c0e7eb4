import datetime as dt
from decimal import Decimal


from ledgerline.operators import cleaning
from rows import AS_OF, raw, ts


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_email_issue_classes(spark):
    leads = raw(spark, "leads", [
        {"id": 1, "email": None},
        {"id": 2, "email": "a@b"},
        {"id": 3, "email": "A@GMAIL.COM"},
        {"id": 4, "email": "a@gmail.com "},
        {"id": 5, "email": "x@corp.io"},
    ])
    out = by_id(cleaning.clean_leads(leads))
    assert out[1].email_issue == "null_email"
    assert out[2].email_issue == "invalid_format"
    assert out[3].email_issue == "personal_domain"
    assert out[4].email_issue is None
    assert out[5].email_issue is None


def test_lead_email_rank_is_newest_first_on_unstripped_address(spark):
    leads = raw(spark, "leads", [
        {"id": 1, "email": "a@x.io", "created_at": ts(2024, 1, 1)},
        {"id": 2, "email": "A@X.IO", "created_at": ts(2024, 1, 2)},
        {"id": 3, "email": " a@x.io", "created_at": ts(2024, 1, 3)},
    ])
    out = by_id(cleaning.clean_leads(leads))
    assert [out[i].email_row_num for i in (1, 2, 3)] == [2, 1, 1]


def test_score_status_mismatch_reads_raw_values(spark):
    leads = raw(spark, "leads", [
        {"id": 1, "status": "SQL", "lead_score": 0},
        {"id": 2, "status": "SQL", "lead_score": None},
    ])
    out = by_id(cleaning.clean_leads(leads))
    assert out[1].score_status_mismatch is True and out[1].lead_score == 0
    assert out[2].score_status_mismatch is None and out[2].lead_score == 0


def test_spend_pct(spark):
    cmp = raw(spark, "campaigns", [
        {"id": 1, "budget": Decimal("300"), "spend_actual": Decimal("100")},
        {"id": 2, "budget": Decimal("0"), "spend_actual": Decimal("5")},
        {"id": 3, "budget": None, "spend_actual": Decimal("5")},
        {"id": 4, "budget": Decimal("8"), "spend_actual": Decimal("1")},
    ])
    out = by_id(cleaning.clean_campaigns(cmp))
    assert out[1].spend_pct == 33.3
    assert out[2].spend_pct is None and out[3].spend_pct is None
    # 12.5 rounds half away from zero.
    assert out[4].spend_pct == 12.5


def test_flags_read_raw_status(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "status": "Past_Due "},
        {"id": 2, "status": "past_due"},
        {"id": 3, "status": "active", "cancelled_at": ts(2024, 1, 1)},
        {"id": 4, "status": None, "cancelled_at": ts(2024, 1, 1)},
    ])
    out = by_id(cleaning.clean_subscriptions(subs))
    assert out[1].status == "past_due" and out[1].is_past_due is False
    assert out[2].is_past_due is True
    assert out[3].is_status_conflict is True
    assert out[4].is_status_conflict is None


def test_overdue_is_strictly_before_today(spark):
    inv = raw(spark, "invoices", [
        {"id": 1, "status": "open", "due_date": dt.date(2024, 2, 9)},
        {"id": 2, "status": "open", "due_date": dt.date(2024, 2, 10)},
    ])
    out = by_id(cleaning.clean_invoices(inv, AS_OF))
    assert out[1].is_overdue is True and out[2].is_overdue is False


def test_unicode_spaces_stripped_tabs_kept(spark):
    acc = raw(spark, "accounts", [
        {"id": 1, "name": " Acme　", "country": " us ", "industry": "\tRetail"},
    ])
    row = cleaning.clean_accounts(acc).first()
    assert row.name == "Acme" and row.country == "US" and row.industry == "\tretail"


def test_payment_rank_prefers_dated_payment(spark):
    pays = raw(spark, "payments", [
        {"id": 1, "invoice_id": 9, "amount": Decimal("5"), "status": "succeeded", "paid_at": None},
        {"id": 2, "invoice_id": 9, "amount": Decimal("5"), "status": "succeeded", "paid_at": ts(2024, 1, 2)},
    ])
    out = by_id(cleaning.clean_payments(pays))
    assert out[2].payment_row_num == 1 and out[1].payment_row_num == 2


def test_hours_to_first_response_is_fractional_and_signed(spark):
    tix = raw(spark, "tickets", [
        {"id": 1, "created_at": ts(2024, 1, 1, 10), "first_response_at": ts(2024, 1, 1, 11, 30)},
        {"id": 2, "created_at": ts(2024, 1, 1, 10), "first_response_at": ts(2024, 1, 1, 9, 45)},
    ])
    out = by_id(cleaning.clean_tickets(tix))
    assert out[1].hours_to_first_response == 1.5
    assert out[2].hours_to_first_response == -0.25


def test_cleaners_keep_every_row(spark, data_dir):
    import os

    from ledgerline.sources.readers import RawSources

    src = RawSources(spark, os.path.join(data_dir, "sf0.001"))
    for table, fn in [("accounts", cleaning.clean_accounts), ("leads", cleaning.clean_leads),
                      ("tickets", cleaning.clean_tickets), ("contacts", cleaning.clean_contacts)]:
        assert fn(src.table(table)).count() == src.table(table).count()


def test_opportunities_past_their_close_date(spark):
    past, today = dt.date(2024, 2, 9), dt.date(2024, 2, 10)
    opps = raw(spark, "opportunities", [
        {"id": 1, "stage": " Proposal ", "close_date": past, "name": " Deal "},
        {"id": 2, "stage": "proposal", "close_date": today, "amount": Decimal("1"), "owner_id": 4},
        {"id": 3, "stage": "closed_won", "close_date": past},
        {"id": 4, "stage": "Closed_Won", "close_date": past},
        {"id": 5, "stage": None, "close_date": past},
    ])
    out = by_id(cleaning.clean_opportunities(opps, AS_OF))
    assert (out[1].name, out[1].stage, out[1].is_amount_null, out[1].is_owner_null) == ("Deal", "proposal", True, True)
    assert (out[2].is_amount_null, out[2].is_owner_null) == (False, False)
    # The flag reads the stage as delivered.
    assert [out[i].is_close_date_past for i in range(1, 6)] == [True, False, False, True, None]


def test_activities_and_comments_flag_what_is_missing(spark):
    acts = by_id(cleaning.clean_activities(raw(spark, "activities", [
        {"id": 1, "type": " Call ", "subject": " kept ", "occurred_at": ts(2024, 1, 1)}, {"id": 2}])))
    assert (acts[1].type, acts[1].subject, acts[1].is_type_null, acts[1].is_date_null) == ("call", " kept ", False, False)
    assert (acts[2].is_type_null, acts[2].is_date_null) == (True, True)
    said = by_id(cleaning.clean_ticket_comments(raw(spark, "ticket_comments", [
        {"id": 1, "author_type": "AGENT ", "body": ""}, {"id": 2}])))
    assert (said[1].author_type, said[1].is_author_null, said[1].is_body_null) == ("agent", False, False)
    assert (said[2].is_author_null, said[2].is_body_null) == (True, True)


def test_product_companies_and_users(spark):
    companies = by_id(cleaning.clean_product_companies(raw(spark, "product_companies", [
        {"id": 1, "name": " W ", "plan": " Growth", "seat_count": 0, "account_id": 7}, {"id": 2}])))
    assert tuple(companies[1]) == (1, 7, "W", "growth", 0, False, False, False)
    assert tuple(companies[2])[-3:] == (True, True, True)
    users = by_id(cleaning.clean_product_users(raw(spark, "product_users", [
        {"id": 1, "email": " A@X.io", "role": "Admin", "status": "ACTIVE", "last_seen_at": ts(2024, 2, 8, 23)}, {"id": 2}]), AS_OF))
    # Calendar days, not full days of 24 hours.
    assert (users[1].email, users[1].role, users[1].status, users[1].days_since_seen) == ("a@x.io", "admin", "active", 2)
    assert (users[2].is_signup_null, users[2].is_last_seen_null, users[2].days_since_seen) == (True, True, None)


def test_contacts_are_ranked_by_age(spark):
    out = by_id(cleaning.clean_contacts(raw(spark, "contacts", [
        {"id": 1, "account_id": 7, "is_primary": True, "email": "a@x.io", "created_at": ts(2024, 1, 2), "lead_id": 3},
        {"id": 2, "account_id": 7, "is_primary": True, "email": " A@x.io", "created_at": ts(2024, 1, 1)},
        {"id": 3, "account_id": 7, "is_primary": None, "email": None, "created_at": None},
        {"id": 4, "account_id": 7, "is_primary": None, "email": None, "created_at": ts(2024, 1, 1)},
    ])))
    assert {i: (r.primary_row_num, r.email_row_num, r.is_lead_unlinked) for i, r in out.items()} == {
        1: (2, 2, False), 2: (1, 1, True), 3: (2, 2, True), 4: (1, 1, True),
    }


def test_repeated_tickets_are_ranked_by_age(spark):
    same = {"account_id": 7, "subject": "Broken", "status": "open"}
    out = by_id(cleaning.clean_tickets(raw(spark, "tickets", [
        {"id": 1, **same, "created_at": ts(2024, 1, 1, 9)},
        {"id": 2, **same, "created_at": ts(2024, 1, 1, 8)},
        {"id": 3, **same, "status": "Open", "created_at": ts(2024, 1, 1, 7)},
        {"id": 4, "status": "solved", "category": "bug", "agent_id": 5, "first_response_at": ts(2024, 1, 1)},
    ])))
    assert [out[i].ticket_row_num for i in (1, 2, 3)] == [2, 1, 1]
    assert (out[4].is_solved_date_missing, out[4].is_category_null, out[4].is_agent_null, out[4].is_no_response) == (True, False, False, False)


def test_touches_invoices_and_events_flag_what_is_odd(spark):
    touches = by_id(cleaning.clean_campaign_members(raw(spark, "campaign_members", [
        {"id": 1, "first_touch_at": ts(2024, 1, 2), "last_touch_at": ts(2024, 1, 1)},
        {"id": 2, "first_touch_at": ts(2024, 1, 2), "last_touch_at": ts(2024, 1, 2)}, {"id": 3}])))
    assert [touches[i].is_touch_date_broken for i in (1, 2, 3)] == [True, False, None]
    invoices = by_id(cleaning.clean_invoices(raw(spark, "invoices", [
        {"id": 1, "status": "paid", "amount": Decimal(0)}, {"id": 2, "status": "Paid", "amount": Decimal(1)}]), AS_OF))
    assert (invoices[1].is_paid_missing_date, invoices[1].is_zero_amount) == (True, True)
    assert (invoices[2].status, invoices[2].is_paid_missing_date, invoices[2].is_zero_amount) == ("paid", False, False)
    events = by_id(cleaning.clean_product_events(raw(spark, "product_events", [
        {"id": 1, "event_name": " Login", "properties": "{}", "occurred_at": ts(2024, 1, 1)}, {"id": 2}])))
    assert (events[1].event_name, events[1].is_date_null, events[1].is_properties_null) == ("login", False, False)
    assert (events[2].is_date_null, events[2].is_properties_null) == (True, True)
