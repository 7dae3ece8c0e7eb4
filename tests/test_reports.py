"""Dashboard reports over a made-up account dimension, with results worked out by hand."""

import pytest

from ledgerline.plans import reports

DIM = (
    "account_id long, account_name string, account_segment string, open_opportunities long,"
    " open_tickets long, primary_contact_name string"
)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([
        (1, "A", "enterprise", 9, 0, "Ann"),
        (2, "B", "enterprise", 0, 6, None),
        (3, "C", "smb", 2, 4, "Cy"),
        (4, "D", "smb", 0, 3, None),
        (5, "E", "unmonetized", 6, 7, "Eve"),
        (6, "F", None, 5, 5, "Flo"),
    ], DIM)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_account_summary(dim):
    # Unmonetized accounts and accounts without a segment count in the total only.
    assert rows(reports.account_summary(dim)) == [(6, 2, 0, 2, 22, 25)]


def test_segment_breakdown(dim):
    assert rows(reports.segment_breakdown(dim)) == [
        ("enterprise", 2, 4.5, 3.0, 9),
        ("unmonetized", 1, 6.0, 7.0, 6),
        ("smb", 2, 1.0, 3.5, 2),
    ]


def test_engagement_summary(dim):
    # 22 / 6 and 25 / 6, to two places.
    assert rows(reports.engagement_summary(dim)) == [(4, 5, 3.67, 4.17, 9)]


def test_engagement_health(dim):
    # Healthy: A. Churning: B. C, E and F have tickets, D has no opportunity.
    assert rows(reports.engagement_health(dim)) == [(1, 4, 1)]
    assert rows(reports.engagement_health_long(dim)) == [("Healthy", 1), ("At Risk", 4), ("Churning", 1)]


def test_priority_accounts_have_over_five_opportunities_or_none(dim):
    assert [r[0] for r in rows(reports.priority_accounts(dim))] == [1, 5, 2, 4]
    assert [r[0] for r in rows(reports.priority_accounts(dim, 3))] == [1, 5, 2]


def test_watchlist_and_what_is_read_from_it(dim):
    watchlist = reports.churn_watchlist(dim)
    found = [(r.account_id, r.risk_level) for r in watchlist.collect()]
    assert [i for i, _ in found] == [5, 2, 4]
    levels = dict(found)
    assert levels[2] == "CRITICAL"
    counts = dict(rows(reports.watchlist_level_counts(watchlist)))
    assert counts == {level: list(levels.values()).count(level) for level in levels.values()}
    urgent = {r.account_id for r in reports.watchlist_urgent(watchlist).collect()}
    assert urgent == {i for i, level in found if level in ("CRITICAL", "HIGH")}
    # The limit holds before levels are counted.
    assert sum(n for _, n in rows(reports.watchlist_level_counts(reports.churn_watchlist(dim, 2)))) == 2


def test_portfolio(dim):
    assert rows(reports.portfolio(dim)) == [
        ("enterprise", 2, 1, 4.5, 3.0, 1),
        ("smb", 2, 1, 1.0, 3.5, 1),
        ("unmonetized", 1, 1, 6.0, 7.0, 1),
        (None, 1, 1, 5.0, 5.0, 1),
    ]
