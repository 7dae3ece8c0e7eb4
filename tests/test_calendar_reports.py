import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans.calendar import calendar
from ledgerline.plans import reports
from ledgerline.functions.classify import churn_risk_level
from rows import CFG


def test_calendar_weeks_weekdays_and_holidays(spark):
    cal = {r.date_day: r for r in calendar(spark, CFG).collect()}
    assert cal[dt.date(2021, 1, 3)].year_week == "2021-W53"
    assert cal[dt.date(2021, 1, 3)].day_of_week_num == 0
    assert cal[dt.date(2021, 1, 3)].day_of_week_name == "Sunday"
    assert cal[dt.date(2024, 12, 30)].year_week == "2024-W01"
    assert cal[dt.date(2024, 11, 28)].is_holiday is True
    assert min(cal) == dt.date(2020, 1, 1) and max(cal) == dt.date(2026, 2, 10)
    assert len(cal) == (dt.date(2026, 2, 10) - dt.date(2020, 1, 1)).days + 1


def test_churn_risk_levels(spark):
    df = spark.createDataFrame([(0, 6), (0, 1), (1, 9), (1, 6), (0, 0)], "o long, t long")
    got = [r.lvl for r in df.select(churn_risk_level(F.col("o"), F.col("t")).alias("lvl")).collect()]
    assert got == ["CRITICAL", "HIGH", "MEDIUM", "LOW", "LOW"]


def test_top_k_is_stable_under_repartitioning(spark):
    rows = [(i, f"n{i}", "smb", i % 3, (i * 7) % 5, None) for i in range(200)]
    dim = spark.createDataFrame(
        rows, "account_id long, account_name string, account_segment string, open_opportunities long,"
        " open_tickets long, primary_contact_name string")
    a = [tuple(r) for r in reports.churn_watchlist(dim).collect()]
    b = [tuple(r) for r in reports.churn_watchlist(dim.repartition(7)).collect()]
    assert a == b and len(a) == 25


def test_engagement_counts_cover_all_accounts(spark):
    rows = [(i, i % 3, i % 6) for i in range(60)]
    dim = spark.createDataFrame(rows, "account_id long, open_opportunities long, open_tickets long")
    r = reports.engagement_health(dim).first()
    assert r.healthy + r.at_risk + r.churning == 60
    long = {x.status: x.account_count for x in reports.engagement_health_long(dim).collect()}
    assert long == {"Healthy": r.healthy, "At Risk": r.at_risk, "Churning": r.churning}
