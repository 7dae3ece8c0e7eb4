import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.jobs import models
from ledgerline.operators.quality import check_waterfall
from ledgerline.plans import revenue as rev
from rows import CFG, raw, ts


def _dim(spark):
    return spark.createDataFrame([(1, "A", "smb")], "account_id long, account_name string, account_segment string")


def test_movement_types_and_month_totals(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 1, "status": "active", "mrr": Decimal(100), "started_at": ts(2023, 1, 5)},
        {"id": 2, "account_id": 1, "status": "active", "mrr": Decimal(150), "started_at": ts(2023, 2, 5)},
        {"id": 3, "account_id": 1, "status": "active", "mrr": Decimal(120), "started_at": ts(2023, 3, 5)},
        {"id": 4, "account_id": 1, "status": "active", "mrr": Decimal(120), "started_at": ts(2023, 4, 5)},
        {"id": 5, "account_id": 1, "status": "cancelled", "mrr": Decimal(120), "started_at": ts(2023, 5, 5)},
    ])
    rows = rev.revenue_movements(subs, _dim(spark), CFG).orderBy("revenue_month").collect()
    assert [r.mrr_type for r in rows] == ["new", "expansion", "contraction", "stable", "churned"]
    assert [int(r.mrr_change) for r in rows] == [100, 50, -30, 0, 0]
    assert rows[-1].churned_mrr_that_month == Decimal("120.00")
    assert all(r.account_name == "A" for r in rows)


def test_null_start_lands_in_run_month(spark):
    subs = raw(spark, "subscriptions", [{"id": 1, "account_id": 1, "status": "active", "mrr": Decimal(5)}])
    row = rev.revenue_movements(subs, _dim(spark), CFG).first()
    assert row.revenue_month == dt.date(2024, 2, 10)


def test_waterfall_reports_unbalanced_month(spark):
    subs = raw(spark, "subscriptions", [
        {"id": 1, "account_id": 1, "status": "active", "mrr": Decimal(6000), "started_at": ts(2024, 1, 3)},
        {"id": 2, "account_id": 2, "status": "active", "mrr": Decimal(100), "started_at": ts(2024, 2, 3)},
    ])
    wf = rev.monthly_waterfall(rev.revenue_movements(subs, _dim(spark), CFG))
    bad = check_waterfall(wf, CFG).collect()
    assert len(bad) == 1 and bad[0].revenue_month == dt.date(2024, 2, 1)
    assert bad[0].calculated_mrr == Decimal("6100.00") and bad[0].difference == Decimal("6000.00")


def test_bridge_changes_sum_to_total_change(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    bridge = models.mrr_bridge(spark, sf)
    totals = bridge.agg(F.sum("mrr_change"), F.sum("current_mrr") - F.sum("prior_mrr")).first()
    assert totals[0] == totals[1]
    assert bridge.groupBy("account_id").count().where("count > 1").count() == 0
