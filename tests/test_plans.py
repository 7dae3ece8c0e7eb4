"""Plan checks: work stays in the JVM, no pairwise joins, scans read only what they need."""

import os

import pytest

from ledgerline.jobs import core, models, quality

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def funnel(spark, source_dir):
    return models.build_funnel(core.open_run(spark, source_dir))


def campaign_touches(spark, source_dir):
    return models.build_campaign_touches(core.open_run(spark, source_dir))


def revenue(spark, source_dir):
    return models.build_revenue(core.open_run(spark, source_dir))


@pytest.mark.parametrize(
    "job",
    [
        models.account_health,
        models.contact_attribution,
        funnel,
        campaign_touches,
        revenue,
        models.monthly_churn,
        models.weekly_account_report,
        models.session_frequency,
        models.daily_account_usage,
        models.resolve_account_ids,
        models.cohort_retention,
        quality.check_relationship,
        quality.check_unique,
    ],
)
def test_no_python_and_no_pairwise_joins(spark, sf, job):
    plan = plan_of(job(spark, sf))
    for word in BANNED:
        assert word not in plan, f"{job.__name__}: {word}"


def test_event_scan_reads_only_needed_columns(spark, sf):
    run = core.open_run(spark, sf)
    plan = plan_of(models.build_health(run))
    event_scans = [line for line in plan.splitlines() if "product_events" in line and "FileScan" in line]
    assert event_scans
    for line in event_scans:
        assert "properties" not in line and "event_name" not in line


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf):
    plan = plan_of(models.account_health(spark, sf))
    assert "WindowGroupLimit" in plan


def test_versions_are_sorted_after_the_shuffle_only(spark, sf):
    run = core.open_run(spark, sf)
    for table in ("tickets", "product_events"):
        plan = plan_of(run.latest(table))
        assert plan.index("Sort [") < plan.index("Exchange") and plan.count("Sort [") == 1
