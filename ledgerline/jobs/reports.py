"""Dashboard report jobs over the account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.concurrency import run_all
from ledgerline.jobs.core import open_run
from ledgerline.jobs.models import build_dimension
from ledgerline.plans import reports as r
from ledgerline.sources.sinks import publish_table, read_table, scratch_location


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dimension(open_run(spark, source_dir))


def account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: accounts in total and per paying segment, open opportunities and tickets."""
    return r.account_summary(_dim(spark, source_dir))


def engagement_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of engagement-healthy, at-risk and churning accounts."""
    return r.engagement_health(_dim(spark, source_dir))


def engagement_health_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement health as three (status, count) rows."""
    return r.engagement_health_long(_dim(spark, source_dir))


def segment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: accounts, mean open opportunities and tickets, total opportunities."""
    return r.segment_breakdown(_dim(spark, source_dir))


def engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: engaged accounts, means and the largest opportunity count."""
    return r.engagement_summary(_dim(spark, source_dir))


def priority_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 accounts with very many or no open opportunities."""
    return r.priority_accounts(_dim(spark, source_dir))


def churn_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 25 accounts at churn risk by open tickets, with a risk level."""
    return r.churn_watchlist(_dim(spark, source_dir))


def watchlist_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts per risk level within the churn watchlist."""
    return r.watchlist_level_counts(r.churn_watchlist(_dim(spark, source_dir)))


def watchlist_urgent(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRITICAL and HIGH rows of the churn watchlist."""
    return r.watchlist_urgent(r.churn_watchlist(_dim(spark, source_dir)))


def portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: accounts, engaged accounts, means and accounts with a primary contact."""
    return r.portfolio(_dim(spark, source_dir))


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: accounts, total and mean MRR, total ARR."""
    return r.segment_revenue(_dim(spark, source_dir))


def dashboard_reports(dim: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's ten reports over one account dimension."""
    watchlist = r.churn_watchlist(dim)
    return {
        "account_summary": r.account_summary(dim),
        "engagement_health": r.engagement_health(dim),
        "engagement_health_long": r.engagement_health_long(dim),
        "segment_breakdown": r.segment_breakdown(dim),
        "engagement_summary": r.engagement_summary(dim),
        "priority_accounts": r.priority_accounts(dim),
        "churn_watchlist": watchlist,
        "watchlist_level_counts": r.watchlist_level_counts(watchlist),
        "watchlist_urgent": r.watchlist_urgent(watchlist),
        "portfolio": r.portfolio(dim),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the dashboard: build the dimension once, store it, then compute
    and store all ten reports from the stored copy.

    Returns one row per report: report name and rows stored.
    """
    root = target or scratch_location(spark, "dashboard")
    publish_table(_dim(spark, source_dir), f"{root}/account_dimension")
    dim = read_table(spark, f"{root}/account_dimension")
    built = dashboard_reports(dim)
    run_all(
        {
            name: (lambda n=name, df=df: publish_table(df.coalesce(1), f"{root}/{n}"))
            for name, df in built.items()
        }
    )
    out = []
    for name in built:
        stored = read_table(spark, f"{root}/{name}")
        out.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        ))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
