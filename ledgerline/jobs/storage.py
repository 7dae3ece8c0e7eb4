"""Jobs that read sources into typed tables or write tables to storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.jobs.concurrency import run_all
from ledgerline.jobs.core import Run, open_run
from ledgerline.jobs.models import (
    build_calendar,
    build_campaign_touches,
    build_dimension,
    build_funnel,
    build_revenue,
)
from ledgerline.plans.incremental import events_by_month, write_by_month
from ledgerline.sources.sinks import (
    commit_version,
    current_version,
    publish_stored,
    query_marts,
    read_from_set,
    scratch_location,
    start_version,
)


def load_raw_sources(spark: SparkSession, source_dir: str, dead_letter: str | None = None) -> DataFrame:
    """Read the twelve raw tables with their declared schemas.

    Rows holding a value that does not fit its declared type are written to
    the dead-letter location, one folder per table.  Returns one row per
    table: table_name, rows_read, rows_rejected.
    """
    run = open_run(spark, source_dir)
    target = dead_letter or scratch_location(spark, "dead_letter")

    def store_rejected(table: str) -> None:
        run.sources.rejected(table).write.mode("errorifexists").parquet(f"{target}/{table}")

    run_all({table: (lambda t=table: store_rejected(t)) for table in run.sources.tables})
    return run.sources.load_report()


def events_by_month_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every cleaned product event partitioned by month of occurrence and
    read the written table back."""
    run = open_run(spark, source_dir)
    path = target or scratch_location(spark, "events_by_month")
    write_by_month(events_by_month(run.raw("product_events")), path)
    return spark.read.parquet(path)


MARTS = ["account_dimension", "revenue_movements", "lead_funnel", "campaign_touches", "calendar"]


def build_marts(run: Run, root: str) -> None:
    """Write all five marts as one new version under ``root``.

    The version becomes current when the last mart is complete: readers see
    the old five or the new five, never a mixture.
    """
    version = start_version(root)

    def write(name: str, mart: DataFrame) -> None:
        mart.write.mode("errorifexists").parquet(f"{version}/{name}")

    def dimension_then_revenue() -> None:
        write("account_dimension", build_dimension(run))
        stored_dim = run.spark.read.parquet(f"{version}/account_dimension")
        write("revenue_movements", build_revenue(run, stored_dim))

    # The revenue mart waits for the dimension it reads; the others are independent.
    run_all(
        {
            "dimension_and_revenue": dimension_then_revenue,
            "lead_funnel": lambda: write("lead_funnel", build_funnel(run)),
            "campaign_touches": lambda: write("campaign_touches", build_campaign_touches(run)),
            "calendar": lambda: write("calendar", build_calendar(run).coalesce(1)),
        }
    )
    commit_version(run.spark, version)


def publish_marts(spark: SparkSession, root: str) -> None:
    """Make the current marts under ``root`` readable by name, in every session of the catalog."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete marts under {root}")
    for name in MARTS:
        publish_stored(spark, f"{version}/{name}", name)


def nightly_mart_build(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Daily full refresh: replace the five mart tables in full.

    One run time for the whole build.  Staging and intermediate results stay
    lazy; the revenue mart reads the account dimension as just stored, so the
    dimension is computed once.  If the run fails, the previous marts stay
    readable.  Returns one row per mart: mart, rows_written (counted from the
    stored table).
    """
    run = open_run(spark, source_dir, config)
    run.config = run.cfg  # settled before the marts are built side by side
    root = target or scratch_location(spark, "marts")
    build_marts(run, root)
    counts = [
        read_from_set(spark, root, name)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
        .select(F.lit(name).alias("mart"), "rows_written")
        for name in MARTS
    ]
    return reduce(DataFrame.unionByName, counts)


def mart_catalog(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Refresh the marts, publish each under its name and list what it holds.

    One row per mart and column: data_type, row_count and null_count, as found
    when reading the mart by name.
    """
    root = target or scratch_location(spark, "marts")
    nightly_mart_build(spark, source_dir, root, config)
    publish_marts(spark, root)
    return reduce(DataFrame.unionByName, [_describe(name, query_marts(spark, f"SELECT * FROM {name}")) for name in MARTS])


def _describe(name: str, mart: DataFrame) -> DataFrame:
    rows = F.count(F.lit(1))
    columns = F.array(
        *(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                rows.alias("row_count"),
                (rows - F.count(f.name)).alias("null_count"),
            )
            for f in mart.schema.fields
        )
    )
    return mart.agg(columns.alias("columns")).select(F.lit(name).alias("mart"), F.inline("columns"))
