"""Incremental loads and partitioned writes of product events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start, ntz
from ledgerline.operators.cleaning import clean_product_events
from ledgerline.operators.dedupe import latest_version
from ledgerline.sources.event_store import last_batch, latest_event_time, read_events, upsert_events

c = F.col


def incremental_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append new events by the stored latest event time, upserting by id.

    Let L be the latest ``occurred_at`` of ``existing``.  Incoming rows with
    ``occurred_at`` strictly after L replace the stored row of their id or
    are added; others (NULL time, or not later than L) are skipped, so late
    events are lost by design.  On an empty store every incoming row is taken.

    L is one scalar read back to the driver; it then becomes a literal filter
    that Spark pushes into the scan of ``incoming``.
    """
    latest = existing.agg(F.max("occurred_at").alias("m")).first()["m"]
    if latest is None and existing.limit(1).count() == 0:
        accepted = incoming
    elif latest is None:
        accepted = incoming.where(F.lit(False))
    else:
        accepted = incoming.where(c("occurred_at") > ntz(latest))
    accepted = latest_version(accepted)
    kept = existing.join(accepted.select(c("id").alias("_new_id")), c("id") == c("_new_id"), "left_anti")
    return kept.unionByName(accepted.select(*existing.columns))


def append_to_event_table(spark: SparkSession, store: str, incoming: DataFrame) -> DataFrame:
    """Run one incremental load against a stored event table; returns the table.

    The rule is that of :func:`incremental_events`.  The latest stored time
    comes from the store's listing, and only days with new or replaced events
    are written.  A first run takes all rows; running it again with the same
    rows changes nothing.
    """
    if read_events(spark, store) is not None:
        latest = latest_event_time(spark, store)
        incoming = incoming.where(c("occurred_at") > ntz(latest) if latest else F.lit(False))
    upsert_events(spark, store, incoming, (last_batch(spark, store) or 0) + 1, newest_wins=False)
    events = read_events(spark, store)
    return incoming.limit(0) if events is None else events


def events_by_month(events: DataFrame) -> DataFrame:
    """Cleaned events with ``event_month``, the first day of their month (NULL time: NULL)."""
    return clean_product_events(events).withColumn("event_month", month_start(c("occurred_at")))


def write_by_month(df: DataFrame, target: str, month_col: str = "event_month") -> str:
    """Write ``df`` partitioned by month, so a reader of one month scans only it.

    Rows are dealt out by month before writing, so a month has few files; a
    busy month is split over several tasks.
    """
    (
        df.hint("rebalance", F.col(month_col))
        .write.mode("errorifexists")
        .partitionBy(month_col)
        .parquet(target)
    )
    return target
