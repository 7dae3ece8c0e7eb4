"""Structured Streaming ingestion of product events.

Every micro-batch is upserted by id into the event store, which adds files to
the days that the batch changes (:mod:`ledgerline.sources.event_store`).
Progress lives in the stream's checkpoint, so a restart continues after the
last finished batch; a batch that is delivered again after a failure finds
itself in the store and changes nothing.  Late events, however late, change
their own day.

Daily usage follows from what each batch changed: the new version of an event
counts once for its user and day, the version it replaces is taken off again.
So a batch reads no events but the earlier versions of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleaning import clean_product_events
from ledgerline.sources.event_store import batch_changes, read_events, upsert_events
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.sources.sinks import complete_batches, new_batch

c = F.col
USAGE = "account_id bigint, user_id bigint, usage_date date, events bigint"


def read_event_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw product events from files arriving under ``source``, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["product_events"]).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def _cleaned(batch: DataFrame) -> DataFrame:
    return clean_product_events(batch, keep=["_loaded_at"])


def read_event_store(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned event table: the latest-loaded version of every event id."""
    events = read_events(spark, store)
    if events is None:
        events = _cleaned(spark.createDataFrame([], RAW_SCHEMAS["product_events"]))
    return events.drop("_loaded_at")


def _start(stream: DataFrame, on_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    when = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**when).start()


def ingest_events(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream.  With ``available_now`` it processes all
    data present at start in one or more batches and stops."""
    stream = read_event_stream(spark, source, fmt, files_per_batch)
    return _start(stream, lambda rows, n: upsert_events(spark, store, _cleaned(rows), n), checkpoint, available_now)


def usage_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Events to add (or take off, below zero) per account, user and day."""
    counted = (
        changes.where(c("user_id").isNotNull() & c("occurred_at").isNotNull())
        .groupBy("user_id", F.to_date("occurred_at").alias("usage_date"))
        .agg(F.sum("change").alias("events"))
        .where("events != 0")
    )
    accounts = users.where(c("account_id").isNotNull()).select(c("id").alias("user_id"), "account_id")
    return counted.join(accounts, "user_id").select("account_id", "user_id", "usage_date", "events")


def stream_daily_usage(
    spark: SparkSession,
    source: str,
    store: str,
    usage_root: str,
    users: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest events and keep daily account usage current, batch by batch."""

    def on_batch(rows: DataFrame, number: int) -> None:
        upsert_events(spark, store, _cleaned(rows), number)
        if number not in complete_batches(spark, usage_root):
            found = usage_changes(batch_changes(spark, store, number), users)
            found.write.parquet(f"{usage_root}/{new_batch(number)}")

    return _start(read_event_stream(spark, source, fmt, files_per_batch), on_batch, checkpoint, available_now)


def read_usage_table(spark: SparkSession, usage_root: str) -> DataFrame:
    """Current usage per account and day: events and users with any."""
    paths = list(complete_batches(spark, usage_root).values())
    changes = spark.read.schema(USAGE).parquet(*paths) if paths else spark.createDataFrame([], USAGE)
    per_user = changes.groupBy("account_id", "usage_date", "user_id").agg(F.sum("events").alias("events"))
    return (
        per_user.where("events > 0")
        .groupBy("account_id", "usage_date")
        .agg(F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("active_users"))
    )
