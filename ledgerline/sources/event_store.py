"""Events stored by the day they happened, in files that later batches add to.

Every batch of changes has a folder of its own under the store::

    batch=<number>-<random>/changes    rows added (+1) and rows they replace (-1)
    batch=<number>-<random>/days       new files of the days that changed
    batch=<number>-<random>/replaced   rows that are still in the files but no longer count
    batch=<number>-<random>/listing    where each day's files are

Readers follow the newest listing.  It is written last, so a batch counts as a
whole or not at all, and days without changes keep their files.  A few late
events are a small file more for their day; a day is rewritten only when its
changes have reached a quarter of its rows.  So a batch costs about as much as
its own events, however many are stored.  The listing also knows which blocks
of ids a day holds: a batch looks for earlier versions of its events only in
days that may have them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import latest_version, tie_order
from ledgerline.sources.sinks import complete_batches, new_batch

c = F.col
DAY = "event_day"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a day
# Neighbouring ids are looked up together, 65,536 at a time.
BLOCK_BITS = 16
# A day is rewritten when one row in so many has changed since the last time.
REWRITE_AT = 4
LISTING = f"{DAY} date, block long, n_rows long, changed long, batch string"
REPLACED = f"id long, {DAY} date, since long"


def _batches(spark: SparkSession, store: str) -> dict[int, str]:
    return complete_batches(spark, store, "/listing")


def last_batch(spark: SparkSession, store: str) -> int | None:
    return max(_batches(spark, store), default=None)


def _newest(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame | None:
    batches = _batches(spark, store)
    return spark.read.schema(schema).parquet(f"{batches[max(batches)]}/{table}") if batches else None


def _listing(spark: SparkSession, store: str) -> DataFrame | None:
    """Rows per day, block of ids and batch that holds them, and changes since the day was rewritten."""
    return _newest(spark, store, "listing", LISTING)


def _of_days(days: list[dt.date | None]) -> Column:
    """Whether a row belongs to one of the days; rows without a day have None."""
    return F.coalesce(c(DAY).isin([d for d in days if d]), F.lit(None in days))


def _read_days(spark: SparkSession, store: str, listing: DataFrame) -> DataFrame | None:
    """The current rows of the listed days, from the listed batches."""
    files = listing.where("n_rows > 0").select(DAY, "batch").distinct().collect()
    if not files:
        return None
    rows = spark.read.parquet(*(f"{store}/{f.batch}/days/{DAY}={f[DAY] or NO_DAY}" for f in files))
    replaced = _newest(spark, store, "replaced", REPLACED)
    if not replaced.isEmpty():
        r = replaced.select(c("id").alias("_id"), c(DAY).alias("_day"), "since")
        same = (c("id") == c("_id")) & F.to_date("occurred_at").eqNullSafe(c("_day"))
        rows = rows.join(r, same & (c("_batch") < c("since")), "left_anti")
    return rows.drop("_batch")


def read_events(spark: SparkSession, store: str) -> DataFrame | None:
    """The current row of every event; nothing if the store holds none."""
    listing = _listing(spark, store)
    return None if listing is None else _read_days(spark, store, listing)


def latest_event_time(spark: SparkSession, store: str) -> dt.datetime | None:
    """The greatest ``occurred_at`` of the store, from the last day that has events."""
    listing = _listing(spark, store)
    if listing is None:
        return None
    days = [r[DAY] for r in listing.where(c(DAY).isNotNull()).select(DAY).distinct().collect()]
    for day in sorted(days, reverse=True):
        rows = _read_days(spark, store, listing.where(_of_days([day])))
        latest = rows.agg(F.max("occurred_at")).first()[0] if rows is not None else None
        if latest is not None:
            return latest
    return None


def batch_changes(spark: SparkSession, store: str, number: int) -> DataFrame:
    """Rows that a batch added (``change`` 1) and earlier rows that they replaced (-1)."""
    return spark.read.parquet(f"{_batches(spark, store)[number]}/changes")


def _counted(ids: DataFrame) -> DataFrame:
    """Keep a list of ids and its size: joins with a short one leave the larger side where it is."""
    ids = ids.persist()
    ids.count()
    return ids


def _known_ids(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Ids of ``fresh`` that the store has too; no other column is read or moved."""
    return _counted(stored.select("id").join(fresh.select("id"), "id", "left_semi"))


def _changes(stored: DataFrame | None, fresh: DataFrame, known: DataFrame | None, newest_wins: bool) -> DataFrame:
    """Fresh rows that prevail over the stored row of their id, with the rows that go.

    Only the ids in ``known`` have a stored row and are compared.
    """
    changes = fresh.withColumn("change", F.lit(1))
    if stored is not None:
        met = (
            fresh.join(known, "id", "left_semi")
            .withColumn("_stored", F.lit(False))
            .unionByName(stored.join(known, "id", "left_semi").select(*fresh.columns).withColumn("_stored", F.lit(True)))
        )
        order = [c("_loaded_at").desc_nulls_last(), *tie_order(fresh, "id", "_loaded_at")] if newest_wins else []
        # Of two equal rows the stored one stays, so a repeated delivery changes nothing.
        order.append(c("_stored").desc() if newest_wins else c("_stored").asc())
        first = F.first("_stored").over(Window.partitionBy("id").orderBy(*order))
        replaced = (
            met.withColumn("_stays", first)
            .where(~c("_stays"))
            .withColumn("change", F.when(c("_stored"), -1).otherwise(1))
            .drop("_stored", "_stays")
        )
        changes = changes.join(known, "id", "left_anti").unionByName(replaced)
    return changes.withColumn(DAY, F.to_date("occurred_at"))


def upsert_events(spark: SparkSession, store: str, rows: DataFrame, number: int, newest_wins: bool = True) -> None:
    """Bring the store up to date with the latest-loaded version of every event in ``rows``.

    A stored row gives way to a version loaded later or, without
    ``newest_wins``, to any.  Rows without an id are left out.  ``number``
    names the batch: one that is complete already is not applied again.
    Reads the ids of days that may hold an earlier version, and the days that
    have changed enough to be rewritten.
    """
    if number in _batches(spark, store):
        return
    before = _listing(spark, store)
    fresh = latest_version(rows.where(c("id").isNotNull())).persist()
    folder = new_batch(number)
    stored = known = None
    try:
        if before is not None:
            blocks = fresh.select(F.shiftright("id", BLOCK_BITS).alias("block")).distinct()
            stored = _read_days(spark, store, before.join(blocks, "block", "left_semi"))
        if stored is not None:
            known = _known_ids(stored, fresh)
        _changes(stored, fresh, known, newest_wins).write.parquet(f"{store}/{folder}/changes")
    finally:
        fresh.unpersist()
        if known is not None:
            known.unpersist()
    changes = spark.read.parquet(f"{store}/{folder}/changes")
    touched = {r[DAY]: r["count"] for r in changes.groupBy(DAY).count().collect()}
    sums = [F.sum("n_rows").alias("n_rows"), F.sum("changed").alias("changed")]
    held = {} if before is None else {r[DAY]: r for r in before.groupBy(DAY).agg(*sums).collect()}
    again = [d for d in touched if d in held and REWRITE_AT * (held[d].changed + touched[d]) >= held[d].n_rows]
    added_to = [d for d in touched if d in held and d not in again]

    new = changes.where("change = 1").drop("change")
    gone = _counted(changes.where("change = -1").select("id", DAY))
    try:
        current = _read_days(spark, store, before.where(_of_days(again))) if again else None
        if current is not None:
            left = current.join(gone, "id", "left_anti")
            new = new.unionByName(left.withColumn(DAY, F.to_date("occurred_at")))
        days = f"{store}/{folder}/days"
        new.withColumn("_batch", F.lit(number).cast("long")).hint("rebalance", c(DAY)).write.partitionBy(DAY).parquet(days)

        replaced = gone.withColumn("since", F.lit(number).cast("long"))
        if before is not None:
            replaced = replaced.unionByName(_newest(spark, store, "replaced", REPLACED))
        replaced.where(~_of_days(again)).hint("rebalance").write.parquet(f"{store}/{folder}/replaced")
    finally:
        gone.unpersist()

    more = (
        changes.where(_of_days(added_to))
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("changed"))
        .withColumns({"block": F.lit(None).cast("long"), "n_rows": F.lit(0).cast("long"), "batch": F.lit(folder)})
    )
    listing = (
        spark.read.schema(f"id long, {DAY} date")
        .parquet(days)
        .groupBy(DAY, F.shiftright("id", BLOCK_BITS).alias("block"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(DAY, "block", "n_rows", F.lit(0).cast("long").alias("changed"), F.lit(folder).alias("batch"))
        .unionByName(more)
    )
    if before is not None:
        listing = listing.unionByName(before.where(~_of_days(again)))
    listing.coalesce(1).write.parquet(f"{store}/{folder}/listing")
