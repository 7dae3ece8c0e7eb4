"""Intermediate tables, row numbers and connected components shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.sinks import scratch_location

# Bits that monotonically_increasing_id leaves for the position in a partition.
POSITION_BITS = 33


def ship_code(spark: SparkSession) -> None:
    """Send this library to the executors, whose Python workers import it."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    if any(name.startswith(f"{package.name}-") for name in context._python_includes):
        return
    folder = tempfile.mkdtemp(prefix=f"{package.name}-")
    archive = f"{folder}/{package.name}-{Path(folder).name.rpartition('-')[2]}"
    context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and read them back.

    Cuts the lineage: later jobs read the files, so losing an executor never
    repeats the work before them, and values that depend on how rows were
    dealt out stay fixed.
    """
    path = scratch_location(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_hash(text: Column) -> Column:
    """A 64-bit fingerprint of a text; with the document's id it names a row."""
    return F.xxhash64(text)


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``row_no`` (0, 1, ... in the given order) and ``n_rows``.

    Rows are sorted into ranges and numbered within each; the start of each
    range comes from a table with one row per range.  No task sees more than
    its own range.  Rows equal in every ordering column are interchangeable.
    """
    at = F.col("_at")
    placed = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "numbered",
    )
    placed = placed.withColumn("_range", F.shiftright(at, POSITION_BITS))
    in_order = Window.orderBy("_range")
    ranges = (
        placed.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.sum("_n").over(in_order) - F.col("_n"))
        .withColumn("n_rows", F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .drop("_n")
    )
    position = at.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    # One row per sorted range, so never more rows than the job has tasks.
    return (
        placed.join(F.broadcast(ranges), "_range")
        .withColumn("row_no", F.col("_start") + position)
        .drop("_at", "_range", "_start")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``id`` -> ``component``, its smallest id.

    ``edges`` has the columns ``a`` and ``b``.  Distributed union-find: each
    turn first points the larger neighbours of a node at its smallest
    neighbour, then does the same among its smaller neighbours, until no edge
    changes.  The number of turns grows with the logarithm of the longest
    path.  Only nodes with an edge are returned; an empty graph gives none.
    """
    links = stored(_descending(edges), "links")
    before = None
    while True:
        links = stored(_hook(_hook(links, larger=True), larger=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def _descending(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the smaller) neighbours of each node at its smallest neighbour."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
    joined = around.join(least, "a")
    if larger:
        return _descending(joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b")))
    to_least = joined.select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return _descending(to_least.unionByName(least.select("a", F.col("_m").alias("b"))))
