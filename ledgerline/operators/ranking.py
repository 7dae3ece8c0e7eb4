"""Exact ranks within groups that stay distributed when many rows have no key.

``row_number`` over ``Window.partitionBy(keys)`` sends each group to one task.
One person, account or invoice bounds such a group, but rows without a key can
be a large share of a table.  Rows with a NULL in any key column are therefore
sorted into ranges by ``(keys, order)``, and each task numbers the groups of its
own range.  Only the first group of a range can have begun in an earlier one,
so one number per task completes the ranks.  The result is the same exact
``row_number`` as the window, including its tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the task index above bit 33


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    conds = [left[k].eqNullSafe(right[f"{prefix}{i}"]) for i, k in enumerate(keys)]
    return reduce(lambda a, b: a & b, conds)


def _without_key(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = row number within ``keys`` (NULL keys group together) by ``order``.

    ``order`` must end in a column that makes the order total apart from
    identical rows, such as the record id.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    with_key = df.where(~_without_key(keys)).withColumn(name, F.row_number().over(window))
    others = df.where(_without_key(keys))
    return with_key if others.isEmpty() else with_key.unionByName(_rank_by_range(others, keys, order, name))


def _rank_by_range(df: DataFrame, keys: list[str], order: Sequence[Column], name: str) -> DataFrame:
    sort_spec = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_pos", F.monotonically_increasing_id())
        # Positions must not change between the reads below.
        .checkpoint(eager=True)
    )
    in_range = Window.partitionBy("_range", *keys).orderBy("_pos")
    numbered = positioned.withColumn("_range", F.shiftright("_pos", _POS_BITS)).withColumn(
        "_number", F.row_number().over(in_range)
    )
    starts = F.broadcast(_rows_before_ranges(numbered, keys))
    begun = F.when(F.struct(*keys).eqNullSafe(F.col("_first")), F.col("_before")).otherwise(F.lit(0))
    return numbered.join(starts, "_range").select(*df.columns, (F.col("_number") + begun).cast("int").alias(name))


def _rows_before_ranges(numbered: DataFrame, keys: list[str]) -> DataFrame:
    """One row per range: its first group and how many rows of that group lie in earlier ranges.

    A group that goes on in a later range is the last one of every range before.
    """
    group = F.struct(*keys)
    ends = numbered.groupBy("_range").agg(
        F.min_by(group, "_pos").alias("_first"),
        F.max_by(group, "_pos").alias("_last"),
        F.max_by("_number", "_pos").alias("_rows"),
    )
    earlier = ends.select(F.col("_range").alias("_earlier"), "_last", "_rows")
    goes_on = F.col("a._first").eqNullSafe(F.col("b._last")) & (F.col("b._earlier") < F.col("a._range"))
    return (
        ends.select("_range", "_first").alias("a")
        .join(earlier.alias("b"), goes_on, "left")
        .groupBy("_range")
        .agg(F.first("_first").alias("_first"), F.coalesce(F.sum("b._rows"), F.lit(0)).alias("_before"))
    )


def lag_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row within ``keys`` by ``order``.

    Rows with all keys use the window ``lag``.  Rows without are ranked across
    tasks and joined on (keys, rank - 1).  ``order`` must be total (end in a
    unique column).
    """
    keys = list(keys)
    with_key = df.where(~_without_key(keys)).withColumn(
        name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    )
    ranked = _rank_by_range(df.where(_without_key(keys)), keys, order, "_lag_rank")
    prev = ranked.select(
        *[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)],
        (F.col("_lag_rank") + 1).alias("_lag_next"),
        F.col(value).alias(name),
    )
    cond = _null_safe_match(ranked, prev, keys, "_lk") & (ranked["_lag_rank"] == prev["_lag_next"])
    return with_key.unionByName(ranked.join(prev, cond, "left").select(*df.columns, name))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every group by ``order`` (rows with a NULL key included).

    ``row_number() = 1`` is planned with a partial group limit on the map side,
    so even a huge group ships one row per task to the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where(
        F.col("_first_rank") == 1
    ).drop("_first_rank")
