"""Reduce an append-only raw table to the latest-loaded version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_order(df: DataFrame, key: str, loaded_at: str, columns: Sequence[str] | None = None) -> list:
    """A fixed order among rows of one key and one load time.

    Such rows count as one delivery; when their contents differ, the row
    with the greatest values (column by column, NULL last) is the one kept,
    so every run and every plan picks the same row.  ``columns`` limits the
    comparison to some columns.
    """
    compared = df.columns if columns is None else columns
    return [F.col(x).desc_nulls_last() for x in compared if x not in (key, loaded_at)]


def latest_version(
    df: DataFrame,
    key: str = "id",
    loaded_at: str = "_loaded_at",
    ties: Sequence[str] | None = None,
    together: bool = False,
) -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``loaded_at``.

    Rows of one key that tie on the load time are re-deliveries of one record
    and count as one; where their contents differ, :func:`tie_order` picks
    the same one in every run.  ``ties`` names the columns it compares (all by
    default).  Columns left out of it can be pruned from the scan: a wide JSON
    payload is then never read for a count.
    Rows are brought together by key before they are sorted.  Else Spark would
    sort each part of the files too, to cut re-delivered rows before the shuffle,
    and a task would hold a whole part in memory.  ``together`` says that the
    rows of a key are on one task already, as after a join by key.
    """
    if not together:
        df = df.repartition(key)
    w = Window.partitionBy(key).orderBy(
        F.col(loaded_at).desc_nulls_last(), *tie_order(df, key, loaded_at, ties)
    )
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def with_any_version(df: DataFrame, condition: Column, key: str = "id") -> DataFrame:
    """All versions of the records of which some version meets ``condition``.

    Before :func:`latest_version`, this leaves out records that a report on
    recent times cannot need.  They pass a hash look-up by key, and are neither
    sorted nor ranked; on a large table Spark drops most of them at the scan.
    """
    met = df.where(condition).select(key).distinct()
    return df.join(met.hint("shuffle_hash"), key, "left_semi").select(*df.columns)
