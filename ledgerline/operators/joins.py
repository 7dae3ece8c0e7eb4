"""Join helpers that keep NULL keys off a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_skip_null_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``; left rows with
    a NULL key bypass the shuffle.

    A NULL key never matches, yet in a shuffled outer join all NULL-key rows
    hash to the same partition.  Routing them around the join gives the same
    result (right columns NULL) without that hot partition.  The two inputs
    must not share column names.
    """
    shared = set(left.columns) & set(right.columns)
    if shared:
        raise ValueError(f"inputs share columns {sorted(shared)}; rename one side first")
    matched = left.where(F.col(left_key).isNotNull()).join(
        right, F.col(left_key) == F.col(right_key), "left"
    )
    unmatched = left.where(F.col(left_key).isNull()).select(
        *left.columns,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields],
    )
    return matched.unionByName(unmatched)


# Largest row count a caller may broadcast through ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Meant for dimension tables that are small by nature (campaigns, months).
    The count is one cheap job over that table.  Above the bound the join is
    left to the planner, where adaptive execution splits skewed partitions.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
