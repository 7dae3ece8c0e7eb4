"""Deal rows out to shards in a reproducible shuffled order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import number_rows

# A walk longer than this has a chance below 1 in 10^30 for any table size.
MAX_WALK = 20


def shuffled_position(row_no: Column, n_rows: Column, seed: int) -> Column:
    """Where row ``row_no`` of ``n_rows`` comes in the shuffled order (0 to ``n_rows`` - 1).

    The number is split into two digits; four Feistel rounds add a hash of one
    digit to the other.  The digits cover a few more numbers than there are
    rows, so a result beyond the last row is permuted again (cycle walking).
    """
    width = F.ceil(F.sqrt(n_rows.cast("double"))).cast("long")
    high = F.ceil(n_rows / width).cast("long")

    def permuted(x: Column) -> Column:
        left, right = F.floor(x / width).cast("long"), F.pmod(x, width)
        for turn in range(2):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * turn)), high), high)
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * turn + 1)), width), width)
        return left * width + right

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        permuted(row_no),
        lambda x, _: F.when(x < n_rows, x).otherwise(permuted(x)),
    )
    return F.when(walked < n_rows, walked).otherwise(F.raise_error(F.lit("the walk left the table")).cast("long"))


def assign_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: row counts of the shards differ by one at most.

    The order of the table under ``order_by`` numbers the rows; a permutation
    of those numbers decides the rest, so the same table always gives the same
    shards and any row's place can be computed from its number alone.  Rows
    may repeat and hold nulls (nulls sort first); an empty table stays empty.
    """
    numbered = number_rows(rows, *order_by)
    position = shuffled_position(F.col("row_no"), F.col("n_rows"), seed)
    return (
        numbered.withColumn("_position", position)
        .withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
        .drop("_position", "row_no", "n_rows")
    )
