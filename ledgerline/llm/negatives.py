"""Hard negatives: rows of other labels that score almost as high as an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import ship_code, stored

POSITIVES = 5
NEGATIVES = 5
# A vector's components are scores in steps of 1/256.
SCALE = 256
# Rows, and anchors, that meet in one comparison, about.
BLOCK = 1024
LARGEST = (1 << 63) - 1
# Sums of whole numbers below this are exact in double precision.
EXACT = 2.0**53
POSITIVE_TYPE = pa.schema([(c, pa.int64()) for c in ("anchor", "score", "vec_id", "row")])
NEGATIVE_TYPE = pa.schema([(c, pa.int64()) for c in ("anchor", "slot", "score", "vec_id", "row")])


def _integers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The scaled and floored vectors as rows of a matrix, short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * matrix)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``, held within 64 bits."""
    with np.errstate(over="ignore", invalid="ignore"):
        products = a @ b.T
        most = np.sqrt((a * a).sum(axis=1))[:, None] * np.sqrt((b * b).sum(axis=1))
        large = ~(most < EXACT) & np.any(a, axis=1)[:, None] & np.any(b, axis=1)
    products[large] = 0
    scores = products.astype(np.int64)
    for i, j in zip(*np.nonzero(large), strict=True):
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j], strict=True))
        scores[i, j] = max(-LARGEST, min(LARGEST, exact))
    return scores


def _compare(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Scores of a block of rows (columns) for a block of anchors (rows), and the other columns of both."""
    width = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (rows, anchors))
    scores = _inner_products(_integers(anchors.column("vector"), width), _integers(rows.column("vector"), width))
    plain = [{c: t.column(c).to_numpy() for c in ("row", "vec_id", "label")} for t in (rows, anchors)]
    return scores, *plain


def _first(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` of every group: by score from the top, then by id."""
    order = np.lexsort((row, vec_id, -score, group))
    places = np.arange(len(order))
    new = np.diff(group[order], prepend=-1) != 0
    return order[places - np.maximum.accumulate(np.where(new, places, 0)) < count]


def _best_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The first rows of each anchor's own label within one block."""
    if not rows.num_rows or not anchors.num_rows:
        return POSITIVE_TYPE.empty_table()
    scores, row, anchor = _compare(rows, anchors)
    fits = (anchor["label"][:, None] == row["label"]) & (anchor["row"][:, None] != row["row"])
    if rows.num_rows > POSITIVES:
        ranked = np.where(fits, scores, -LARGEST)
        fits &= scores >= np.partition(ranked, -POSITIVES, axis=1)[:, -POSITIVES, None]
    i, j = np.nonzero(fits)
    best = _first(i, scores[i, j], row["vec_id"][j], row["row"][j], POSITIVES)
    i, j = i[best], j[best]
    return pa.table([anchor["row"][i], scores[i, j], row["vec_id"][j], row["row"][j]], schema=POSITIVE_TYPE)


def _best_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The first rows of other labels in every slot of each anchor, within one block."""
    if not rows.num_rows or not anchors.num_rows:
        return NEGATIVE_TYPE.empty_table()
    scores, row, anchor = _compare(rows, anchors)
    limits = np.full((anchors.num_rows, POSITIVES), -1, dtype=np.int64)
    for k, known in enumerate(anchors.column("limits").to_pylist()):
        limits[k, : len(known)] = known
    least = np.where(limits >= 0, limits, LARGEST).min(axis=1)
    fits = (anchor["label"][:, None] != row["label"]) & (scores <= limits[:, :1]) & (scores >= _lowest(least)[:, None])
    i, j = np.nonzero(fits)
    slot = (limits[i] >= scores[i, j][:, None]).sum(axis=1)
    best = _first(i * (POSITIVES + 1) + slot, scores[i, j], row["vec_id"][j], row["row"][j], NEGATIVES)
    i, j, slot = i[best], j[best], slot[best]
    return pa.table([anchor["row"][i], slot, scores[i, j], row["vec_id"][j], row["row"][j]], schema=NEGATIVE_TYPE)


def _lowest(limit):
    """The least whole score that is at least 80 % of a limit of 0 or more."""
    return limit - limit // 5


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, choose, columns: pa.Schema) -> DataFrame:
    """Let every block of rows meet every block of anchors, each two in a group of their own."""
    across, down = (max(1, -(-n // BLOCK)) for n in (n_rows, n_anchors))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = rows.select("*", own(across).alias("_i"), every(down).alias("_j"))
    # Both sides stem from one table; new names tell their columns apart.
    right = anchors.select("*", every(across).alias("_i"), own(down).alias("_j"))
    right = right.toDF(*right.columns)
    kinds = ", ".join(f"{c} long" for c in columns.names)
    return left.groupBy("_i", "_j").cogroup(right.groupBy("_i", "_j")).applyInArrow(choose, kinds)


def _top(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The first ``count`` of every group; Spark cuts each task's share before it is shuffled."""
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= count).drop("_rank")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """The five hardest negatives for each anchor and each of its five best positives.

    A score is the inner product of two vectors after ``floor(256 * x)`` of
    each component; higher scores come first, then smaller ids.  An anchor's
    positives are the first other rows of its label.  A negative of a positive
    has another label and 80 to 100 % of the positive's score.

    The positives' scores are the upper limits of overlapping windows.  They
    part all scores into slots, and only the first five rows of a slot can
    matter: each block of rows gives its own, which are then merged.  The
    windows of one anchor are suffixes of its slots.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null id, label or vector, or with a null
    or non-finite component take no part.  Repeated rows count one by one, so a
    copy of an anchor is one of its positives and an anchor of its own.  A
    shorter vector counts as ending in zeros.  Scores beyond 64 bits count as
    the largest number that fits.  Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_code(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    usable = stored(usable.withColumn("row", F.monotonically_increasing_id()), "labelled_vectors")
    sizes = usable.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    anchors = usable.filter("is_anchor").drop("is_anchor")
    usable = usable.drop("is_anchor")

    positives = _top(_in_blocks(usable, anchors, *sizes, _best_positives, POSITIVE_TYPE), POSITIVES, "anchor")
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "row")))
    # Below a score of zero, 80 % of it is more than all of it: no negative fits.
    positives = stored(positives.filter("score >= 0").groupBy("anchor").agg(in_order.alias("positives")), "positives")

    limits = positives.select("anchor", F.transform("positives", lambda p: -p["below"]).alias("limits"))
    limited = anchors.join(limits, F.col("row") == F.col("anchor")).drop("anchor")
    slots = _top(_in_blocks(usable, limited, *sizes, _best_negatives, NEGATIVE_TYPE), NEGATIVES, "anchor", "slot")
    merged = slots.groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "row", "slot"))).alias("negatives")
    )

    each = positives.join(merged, "anchor").select("anchor", "negatives", F.posexplode("positives").alias("place", "positive"))
    limit = -F.col("positive.below")
    suffix = F.slice(F.filter("negatives", lambda n: n["slot"] > F.col("place")), 1, NEGATIVES)

    def near(negative: Column) -> Column:
        return 100 * -negative["below"].cast("decimal(20,0)") >= 80 * limit.cast("decimal(20,0)")

    answers = each.select(
        "anchor",
        F.col("positive.vec_id").alias("positive_id"),
        limit.alias("positive_score"),
        F.posexplode(F.filter(suffix, near)).alias("at", "negative"),
    )
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return answers.join(names, "anchor").select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.below")).alias("negative_score"),
    )
