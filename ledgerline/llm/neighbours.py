"""Approximate nearest neighbours over a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.tables import number_rows, ship_code, stored

DEGREE = 20
TURNS = 6
# Best partners that a node's neighbourhood proposes to each of its members.
PROPOSALS = 5
BEAM = 400
HOPS = 8


def usable_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows whose vector is finite, not zero and of the table's most frequent length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    length = lengths.first()
    return usable.filter(F.size("vector") == (length["n"] if length else 0))


def _matrix(blobs: list[bytes]) -> np.ndarray:
    """The vectors of some codes, in double precision."""
    codes = np.frombuffer(b"".join(blobs), dtype="<i4").reshape(len(blobs), -1)
    return np.ldexp(codes[:, 1:].view("<f4").astype(np.float64), codes[:, :1])


def _compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single-precision copies of the vectors, each after the power of two that it is scaled by."""
    for batch in batches:
        vectors = batch.column("vector")
        values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        powers = np.frexp(np.abs(values).max(axis=1, keepdims=True))[1].astype("<i4")
        scaled = np.ldexp(values, -powers).astype("<f4")
        codes = pa.array([v.tobytes() for v in np.hstack([powers, scaled.view("<i4")])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), codes], ["node", "code"])


def _proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a neighbourhood, the members nearest to it."""
    for batch in batches:
        nodes, others, gaps = [], [], []
        for group in batch.column("around"):
            members = group.as_py()
            ids = np.array([m["member"] for m in members])
            x = _matrix([m["code"] for m in members])
            norms = (x * x).sum(axis=1)
            far = norms[:, None] + norms[None] - 2 * (x @ x.T)
            np.fill_diagonal(far, np.inf)
            best = np.argsort(far, axis=1)[:, : min(PROPOSALS, len(ids) - 1)]
            nodes.append(np.repeat(ids, best.shape[1]))
            others.append(ids[best].ravel())
            gaps.append(np.take_along_axis(far, best, axis=1).ravel())
        flat = [np.concatenate(x) if x else np.empty(0) for x in (nodes, others, gaps)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64()), pa.array(flat[2], pa.float64())],
            ["node", "other", "gap"],
        )


def _both_ways(graph: DataFrame, turn: int) -> DataFrame:
    """Each node with its neighbours and as many nodes, drawn by hash, that count it as theirs."""
    forward = graph.select(F.col("node").alias("center"), F.col("other").alias("member"))
    drawn = Window.partitionBy("center").orderBy(F.xxhash64("member", F.lit(turn)), "member")
    backward = (
        graph.select(F.col("other").alias("center"), F.col("node").alias("member"))
        .withColumn("_draw", F.row_number().over(drawn))
        .filter(F.col("_draw") <= DEGREE)
        .drop("_draw")
    )
    return forward.unionByName(backward).distinct()


def neighbour_graph(codes: DataFrame, n_nodes: int) -> DataFrame:
    """The ``DEGREE`` nearest known neighbours of every node: node, other, gap.

    Starts from arbitrary neighbours.  In every turn, neighbours of one node
    are compared with each other, and each keeps the nearest it has met.
    """
    steps = np.random.default_rng(7).choice(max(1, n_nodes - 1), min(DEGREE, max(1, n_nodes - 1)), replace=False) + 1
    graph = codes.select(
        "node", F.explode(F.array(*(F.pmod(F.col("node") + int(s), F.lit(n_nodes)) for s in steps))).alias("other")
    ).filter(F.col("node") != F.col("other"))
    graph = graph.withColumn("gap", F.lit(float("inf")).cast("double"))
    nearest = Window.partitionBy("node").orderBy("gap", "other")
    for turn in range(TURNS):
        around = _both_ways(graph, turn).unionByName(codes.select(F.col("node").alias("center"), F.col("node").alias("member")))
        met = (
            around.join(codes.withColumnRenamed("node", "member"), "member")
            .groupBy("center")
            .agg(F.collect_list(F.struct("member", "code")).alias("around"))
            .filter(F.size("around") > 1)
            .select("around")
            .mapInArrow(_proposals, "node long, other long, gap double")
        )
        graph = stored(
            met.unionByName(graph)
            .groupBy("node", "other")
            .agg(F.min("gap").alias("gap"))
            .withColumn("_rank", F.row_number().over(nearest))
            .filter(F.col("_rank") <= DEGREE)
            .drop("_rank"),
            "neighbours",
        )
    return graph


def _advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure the nodes that a query has just reached."""
    for batch in batches:
        queries, nodes, gaps = [], [], []
        for query, code, group in zip(*(batch.column(i) for i in range(3)), strict=True):
            members = group.as_py()
            gap = ((_matrix([m["code"] for m in members]) - _matrix([code.as_py()])) ** 2).sum(axis=1)
            queries.append(np.full(len(members), query.as_py()))
            nodes.append(np.array([m["node"] for m in members]))
            gaps.append(gap)
        flat = [np.concatenate(x) if x else np.empty(0) for x in (queries, nodes, gaps)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64()), pa.array(flat[2], pa.float64())],
            ["query", "node", "gap"],
        )


def _search(queries: DataFrame, graph: DataFrame, codes: DataFrame) -> DataFrame:
    """Nodes nearest to each query: follow the links of its best nodes, hop by hop."""
    links = stored(_both_ways(graph, TURNS), "links")
    own = codes.join(queries, F.col("node") == F.col("query")).select("query", F.col("code").alias("own"))
    best = Window.partitionBy("query").orderBy("gap", "node")
    front = queries.select("query", F.col("query").alias("node"))
    seen = front.withColumns({"gap": F.lit(float("inf")).cast("double"), "hop": F.lit(0)})
    for hop in range(1, HOPS + 1):
        reached = (
            front.join(links, F.col("node") == F.col("center"))
            .select("query", F.col("member").alias("node"))
            .distinct()
            .join(seen.select("query", "node"), ["query", "node"], "left_anti")
        )
        measured = (
            reached.join(codes, "node")
            .groupBy("query")
            .agg(F.collect_list(F.struct("node", "code")).alias("reached"))
            .join(own, "query")
            .select("query", "own", "reached")
            .mapInArrow(_advance, "query long, node long, gap double")
        )
        seen = stored(seen.unionByName(measured.withColumn("hop", F.lit(hop))), "seen")
        beam = seen.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= BEAM)
        front = beam.filter(F.col("hop") == hop).select("query", "node")
    return beam.filter(F.col("hop") > 0).select("query", "node")


def nearest(
    rows: DataFrame, every: int, count: int = 10, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest rows found for each row whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    of the original vectors in double precision; equal distances go by the
    smaller vec_id.  A query never finds its own row, but may find a repeated
    one.  Vectors that are null, zero, of an odd length or hold null or
    non-finite components take no part.
    """
    ship_code(rows.sparkSession)
    nodes = number_rows(usable_vectors(rows, vec_id, vector), "vec_id", "vector").withColumnRenamed("row_no", "node")
    size = nodes.agg(F.max("n_rows")).first()[0] or 0
    codes = stored(nodes.select("node", "vector").mapInArrow(_compact, "node long, code binary"), "codes")
    queries = nodes.filter(F.col("vec_id") % every == 0).select(F.col("node").alias("query"))
    found = _search(queries, neighbour_graph(codes, size), codes)
    a = nodes.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("_a"))
    b = nodes.select("node", "vec_id", F.col("vector").alias("_b"))
    squares = F.zip_with("_a", "_b", lambda x, y: (x - y) * (x - y))
    nearest_first = Window.partitionBy("query").orderBy("score", "vec_id", "node")
    return (
        found.join(a, "query")
        .join(b, "node")
        .withColumn("score", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)))
        .withColumn("rank", F.row_number().over(nearest_first))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
