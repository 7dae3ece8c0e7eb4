"""Find near-duplicate texts by word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import components, ship_code, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Coordinates of a signature; one byte of each minimum is kept.
COORDINATES = 64
# Documents are posted under the first coordinates only.  A pair at the
# similarity threshold misses all twelve once in 17 million times.
POSTED = 12
# A pair at the threshold has 48 equal coordinates on average, and fewer than
# 30 less than once in a million times.
MIN_COLLISIONS = 30

# Most documents, and most shingles, that one task compares with one another.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_random = np.random.default_rng(20240210)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64th."""
    inverse = pow(_BASE, -1, 1 << 64)
    grow = np.full(n, _BASE, dtype=np.uint64)
    shrink = np.full(n, inverse, dtype=np.uint64)
    grow[0] = shrink[0] = 1
    return np.multiply.accumulate(grow), np.multiply.accumulate(shrink)


class Shingler:
    """Sorted distinct 64-bit hashes of a text's five-word shingles."""

    def __init__(self) -> None:
        self.grow, self.shrink = _powers(1 << 16)

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").translate(_LOWER).split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        body = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(body) > len(self.grow):
            self.grow, self.shrink = _powers(2 * len(body))
        sums = np.zeros(len(body) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[body] * self.grow[: len(body)], out=sums[1:])
        gaps = np.flatnonzero(body == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(body)]])
        if len(words) > SHINGLE_WORDS:
            starts, ends = starts[: 1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1 :]
        else:
            starts, ends = starts[:1], ends[-1:]
        hashes = (sums[ends] - sums[starts]) * self.shrink[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(hashes ^ (hashes >> np.uint64(29)))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of the coordinates' hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return least


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        sizes, keys, posts, marks = [], [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            shingles = shingler(text)
            sizes.append(len(shingles))
            least = _signature(shingles)
            both = (shingles.sum(dtype=np.uint64), (shingles * shingles).sum(dtype=np.uint64), len(shingles))
            keys.append(np.array(both, dtype=np.uint64).tobytes())
            posts.append(least[:POSTED].view(np.int64))
            marks.append((least >> np.uint64(24)).astype(np.uint8).tobytes())
        flat = np.concatenate(posts) if posts else np.empty(0, dtype=np.int64)
        posted = pa.ListArray.from_arrays(pa.array(np.arange(len(posts) + 1, dtype=np.int32) * POSTED), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                posted,
                pa.array(marks, pa.binary()),
            ],
            ["doc_id", "text_hash", "n_shingles", "set_key", "posts", "marks"],
        )


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join all nodes reachable from one another, one fewer than the nodes of each class.

    ``near(i, others)`` says which of ``others`` are linked with ``i``.  A node
    that has been reached is skipped from then on.
    """
    edges, left = [], np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = near(i, left)
            edges += [(i, int(j)) for j in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return edges


def _collisions(members: list[dict]) -> list[tuple[int, int]]:
    marks = np.frombuffer(b"".join(m["marks"] for m in members), dtype=np.uint8).reshape(-1, COORDINATES)
    return _forest(len(members), lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= MIN_COLLISIONS)


def _similar(members: list[dict]) -> list[tuple[int, int]]:
    """Links between texts whose full shingle sets overlap by at least 75 %."""
    shingler = Shingler()
    sets = [shingler(m["text"]) for m in members]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(len(names), dtype=bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= MIN_PERCENT * np.maximum(sizes[others], sizes[i])
        hit = np.zeros(len(others), dtype=bool)
        tried = others[fits]
        if len(tried):
            mine[flat[starts[i] : starts[i + 1]]] = True
            ends = np.cumsum(sizes[tried])
            at = np.arange(ends[-1]) + np.repeat(starts[tried] - ends + sizes[tried], sizes[tried])
            common = np.add.reduceat(mine[flat[at]].astype(np.int64), ends - sizes[tried])
            mine[flat[starts[i] : starts[i + 1]]] = False
            hit[fits] = 100 * common >= MIN_PERCENT * (sizes[tried] + sizes[i] - common)
        return hit

    return _forest(len(members), near)


def _linked(members: DataFrame, group: list[str], weight: Column, most: int, payload: str, link: Callable) -> DataFrame:
    """Edges ``a``-``b`` that ``link`` finds among the members of each group.

    A group heavier than ``most`` is split into blocks, and every two blocks
    meet in a task of their own, so no task holds a whole large group.
    """
    sums = members.groupBy(*group).agg(F.sum(weight).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    sums = sums.filter("_n > 1").select(*group, F.ceil(F.col("_sum") / most).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    grouped = (
        members.join(sums, group)
        .select(*group, "id", payload, block.alias("_own"), other.alias("_other"))
        .groupBy(*group, F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
        .agg(F.collect_list(F.struct("id", payload)).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.column("members"):
                group_members = row.as_py()
                found += [(group_members[i]["id"], group_members[j]["id"]) for i, j in link(group_members)]
            ends = [pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Classes of texts linked by a shingle similarity of 0.75 or more.

    1. Texts with equal shingle sets become one entry.
    2. Entries are posted under coordinate-value pairs of their signatures.
       Within a posting list, entries with enough equal coordinates are
       merged, skipping those that are merged already.  The result is a set of
       families that no link leaves.
    3. Within each family, links are confirmed on the full shingle sets.

    Every row of ``docs`` gives one row: doc_id, text_hash, n_shingles,
    component_id (the smallest doc_id of its class) and kept (true for that
    document).  Texts without words are linked with nothing.  A null id comes
    last: its row is kept only where its class has no other id.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    profiles = stored(
        source.select("doc_id", "text_hash", "text").mapInArrow(
            _profiles,
            "doc_id long, text_hash long, n_shingles long, set_key binary, posts array<long>, marks binary",
        ),
        "profiles",
    )
    # One entry per shingle set, named by a number of its own.
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    entries = stored(
        profiles.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min(row).alias("_row"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("posts").alias("posts"),
            F.first("marks").alias("marks"),
        )
        .select("set_key", "_row.doc_id", "_row.text_hash", "n_shingles", "posts", "marks")
        .withColumn("id", F.monotonically_increasing_id()),
        "entries",
    )
    posts = entries.select("id", "marks", F.posexplode("posts").alias("coordinate", "value"))
    families = stored(
        components(_linked(posts, ["coordinate", "value"], F.lit(1), BLOCK_DOCS, "marks", _collisions)), "families"
    )
    members = (
        families.join(entries.select("id", "doc_id", "text_hash", "n_shingles"), "id")
        .withColumnRenamed("component", "family")
        .alias("m")
    )
    same = F.col("m.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("m.text_hash") == F.col("s.text_hash"))
    with_text = (
        source.alias("s")
        .join(members, same)
        .select("family", "id", "n_shingles", F.col("text").cast("binary").alias("text"))
    )
    links = _linked(with_text, ["family"], F.col("n_shingles"), BLOCK_SHINGLES, "text", _similar)
    classes = entries.select("id", "set_key", "doc_id").join(components(links), "id", "left")
    least = classes.groupBy(F.coalesce("component", "id").alias("component")).agg(F.min("doc_id").alias("component_id"))
    named = (
        classes.withColumn("component", F.coalesce("component", "id"))
        .join(least, "component")
        .select("set_key", "component_id")
    )
    found = profiles.select("doc_id", "text_hash", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
