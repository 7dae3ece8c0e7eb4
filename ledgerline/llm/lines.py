"""Find and remove lines that occur elsewhere in a corpus, also slightly changed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import components, ship_code, stored

# Characters in a shingle; one shingle starts at each character that has enough to its right.
SHINGLE_CHARS = 12
# Signatures take only the shingles that start a word, or any character of a run
# without spaces, up to the line's end.  They propose pairs; all shingles decide.
SIGNATURE_SHINGLES = rf"(?s)(?=(.{{1,{SHINGLE_CHARS}}}))(?:[^ ]{{1,{SHINGLE_CHARS - 1}}}(?: +|$)|.)"
# Constants whose exclusive-or with the hashes reorders them, one per minimum.
ORDERS = np.random.default_rng(11).integers(-(1 << 63), (1 << 63) - 1, 32)
# Six bands of two minima: a pair at the threshold shares none once in 140 times,
# and may still be joined through other copies.
BANDS = 6
MIN_SIMILARITY = 0.75
# Two bits of every minimum make a sketch.  Of 32 minima, a pair at the threshold
# shows more than 16 that differ once in 70,000 times, unrelated lines almost always.
ALL_PAIRS_OF_BITS = 0x5555555555555555
MAX_DIFFERENT = 16
# Most lines that one comparison within a band holds from each side, about.
BLOCK_LINES = 500
# Most characters that are hashed at once, unless a single line has more.
CHUNK_CHARS = 1_000_000

# Stands after each line's last character; no text can hold it.
_END = "\ud800"
_FACTORS = np.random.default_rng(12).integers(0, 1 << 64, 6, dtype=np.uint64) | np.uint64(1)


def _split_lines(docs: DataFrame) -> DataFrame:
    """Every line with any text, in lower case, with the key of its text."""
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (
        lines.withColumn("line", F.trim(F.lower("line")))
        .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("line_key", F.unhex(F.md5("line")))
    )


def _chunks(lines: list[str]) -> list[tuple[int, int]]:
    """Where to cut a list of lines, so that few characters are hashed at once."""
    chunk = np.cumsum([len(line) for line in lines]) // CHUNK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(lines)]
    return list(pairwise(cuts)) if lines else []


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[5]
    return h ^ (h >> np.uint64(29))


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the 12 characters from each one on, and where each line starts."""
    end = _END * SHINGLE_CHARS
    chars = np.frombuffer((end.join(lines) + end).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum([0, *(len(line) + SHINGLE_CHARS for line in lines[:-1])])
    one = chars.astype(np.uint64)
    two = one[:-1] * _FACTORS[0] + one[1:]
    four = two[:-2] * _FACTORS[1] + two[2:]
    return _mixed(four[:-8] * _FACTORS[2] + four[4:-4] * _FACTORS[3] + four[8:]), starts


def _shingle_sets(lines: list[str]) -> Iterator[frozenset[int]]:
    for i, j in _chunks(lines):
        hashes, starts = _shingles(lines[i:j])
        for line, start in zip(lines[i:j], starts.tolist(), strict=True):
            yield frozenset(hashes[start : start + len(line) - SHINGLE_CHARS + 1].tolist())


def _sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and sketch of each line, from its smallest shingle hash in every order."""
    number = np.arange(BANDS, dtype=np.uint64)[:, None]
    shifts = 2 * np.arange(len(ORDERS))[:, None]
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.list_value_length(batch.column("hashes")).to_numpy()
        hashes = batch.column("hashes").flatten().to_numpy()
        least = np.stack([np.minimum.reduceat(hashes ^ x, np.cumsum(sizes) - sizes) for x in ORDERS])
        pairs = least[: 2 * BANDS].view(np.uint64)
        bands = _mixed(pairs[::2] * _FACTORS[4] + pairs[1::2] + number).view(np.int64)
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        sketch = np.bitwise_or.reduce((least & 3) << shifts, axis=0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_key"), pa.ListArray.from_arrays(ends, pa.array(bands.T.ravel())), pa.array(sketch)],
            ["line_key", "bands", "sketch"],
        )


def _signatures(lines: DataFrame) -> DataFrame:
    """Bands and sketch of each distinct line that has a shingle."""
    shingles = F.regexp_extract_all("line", F.lit(SIGNATURE_SHINGLES), F.lit(1))
    return (
        lines.filter(F.length("line") >= SHINGLE_CHARS)
        .select("line_key", F.transform(shingles, lambda s: F.xxhash64(s)).alias("hashes"))
        .mapInArrow(_sign_lines, "line_key binary, bands array<long>, sketch long")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )


def _alike(a: Column, b: Column) -> Column:
    """Whether two sketches have enough in common for a closer look."""
    bits = a.bitwiseXOR(b)
    return F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(ALL_PAIRS_OF_BITS))) <= MAX_DIFFERENT


def _similar(a: frozenset[int], b: frozenset[int]) -> bool:
    """Whether two shingle sets overlap by 75 % or more."""
    if min(len(a), len(b)) < MIN_SIMILARITY * max(len(a), len(b)):
        return False
    # common / (a + b - common) >= 0.75, with the overlap taken once.
    return len(a & b) * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (len(a) + len(b))


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (_shingle_sets(batch.column(c).to_pylist()) for c in ("line_a", "line_b"))
        similar = pa.array([_similar(a, b) for a, b in zip(*sides, strict=True)], pa.bool_())
        yield batch.select(["a", "b"]).filter(similar)


def _compared(lines: DataFrame, signatures: DataFrame, wanted: DataFrame) -> DataFrame:
    """What the wanted lines are compared by: id, sketch and text."""
    keys = signatures.select("id", "line_key", "sketch").join(wanted, "id")
    return (
        lines.select("line_key", "line")
        .join(keys, "line_key")
        .groupBy("id")
        .agg(F.first("sketch").alias("sketch"), F.first("line").alias("line"))
    )


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each meeting, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        meeting = batch.column("meeting").to_numpy()
        if held and held[-1].column("meeting")[0].as_py() != meeting[0]:
            yield pa.Table.from_batches(held)
            held = []
        for i, j in pairwise([0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(meeting)]):
            held.append(batch.slice(i, j - i))
            if j < len(meeting):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _new_links(rows: pa.Table) -> list[tuple[int, int]]:
    """Links between the classes of one meeting, none that earlier ones imply."""
    ids, classes, sketches = (rows.column(c).to_numpy() for c in ("id", "class", "sketch"))
    left, outside = (rows.column(c).to_numpy() for c in ("left", "outside"))
    x, y = np.flatnonzero(left), np.flatnonzero(~left)
    bits = sketches[x, None] ^ sketches[y]
    alike = np.bitwise_count((bits | (bits >> 1)) & ALL_PAIRS_OF_BITS) <= MAX_DIFFERENT
    alike &= (classes[x, None] != classes[y]) & (~outside[y] | (ids[x, None] < ids[y]))
    at = np.nonzero(alike)
    pairs = np.stack([x[at[0]], y[at[1]]])
    if not pairs.size:
        return []
    close = np.unique(pairs)
    sets = dict(zip(close.tolist(), _shingle_sets(rows.column("line").take(pa.array(close)).to_pylist()), strict=True))
    joined: dict[int, int] = {}

    def root(c: int) -> int:
        while c in joined:
            c = joined[c]
        return c

    found = []
    for i, j in pairs.T.tolist():
        a, b = root(int(classes[i])), root(int(classes[j]))
        if a != b and _similar(sets[i], sets[j]):
            joined[max(a, b)] = min(a, b)
            found.append((a, b))
    return found


def _link_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _meetings(batches):
        found = _new_links(rows)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])


def _links_between_classes(banded: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame:
    """Classes to join, ``a``-``b``, because lines of a common band are similar.

    Lines of one class need no comparison.  So the lines outside the largest
    class of a band are compared with all of its lines.  Both are dealt into
    blocks, and every two blocks have a meeting of their own, on any task.
    """
    placed = stored(
        banded.join(classes, "id", "left").select("band", "id", F.coalesce("component", "id").alias("class")),
        "line_bands",
    )
    mixed = (
        placed.groupBy("band", "class")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band")
        .agg(F.sum("n").alias("_all"), F.max("n").alias("_most"), F.max_by("class", F.struct("n", "class")).alias("_main"))
        .filter("_all > _most")
    )
    members = placed.join(mixed, "band")

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), F.ceil(n / BLOCK_LINES)).cast("int")

    def every_block(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), (F.ceil(n / BLOCK_LINES) - 1).cast("int")))

    everyone, others = F.col("_all"), F.col("_all") - F.col("_most")
    outside = F.col("class") != F.col("_main")
    left = members.filter(outside).withColumns({"_i": block(others), "_j": every_block(everyone)})
    right = members.withColumns({"_i": every_block(others), "_j": block(everyone)})
    met = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))
    return (
        met.select(F.xxhash64("band", "_i", "_j").alias("meeting"), "id", "class", "left", outside.alias("outside"))
        .join(compared, "id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_link_meetings, "a long, b long")
        .distinct()
    )


def duplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: doc_id, text_hash and line_no of every copy but the first.

    Lines are compared in lower case without outer blanks.  The shingles of a
    line are all its runs of 12 characters, so every character counts, with or
    without spaces; lines whose sets overlap by 75 % or more are copies, and
    copies of copies belong together.
    Signatures of the sets fall into bands; within a band, each line is first
    compared with the band's smallest, largest and one more line, then with
    every line that these links have not joined with it.  The exact overlap
    confirms a link.  One line of each class stays: the first by doc_id, then
    by position.

    Lines under 12 characters have only exact copies.  Blank lines are none and
    stay.  Null texts have no lines.  Rows repeated with id and text count as
    one document.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines = _split_lines(source)
    signatures = stored(_signatures(lines), "line_signatures")
    same_band = Window.partitionBy("band")
    hubs = F.array(F.min("id").over(same_band), F.max("id").over(same_band), F.min_by("id", F.xxhash64("id")).over(same_band))
    banded = signatures.select("id", F.explode("bands").alias("band")).withColumn("hubs", hubs)
    shared = stored(banded.filter(F.col("hubs")[0] < F.col("hubs")[1]), "shared_bands")
    compared = stored(_compared(lines, signatures, shared.select("id").distinct()), "compared_lines")
    pairs = (
        shared.select("id", F.explode("hubs").alias("hub"))
        .filter(F.col("id") != F.col("hub"))
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
    )

    def side(x: str) -> DataFrame:
        return compared.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("line").alias(f"line_{x}"))

    links = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(_alike(F.col("sketch_a"), F.col("sketch_b")))
        .select("a", "b", "line_a", "line_b")
        .mapInArrow(_similar_pairs, "a long, b long")
    )
    classes = components(links)
    between = stored(_links_between_classes(shared.select("band", "id"), classes, compared), "class_links")
    if not between.isEmpty():
        classes = components(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(between))
    classes = classes.join(signatures.select("id", "line_key"), "id").select("line_key", "component")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line_no")
    placed = (
        lines.select("line_key", place.alias("place"))
        .join(classes, "line_key", "left")
        .select("place", "component", F.when(F.col("component").isNull(), F.col("line_key")).alias("line_key"))
        .select("place", F.struct("component", "line_key").alias("class"))
    )
    placed = stored(placed, "line_places")
    first = placed.groupBy("class").agg(F.min("place").alias("first"), F.max("place").alias("final"))
    return (
        placed.join(first.filter(F.col("first") < F.col("final")), "class")
        .filter(F.col("place") > F.col("first"))
        .select("place.doc_id", "place.text_hash", "place.line_no")
        .distinct()
    )


def remove_lines(docs: DataFrame, gone: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the lines named by ``duplicate_lines`` out of the texts.

    Adds ``n_lines`` and ``n_removed``, in place of columns of that name.
    Documents without such lines stay as they are, also those with a null id or
    text.
    """
    per_doc = gone.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("_gone"))
    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64(f"d.{text}") == F.col("g.text_hash"))
    lines = F.split(F.col(f"d.{text}"), "\n")
    left = F.filter(lines, lambda x, i: ~F.array_contains("_gone", i))
    cleaned = F.when(F.col("_gone").isNull(), F.col(f"d.{text}")).otherwise(F.array_join(left, "\n"))
    return docs.alias("d").join(per_doc.alias("g"), same, "left").select(
        *(cleaned.alias(c) if c == text else F.col(f"d.{c}") for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )
