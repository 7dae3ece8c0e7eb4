"""Score the quality of texts with trees learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import ship_code, stored
from ledgerline.llm.trees import fit_trees

# Most labelled texts that the trees are fitted on.
MAX_EXAMPLES = 20_000
# Bytes that are measured at a time.
PIECE = 1 << 20

# Kinds of bytes; any other is an ASCII letter in lower case.
SPACES = b" \t\v\f\r"
LINE_END = b"\n"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = b".,;:'\"()-"
CALLS = b"!?"
BARS = b"|"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"
BEYOND_ASCII = bytes(range(128, 256))
KINDS = (SPACES, LINE_END, CAPITALS, DIGITS, STOPS, CALLS, BARS, SYMBOLS, BEYOND_ASCII)

# Bytes from the start of two neighbouring words that tell whether they are the same.
COMPARED = 8


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS), dtype=np.int64)
    for i, members in enumerate(KINDS):
        kinds[list(members)] = i
    return kinds


KIND = _kind_of_byte()
N_COUNTS = len(KINDS) + 1 + 3


def _count(data: np.ndarray, owner: np.ndarray, first: np.ndarray, n_texts: int) -> np.ndarray:
    """Bytes of each kind, words, repeated words and long words per text.

    ``owner`` is the text of each byte; words end where ``first`` marks a new text.
    """
    kind = KIND[data]
    n_kinds = len(KINDS) + 1
    counts = np.bincount(owner * n_kinds + kind, minlength=n_texts * n_kinds).reshape(n_texts, n_kinds)
    inside = kind > 1
    starts = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]]) | first))
    ends = np.flatnonzero(inside & np.concatenate([~inside[1:] | first[1:], [True]])) + 1
    length, of = ends - starts, owner[starts]
    same = np.zeros(len(starts), dtype=bool)
    if len(starts) > 1:
        same[1:] = (length[1:] == length[:-1]) & (of[1:] == of[:-1])
        for k in range(COMPARED):
            at = np.flatnonzero(same)
            at = at[length[at] > k]
            same[at] = data[starts[at] + k] == data[starts[at - 1] + k]
    words = [np.bincount(of, x, minlength=n_texts) for x in (None, same, length > 20)]
    return np.column_stack([counts, *words])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ratios per text, measured over all of it.

    Texts are read in pieces of a megabyte from their start; a word across two
    pieces counts twice.  Null and empty texts give zeros.
    """
    encoded = [(t or "").encode() for t in texts.to_pylist()]
    lengths = np.array([len(t) for t in encoded], dtype=np.int64)
    totals = np.zeros((len(encoded), N_COUNTS))
    group: list[tuple[int, bytes]] = []
    held = 0

    def measure() -> None:
        sizes = [len(piece) for _, piece in group]
        data = np.frombuffer(b"".join(piece for _, piece in group), dtype=np.uint8)
        owner = np.repeat(np.arange(len(group)), sizes)
        first = np.zeros(len(data), dtype=bool)
        first[np.cumsum([0, *sizes[:-1]])] = True
        np.add.at(totals, [text for text, _ in group], _count(data, owner, first, len(group)))

    for i, text in enumerate(encoded):
        for a in range(0, len(text), PIECE):
            piece = text[a : a + PIECE]
            if held + len(piece) > PIECE:
                measure()
                group, held = [], 0
            group.append((i, piece))
            held += len(piece)
    if group:
        measure()
    words = totals[:, len(KINDS) + 1]
    per_byte = totals[:, : len(KINDS) + 1] / np.maximum(lengths, 1)[:, None]
    per_word = np.column_stack([totals[:, -2:], lengths]) / np.maximum(words, 1)[:, None]
    return np.column_stack([per_byte, per_word, np.log1p(lengths)])


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measured = pa.array(list(text_statistics(batch.column("_text"))), pa.list_(pa.float64()))
        kept = [c for c in batch.schema.names if c != "_text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), measured], [*kept, "statistics"])


def fold(doc_id: Column) -> Column:
    """One of five parts that a document falls into by the checksum of its id; null: part 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """The probability that a text would be labelled 1: doc_id, held_out and score.

    Gradient-boosted trees judge the shares of kinds of characters, repeated
    and long words, and length.  They learn from labelled documents outside
    part 0 of :func:`fold`, at most ``MAX_EXAMPLES`` of them, drawn by a
    checksum of the id; the held-out part shows how well they do.  Only the text enters
    a score, so copies score alike; null and empty texts are scored as texts of
    length 0.  Null labels are left out.  Without labels, every score is a half.
    Repeated rows are scored each.  Other columns are ignored.
    """
    ship_code(docs.sparkSession)
    measured = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_text")).mapInArrow(
            _measure_all, "doc_id long, statistics array<double>"
        ),
        "text_statistics",
    )
    known = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("double").alias("label"))
    known = known.filter(F.col("label").isNotNull() & (fold(F.col("doc_id")) != 0))
    drawn = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "statistics", "label").limit(MAX_EXAMPLES)
    examples = drawn.select("statistics", "label").toArrow()
    n = examples.num_rows
    rows = examples.column("statistics").combine_chunks().flatten().to_numpy().reshape(n, -1) if n else np.zeros((0, 1))
    trees = fit_trees(rows, examples.column("label").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)
            found = trees.score(values) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score"
    )
