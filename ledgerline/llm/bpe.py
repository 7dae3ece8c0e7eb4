"""Byte-level byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import ship_code

# Unicode white space, spelled out since libraries disagree on control characters.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

NO_PAIR = 1 << 60
# Bytes of pieces and ids that one worker remembers.
MEMORY_BYTES = 130_000_000
BATCH_BYTES = 4_000_000


class SegmentTree:
    """Leftmost minimum over byte positions: the pair to merge next.

    Leaf ``i`` holds the rank of the pair that starts at byte ``i``, or
    ``NO_PAIR``.  A node holds ``rank << 32 | position``, so the smaller value
    is the lower rank, then the leftmost.
    """

    def __init__(self, ranks: list[int]) -> None:
        self.size = size = 1 << (len(ranks) - 1).bit_length()
        level = [r << 32 | i for i, r in enumerate(ranks)] + [NO_PAIR << 32] * (size - len(ranks))
        levels = [level]
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            levels.append(level)
        self.nodes = [0]
        for level in reversed(levels):
            self.nodes += level

    def put(self, at: int, rank: int) -> None:
        nodes, i = self.nodes, self.size + at
        nodes[i] = least = rank << 32 | at
        while i > 1:
            beside = nodes[i ^ 1]
            if beside < least:
                least = beside
            i >>= 1
            if nodes[i] == least:
                break
            nodes[i] = least


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank = len(piece), ranks.get
    end = list(range(1, n + 1))  # of the part that starts at a byte
    before = list(range(-1, n - 1))  # start of the part before it
    tree = SegmentTree([rank(piece[i : i + 2], NO_PAIR) for i in range(n - 1)])
    nodes, put = tree.nodes, tree.put
    while nodes[1] < NO_PAIR << 32:
        at = nodes[1] & 0xFFFFFFFF
        gone = end[at]
        end[at] = after = end[gone]
        if gone < n - 1:
            put(gone, NO_PAIR)
        if after < n:
            before[after] = at
            put(at, rank(piece[at : end[after]], NO_PAIR))
        else:
            put(at, NO_PAIR)
        if at:
            put(before[at], rank(piece[before[at] : after], NO_PAIR))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Recent(dict):
    """Results of a function for the strings asked for lately.

    When the newer half of the memory is full, the older half is dropped;
    strings that are asked for again move to the newer half.
    """

    def __init__(self, compute: Callable[[str], bytes], room: int) -> None:
        self.compute, self.older = compute, {}
        self.half = self.left = room // 2

    def __missing__(self, text: str) -> bytes:
        result = self.older.pop(text, None)
        if result is None:
            result = self.compute(text)
        self.left -= 220 + len(text) + len(result)
        if self.left < 0:
            self.older, self.left = dict(self), self.half
            self.clear()
        self[text] = result
        return result


class Encoder:
    """Texts -> ids as packed 32-bit numbers; remembers frequent pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.split = regex.compile(SPLIT).findall
        self.pieces = Recent(lambda p: np.array(merge_piece(p.encode(), ranks), dtype="<i4").tobytes(), MEMORY_BYTES)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text or "")))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(load_ranks(path))


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> pa.Array:
    ranks = load_ranks(path)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor; returns the name it has there."""
    ship_code(spark)
    name = path.rstrip("/").rpartition("/")[2]
    if name not in {f.rpartition("/")[2] for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name


def _in_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about 4 MB in ``column`` each, so results stay small."""
    part = _ends(batch.column(column))[1:] // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def _ends(values: pa.Array) -> np.ndarray:
    """0, then the summed length of the texts or lists up to each row."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def _schema_with(rows: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in rows.schema.fields if f.name != name), T.StructField(name, kind)])


def encode(rows: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text, as the tokenizer's own library gives them.

    Each match of the split pattern is encoded by itself; special tokens are
    ordinary text.  Null and empty texts get an empty list.  A column already
    named ``ids`` is replaced.
    """
    name = _shipped(rows.sparkSession, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for whole in batches:
            for batch in _in_slices(whole, text):
                packed = [encoder.encode(t) for t in batch.column(text).to_pylist()]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
                yield _with(batch, ids, pa.ListArray.from_arrays(pa.array(offsets), flat))

    return rows.mapInArrow(run, _schema_with(rows, ids, T.ArrayType(T.IntegerType())))


def decode(rows: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that a list of token ids stands for; null gives no bytes.

    A column already named ``decoded`` is replaced.
    """
    name = _shipped(rows.sparkSession, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(SparkFiles.get(name))
        for whole in batches:
            for batch in _in_slices(whole, ids):
                lists = batch.column(ids)
                tokens = vocabulary.take(lists.flatten())
                data = tokens.buffers()[2] if len(tokens) else pa.py_buffer(b"")
                spans = pa.array(_ends(tokens)[_ends(lists)].astype(np.int32))
                values = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, spans.buffers()[1], data])
                yield _with(batch, decoded, values)

    return rows.mapInArrow(run, _schema_with(rows, decoded, T.BinaryType()))


def with_digests(rows: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add token count and digests of the ids (decimal, space-joined) and of the decoded bytes."""
    return rows.withColumns(
        {
            "n_tokens": F.size(ids).cast("long"),
            "ids_sha256": F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256),
            "decoded_sha256": F.sha2(decoded, 256),
        }
    )
