"""Repair conversations: find broken turns and the cheapest edits that make the roles alternate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import ship_code, stored

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# Turns that are aligned at a time are at most 2 ** SEGMENT_BITS.
SEGMENT_BITS = 8

# One letter per turn: its role's initial (x: any other) in lower case, in upper
# case when the text is cut off; a digit when the turn must go.
INITIALS = "suax"
MUST_GO = "0123"

# What a repaired conversation holds so far: nothing, a system turn, an open
# question, only answered questions.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
ROLES = {"u": "user", "a": "assistant"}


def _turn_cost(turn: str, wanted: str) -> float:
    """Cost of leaving a turn in the place of a wanted role."""
    if turn in MUST_GO:
        return float("inf")
    return (0 if turn.lower() == wanted else REROLE) + (CUT_OFF if turn.isupper() else 0)


def _incumbent(turns: str) -> int:
    """Cost of a plain repair: an upper bound for every first and last role."""
    costs = []
    for first in "ua":
        for inserts in (False, True):
            cost, wanted = 2 * INSERT, first
            for turn in turns:
                if turn in MUST_GO:
                    cost += DELETE
                    continue
                cost += int(_turn_cost(turn, wanted))
                # Instead of changing the role, an insertion before it costs the same.
                if not (inserts and turn.lower() in "ua" and turn.lower() != wanted):
                    wanted = "a" if wanted == "u" else "u"
            costs.append(cost)
    return max(min(costs[:2]), min(costs[2:]))


class Alignment:
    """Costs of aligning the ends of a row of turns with u-a strings of every length.

    ``rows[i][r]`` is the least cost of turning the turns from ``i`` on into
    the last ``r`` roles of an alternating string.  Only lengths that the
    incumbent cost allows are filled in: more turns would have to be inserted
    or deleted than it pays for.
    """

    def __init__(self, turns: str, last: str, bound: int) -> None:
        self.turns, self.roles = turns, ("a" if last == "u" else "u") + last
        n, more, fewer = len(turns), bound // INSERT, bound // DELETE
        after = {r: float(INSERT * r) for r in range(more + 1)}
        self.rows = [after]
        none = float("inf")
        for i in range(n - 1, -1, -1):
            stay = [_turn_cost(turns[i], role) for role in self.roles]
            row: dict[int, float] = {}
            left = none
            for r in range(max(0, n - i - fewer), n - i + more + 1):
                left = min(after.get(r, none) + DELETE, left + INSERT, after.get(r - 1, none) + stay[r & 1])
                row[r] = left
            self.rows.append(row)
            after = row
        self.rows.reverse()

    def lengths(self, i: int, first: str) -> Iterator[int]:
        """Lengths of one role or more whose string starts with ``first``."""
        return (r for r in self.rows[i] if r and self.roles[r & 1] == first)

    def audit(self, i: int, r: int) -> str:
        """The first in alphabetical order of the cheapest edits from a place on."""
        edits, none = [], float("inf")
        while i < len(self.turns) or r:
            cost = self.rows[i][r]
            after = self.rows[i + 1] if i < len(self.turns) else {}
            if after.get(r, none) + DELETE == cost:
                edits.append("D")
                i += 1
            elif r and self.rows[i].get(r - 1, none) + INSERT == cost:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if self.turns[i].lower() == self.roles[r & 1] else "R")
                i, r = i + 1, r - 1
        return "".join(edits)


@lru_cache(maxsize=10_000)
def align(turns: str) -> list[tuple[int, int, int, str]]:
    """The cheapest repair of some turns between every two states: begin, end, cost, audit."""
    n, bound = len(turns), _incumbent(turns)
    best: dict[tuple[int, int], tuple[float, str]] = {}

    def offer(begin: int, end: int, cost: float, audit: str) -> None:
        best[begin, end] = min(best.get((begin, end), (cost, audit)), (cost, audit))

    for state in range(4):
        offer(state, state, DELETE * n, "D" * n)
    # A system turn stays only as the first of the conversation.
    leads = [(i, DELETE * i + CUT_OFF * turn.isupper()) for i, turn in enumerate(turns) if turn in "sS"]
    for i, cost in leads:
        offer(NOTHING, SYSTEM, cost + DELETE * (n - i - 1), "D" * i + "K" + "D" * (n - i - 1))
    for end, last in ((ASKED, "u"), (ANSWERED, "a")):
        table = Alignment(turns, last, bound)

        def cheapest(i: int, first: str) -> list[tuple[float, str]]:
            lengths = list(table.lengths(i, first))
            least = min((table.rows[i][r] for r in lengths), default=0)
            return [(least, table.audit(i, r)) for r in lengths if table.rows[i][r] == least < float("inf")]

        for cost, audit in cheapest(0, "u"):
            for begin in (NOTHING, SYSTEM, ANSWERED):
                offer(begin, end, cost, audit)
        for cost, audit in cheapest(0, "a"):
            offer(ASKED, end, cost, audit)
        for i, before in leads:
            for cost, audit in cheapest(i + 1, "u"):
                offer(NOTHING, end, before + cost, "D" * i + "K" + audit)
    return [(*states, int(cost), audit) for states, (cost, audit) in best.items()]


def edits_of(turns: str, state: int, audit: str) -> list[dict]:
    """The turns that an audit leaves: place among the old ones (none: inserted), edit, new role."""
    left, at = [], 0
    for edit in audit:
        wanted = "a" if state == ASKED else "u"
        if edit != "D":
            system = edit == "K" and turns[at] in "sS"
            state = SYSTEM if system else ASKED if wanted == "u" else ANSWERED
            left.append({"at": None if edit == "I" else at, "edit": edit, "role": None if edit == "K" else ROLES[wanted]})
        at += edit != "I"
    return left


def join_segments(segments: list[tuple[str, list[tuple[int, int, int, str]]]]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and audit of a whole conversation, and the state and audit that each segment begins with."""
    known = {NOTHING: ((0, ""), None)}
    for _, repairs in segments:
        reached: dict[int, tuple] = {}
        for begin, end, cost, audit in repairs:
            if begin in known:
                (so_far, edits), way = known[begin]
                offer = ((so_far + cost, edits + audit), (way, begin, audit))
                reached[end] = min(reached.get(end, offer), offer, key=lambda x: x[0])
        known = reached
    (cost, audit), way = min((known[x] for x in (NOTHING, ANSWERED) if x in known), key=lambda x: x[0])
    parts = []
    while way:
        way, begin, edits = way
        parts.append((begin, edits))
    return cost, audit, parts[::-1]


def _illegal(turns: str) -> int:
    """Neighbouring turns whose roles may not follow one another."""
    initials = turns.lower().translate(str.maketrans(MUST_GO, INITIALS))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


REPAIRS = "repairs array<struct<begin:int,end:int,cost:long,audit:string>>"
EDITS = "array<struct<at:int,edit:string,role:string>>"


def _align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    names = ("begin", "end", "cost", "audit")
    for batch in batches:
        repairs = [[dict(zip(names, x, strict=True)) for x in align(turns)] for turns in batch.column("pattern").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(repairs, kind)], [*batch.schema.names, "repairs"])


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edit = pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("segment", pa.int64()), ("edits", pa.list_(edit))]))]
    for batch in batches:
        found = []
        for segments in batch.column("segments").to_pylist():
            ways = [(s["pattern"], [tuple(r.values()) for r in s["repairs"]]) for s in segments]
            cost, audit, parts = join_segments(ways)
            edits = [
                {"segment": s["segment"], "edits": edits_of(s["pattern"], begin, part)}
                for s, (begin, part) in zip(segments, parts, strict=True)
            ]
            found.append((_illegal("".join(s["pattern"] for s in segments)), cost, audit, edits))
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "illegal", "cost", "audit", "parts"])


def _judged(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns by place with their first fault and letter, and their roles and texts."""
    order = ("conv_id", "turn", "role", "said")
    placed = stored(
        turns.withColumn("said", F.md5("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "turns",
    )
    same = ("conv_id", "role", "said")
    repeated = (
        placed.groupBy(*same)
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .filter("first < last")
        .select(*(F.col(x).alias(f"_{x}") for x in same), "first")
    )
    met = F.lit(True)
    for x in same:
        met = met & F.col(x).eqNullSafe(F.col(f"_{x}"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = (
        F.when(blank, "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, INITIALS, MUST_GO))
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    judged = placed.join(repeated, met, "left").withColumn("fault", fault).withColumn("letter", letter)
    return judged.select("conv_id", "turn", "place", "fault", "letter"), placed.select("place", "role", "text")


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    A repaired conversation is empty, or alternates user and assistant from a
    user's question to an answer, with a system turn before it or not.  Turns
    without any text and repeats of an earlier turn must be deleted (cost 3
    each); others may be.  A turn may get the role user or assistant (2), and
    an empty one may be inserted (2); a turn whose text does not end a sentence
    costs 1 where it stays.  Among the cheapest repairs, the one whose edits
    (D, I, K for keep, R for role) come first in the alphabet is taken.

    Turns are aligned with the role strings of every length that can still be
    the cheapest, some hundred turns at a time; the results of a conversation's
    segments are joined, so a very long one never sits in one task.

    The first table has one row per conversation: gaps (missing turn numbers),
    blank, duplicate, truncated (each turn counts by its first fault), illegal
    (neighbours that may not follow one another), cost and audit.  The second
    has the repaired turns: conv_id, segment and step, which order them, edit,
    role and text.

    Turns are ordered by number, null first, then by role and text checksum.  A
    null role or text counts as one space, and null conversation ids as one
    conversation.  Other columns are ignored.  An empty table gives two.
    """
    ship_code(turns.sparkSession)

    def spaced(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" "))

    judged, texts = _judged(
        turns.select(
            F.col(conv_id).cast("long").alias("conv_id"),
            F.col(turn).cast("long").alias("turn"),
            spaced(role).alias("role"),
            spaced(text).alias("text"),
        )
    )
    judged = stored(judged, "judged_turns")
    segments = (
        judged.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("_part"))
        .agg(F.min("place").alias("segment"), F.sort_array(F.collect_list(F.struct("place", "letter"))).alias("letters"))
        .select("conv_id", "segment", F.array_join("letters.letter", "").alias("pattern"))
        .mapInArrow(_align_all, f"conv_id long, segment long, pattern string, {REPAIRS}")
    )
    joined = stored(
        segments.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("segment", "pattern", "repairs"))).alias("segments"))
        .mapInArrow(_join_all, f"conv_id long, illegal long, cost long, audit string, parts array<struct<segment:long,edits:{EDITS}>>"),
        "repairs",
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
    )
    conversations = joined.join(counts, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    steps = joined.select("conv_id", F.inline("parts")).select(
        "conv_id", "segment", F.posexplode("edits").alias("step", "made")
    )
    # The turns of a segment lie one after another.
    steps = steps.withColumn("_place", F.col("segment") + F.col("made.at"))
    repaired = steps.join(texts, F.col("_place") == F.col("place"), "left").select(
        "conv_id",
        "segment",
        "step",
        "made.edit",
        F.coalesce("made.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return conversations, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of each conversation, read turn by turn."""
    names, current, digest = ["_id", "repaired_sha256"], None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "line")), strict=True):
            if digest is None or conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names)


def with_digests(conversations: DataFrame, repaired: DataFrame) -> DataFrame:
    """Add ``repaired_sha256``, the checksum of the repaired turns as ``role:text`` lines."""
    found = (
        repaired.select("conv_id", "segment", "step", F.concat("role", F.lit(":"), "text").alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "step")
        .select("conv_id", "line")
        .mapInArrow(_digests, "_id long, repaired_sha256 string")
    )
    return conversations.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *conversations.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
