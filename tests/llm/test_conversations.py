"""Repair of conversations, against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from ledgerline.llm.conversations import align, join_segments, repair_conversations, with_digests

TURNS = "conv_id long, turn long, role string, text string, segment string"


def _cheapest(turns):
    """Shortest path over (turns read, state of the answer), by cost and then by letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, audit
        wanted = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, wanted))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
        if turns[i] not in "0123":
            kept = cost + turns[i].isupper()
            same = turns[i].lower() == wanted
            heapq.heappush(heap, (kept + 2 * (not same), audit + "RK"[same], i + 1, wanted))
            if turns[i].lower() == "s" and not state:
                heapq.heappush(heap, (kept, audit + "K", i + 1, "s"))


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choices("suaxSUAX0123uauauaua", k=rng.randrange(12)))
        cuts = sorted({0, len(turns), *(rng.randint(0, len(turns)) for _ in range(2))})
        parts = [turns[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] or [turns]
        assert join_segments([(p, align(p)) for p in parts])[:2] == _cheapest(turns)


def _row(c, t, r, x):
    return (c, t, r, x, "old")


def test_faults_and_repaired_turns(spark):
    rows = [
        _row(1, 0, "user", "Hi."), _row(1, 1, "assistant", "Hello!"),
        _row(2, 0, "system", "Be kind."), _row(2, 1, "user", "Why?"), _row(2, 2, "user", "Why not?"), _row(2, 4, "assistant", "Well, it"),
        _row(3, 0, "user", "Same."), _row(3, 0, "user", "Same."), _row(3, 1, "assistant", " \t"),
        _row(4, None, None, None),
        _row(None, 7, "tool", "Result."), _row(None, 9, "assistant", "Done."),
    ]
    conversations, repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    got = {r.conv_id: tuple(r)[1:] for r in with_digests(conversations, repaired).collect()}

    def said(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", said("user:Hi.", "assistant:Hello!")),
        2: (1, 0, 0, 1, 1, 3, "KKIKK", said("system:Be kind.", "user:Why?", "assistant:", "user:Why not?", "assistant:Well, it")),
        3: (0, 1, 1, 0, 1, 8, "KDDI", said("user:Same.", "assistant:")),
        4: (0, 1, 0, 0, 0, 3, "D", said()),
        None: (1, 0, 0, 0, 1, 2, "RK", said("user:Result.", "assistant:Done.")),
    }


def test_a_conversation_of_many_segments(spark):
    turns = spark.range(3000).select(
        F.lit(5).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    gone = turns.filter("turn != 1501")
    conversations, repaired = repair_conversations(gone)
    assert conversations.select("gaps", "illegal", "cost").collect() == [(1, 1, 2)]
    assert repaired.count() == 3000
    # The gap opens after turn 1500; the earliest place is the first letter that differs.
    assert conversations.first().audit == "K" * 1501 + "I" + "K" * 1498


def test_no_turns(spark):
    conversations, repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert with_digests(conversations, repaired).count() == 0
