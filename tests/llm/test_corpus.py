"""Operators that compare or mix the rows of a corpus."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from ledgerline.llm.lines import _link_meetings, duplicate_lines, remove_lines
from ledgerline.llm.mixing import fit_rates, mix_documents
from ledgerline.llm.neardup import near_duplicates
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.tables import components

DOCS = "doc_id long, text string, component_id string"


def _copies(seed, n):
    """Made-up texts: a base of 60 words and copies with some words changed."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    return [" ".join(w if rng.random() > i / 150 else f"v{rng.randrange(10**6)}" for w in base) for i in range(n)]


def _classes(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                name = [min(name[i], name[j]) if n in (name[i], name[j]) else n for n in name]
    return {i: (len(s), n) for i, (s, n) in enumerate(zip(sets, name, strict=True))}


def test_near_duplicates_equal_brute_force(spark):
    texts = [*_copies(1, 20), *_copies(2, 9), None, "", " ", "One two", "one  TWO", "x " * 30_000]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS)
    got = near_duplicates(rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _classes(texts)
    assert near_duplicates(rows.limit(0)).count() == 0
    twice = near_duplicates(spark.createDataFrame([(None, "a b", ""), (7, "a b", ""), (7, "a b", "")], DOCS)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in twice) == [("7", 7, True)] * 2 + [("None", 7, False)]


def test_one_row_of_each_class_stays_when_ids_repeat(spark):
    text = "the old man and the sea by the house on the hill"
    rows = [(7, text), (7, text), (None, text), (3, text.upper()), (None, "one two"), (None, "one two"), (9, "else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("3", text.upper()), ("9", "else"), ("None", "one two")]


def test_one_line_of_each_class_stays(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank again today"
    rows = [
        (1, f"first page\n{line}", ""),
        (2, f"{line.upper()}\nanother page here", ""),
        (3, f"short\n{line.replace('today', 'now')}\nshort", ""),
        (4, None, ""),
        (5, "\n \n", ""),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_lines(docs, duplicate_lines(docs)).collect()}
    assert got == {
        1: (rows[0][1], 0),
        2: ("another page here", 1),
        3: ("short", 2),
        4: (None, 0),
        5: ("\n \n", 0),
    }


def test_added_columns_take_the_place_of_others(spark):
    docs = spark.createDataFrame([(1, "a\na", 9, 9)], "doc_id long, text string, n_lines int, n_removed int")
    cleaned = remove_lines(docs, duplicate_lines(docs))
    assert cleaned.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert tuple(cleaned.first()) == (1, "a", 2, 1)


def test_different_lines_with_a_common_start_stay(spark):
    # Made-up lines: short ones, addresses and text without spaces.
    texts = [
        "was erlytion that. anea.",
        "was erlytion that. ansh.",
        "https://www.example.com/garden/roses-in-winter",
        "https://www.example.org/recipes/bread",
        "今天天气很好我们一起去公园散步然后回家吃饭",
        "今天天气很好我们一起去公园看书直到太阳下山",
    ]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    assert duplicate_lines(docs).count() == 0
    # Copies that differ at the end only are found without spaces too.
    long = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少床前明月光疑是地上霜举头望明月低头思故乡"
    docs = spark.createDataFrame([(1, long, ""), (2, long + "也", "")], DOCS)
    assert [r.doc_id for r in duplicate_lines(docs).collect()] == [2]


def test_copies_are_found_among_many_similar_lines(spark):
    # Made-up lines: one long common start, so that all resemble one another by
    # about 72 %, and 80 endings that occur twice with a few letters changed.
    rng = random.Random(4)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    start, ends = letters(336), [letters(54) for _ in range(80)]
    texts = [start + end + letters(10) for end in ends * 2]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in duplicate_lines(docs).collect()) == list(range(80, 160))


def test_meetings_reach_over_batches_and_skip_links_that_follow():
    # Made-up rows: three equal lines in one meeting, each from both sides, and a meeting without links.
    line = "the quick brown fox jumps over the lazy dog"
    rows = [
        {"meeting": 1, "id": i, "class": i, "left": left, "outside": True, "sketch": 5, "line": line}
        for left in (True, False)
        for i in (1, 2, 3)
    ]
    rows += [{**rows[0], "meeting": 2, "left": left, "class": 9} for left in (True, False)]
    for size in (1, 4, 8):
        batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=size)
        links = [link for found in _link_meetings(batches) for link in found.to_pylist()]
        assert links == [{"a": 1, "b": 2}, {"a": 1, "b": 3}]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_reaches_the_wanted_shares(spark):
    rng = random.Random(3)
    words = {"good": ["sun", "tree", "river"], "toxic": ["grr", "bah", "tree"]}  # made-up vocabularies
    rows = [(i, "toxic" if i % 3 == 0 else "good") for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[d], k=30)), "") for i, d in rows], DOCS)
    labelled = spark.createDataFrame(rows[:300], "doc_id long, domain string")
    mix = mix_documents(docs, labelled, {"good": 0.9, "toxic": 0.1}, full="good")
    held_out = spark.createDataFrame(rows[300:], "doc_id long, domain string").join(mix, "doc_id")
    right = held_out.select(F.avg((F.element_at("posterior", F.col("domain")) > 0.5).cast("int"))).first()[0]
    assert right > 0.95
    share = mix.agg(F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")["toxic"]) / F.sum(F.col("rate") * F.col("n_tokens")))
    assert abs(share.first()[0] - 0.1) < 0.01
    scarce = mix_documents(docs, labelled, {"good": 0.1, "toxic": 0.9}, full="good")
    assert scarce.agg(F.min("copies"), F.max("copies")).first() == (1, 1)


def test_each_turn_of_the_rates_is_one_pass_without_a_shuffle(spark):
    rows = [(10 + i % 7, [i / 100, 1 - i / 100]) for i in range(101)]
    profiles = spark.createDataFrame(rows, "n_tokens long, posterior array<double>").repartition(4).localCheckpoint()
    n, p = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    goal = n @ p * [0.5, 0.9]
    spark.sparkContext.setJobGroup("rates", "fit the rates")
    try:
        steps = fit_rates(profiles, goal)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rates = np.ones(len(rows))
    for step in steps:
        rates = np.maximum(0.0, rates - p @ step)
    assert np.abs((rates * n) @ p - goal).max() <= 0.001 * goal.sum()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("rates")]
    assert [len(j.stageIds) for j in jobs] == [1] * (len(steps) + 1)


def test_nearest_vectors(spark):
    x = np.random.default_rng(5).normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=100).collect()
    found = 0
    for query in (0, 100, 200, 300):
        gaps = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        mine = {r.vec_id for r in got if r.query_id == query}
        assert len(mine) == 10
        found += len(mine & set(np.argsort(gaps)[:10].tolist()))
    assert found >= 36
    assert {r.query_id for r in got} == {0, 100, 200, 300}


def test_one_huge_vector_leaves_the_others_their_neighbours(spark):
    x = np.random.default_rng(6).normal(size=(1500, 8))
    x[1] *= 1e8
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=300).collect()
    found = 0
    for query in range(0, 1500, 300):
        gaps = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        found += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(gaps)[:10].tolist()))
    assert found >= 45
