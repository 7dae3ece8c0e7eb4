"""Learned quality scores: statistics against counting, accuracy on held-out labels."""

import random
import re

import numpy as np
import pyarrow as pa

from ledgerline.llm import classifier, jobs
from ledgerline.llm.classifier import KINDS, score_quality, text_statistics
from ledgerline.llm.trees import fit_trees

DOCS = "doc_id long, text string, score string, statistics string"


def _by_counting(text):
    data = (text or "").encode()
    kinds = [sum(b in kind for b in data) for kind in KINDS]
    words = re.findall(rb"[^ \t\v\f\r\n]+", data)
    same = sum(a[:8] == b[:8] and len(a) == len(b) for a, b in zip(words, words[1:], strict=False))
    n = max(1, len(words))
    shares = [k / max(1, len(data)) for k in [*kinds, len(data) - sum(kinds)]]
    return [*shares, same / n, sum(len(w) > 20 for w in words) / n, len(data) / n, np.log1p(len(data))]


def test_statistics_equal_counting(monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "no no\nNO!", "é" * 30, *("".join(rng.choices("ab AB1.!|#é\n ", k=rng.randrange(90))) for _ in range(200))]
    want = np.array([_by_counting(t) for t in texts])
    assert np.allclose(text_statistics(pa.array(texts)), want)
    monkeypatch.setattr(classifier, "PIECE", 100)
    short = [i for i, t in enumerate(texts) if len((t or "").encode()) <= 100]
    assert np.allclose(text_statistics(pa.array(texts))[short], want[short])
    # The bytes of a long text all count, piece after piece.
    assert text_statistics(pa.array(["a " * 500 + "|" * 1000]))[0, 6] == 0.5


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(3).normal(size=(4000, 5))
    y = ((x[:, 1] > 0.3) ^ (x[:, 4] > 0)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert np.allclose(fit_trees(np.zeros((0, 5)), np.zeros(0)).score(x[:2]), 0.5)
    assert (fit_trees(x[:9], np.ones(9)).score(x) > 0.9).all()


def test_held_out_labels_are_predicted(spark, data_dir):
    scored = jobs.document_scores(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 700
    for quality in (0, 1):
        mine = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(mine) > 0.95 * len(mine)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (None, "a b", "", ""), (2, "", "", ""), (2, "", "", "")], DOCS)
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, quality int")
    assert sorted((str(r.doc_id), r.held_out, r.score) for r in score_quality(docs, labels).collect()) == [
        ("1", False, 0.5), ("2", False, 0.5), ("2", False, 0.5), ("None", True, 0.5),
    ]
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0
