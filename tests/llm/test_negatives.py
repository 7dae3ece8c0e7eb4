"""Hard negatives, against sorting all rows for every anchor."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, row string, score string"


def _by_sorting(rows, every):
    usable = [
        (i, label, [int(np.floor(256 * x)) for x in v])
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = []
    for k, (anchor, label, a) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, other, n) for n, (i, other, v) in enumerate(usable))
        positives = [(-s, i) for s, i, other, n in scored if other == label and n != k][:5]
        for high, positive in positives:
            fits = [(i, -s) for s, i, other, _ in scored if other != label and 80 * high <= -100 * s <= 100 * high]
            found += [(anchor, positive, r + 1, i, high, s) for r, (i, s) in enumerate(fits[:5])]
    return sorted(found)


def _mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "old", "old") for r in rows], VECTORS)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0).collect())


def test_negatives_equal_sorting_all_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2600, 6)) / 4
    x[5:900] = x[5]  # one vector that a third of the rows repeat
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(x)]
    odd = [
        (3000, 1, None), (3100, None, [1.0] * 6), (None, 1, [1.0] * 6), (3200, 1, [float("nan")] * 6),
        (3300, 1, [None] + [1.0] * 5), (3400, 2, [0.0] * 6), (3500, 3, [1.0, 2.0]), (3600, 9, [1.0] * 6), rows[100], rows[7],
    ]
    want = _by_sorting(rows + odd, 100)
    assert len(want) > 300
    assert _mined(spark, rows + odd, 100) == want


def test_scores_are_exact_for_large_components(spark):
    rows = [(0, 0, [3e6, 1.0]), (1, 0, [3e6, 2.0]), (2, 1, [3e6, 1.5]), (3, 1, [2.9e6, 0.0]), (4, 1, [-3e6, 0.0])]
    assert _mined(spark, rows, 10) == _by_sorting(rows, 10)
    largest = (1 << 63) - 1
    assert _mined(spark, [(0, 0, [1e200]), (1, 0, [1e200]), (2, 1, [1e200])], 10) == [(0, 1, 1, 2, largest, largest)]


def test_few_rows(spark):
    assert _mined(spark, [], 10) == []
    assert _mined(spark, [(0, 0, [1.0]), (1, 1, [1.0])], 10) == []
