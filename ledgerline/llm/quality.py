"""Quality rules for texts: ratios of length, symbols, stop words and lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of the corpus' four languages.
STOP_WORDS = (
    "the of and to in is that it for was with be by on as are this from at or an "
    "der die und das in den von zu mit ist im sich des ein eine für auf dem nicht "
    "le la les et des en un une que est pour dans qui du au ce il sur pas par "
    "el los las de y del se con por una su para es al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes while ``low`` <= measure <= ``high``."""

    measure: str
    low: float
    high: float


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", 0.0, 0.2),
    Rule("stop_word_ratio", 0.02, 1.0),
    Rule("dup_line_ratio", 0.0, 0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda repeats it."""
    return F.transform(F.array(value), use)[0]


def _window_hashes(words: Column) -> Column:
    """Hashes of all windows of eight words, in order; null with fewer words."""
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)),
        )

    return F.when(F.size(words) >= WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), windows))


def _covered(windows: Column) -> Column:
    """Words that lie in a window whose hash occurs at least twice."""
    def repeated(order: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(order, j)["h"] == x["h"], F.lit(False))

        return F.filter(order, lambda x, j: same(x, j - 1) | same(x, j + 1))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(_let(placed, repeated), lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``kept`` to ``docs``.

    Words are runs of anything but ASCII white space.  A text fails at once
    with fewer than 20 words or with over 30 % of its words in repeated
    windows; otherwise it is kept while every rule of the table holds.  Null
    and empty texts have no words and fail.  Columns of ``docs`` named like
    the added ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    measured = (
        docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_windows", _window_hashes(F.col("_words")))
    )
    windows, lines = F.col("_windows"), F.col("_lines")
    repeats = F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows)).otherwise(F.lit(0))
    stop_words = F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))
    n_words = F.size("_words").cast("long")
    measured = measured.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_repeat_words": F.coalesce(repeats, F.lit(0)).cast("long"),
            "n_stop_words": F.size(stop_words).cast("long"),
        }
    ).drop("_words", "_lines", "_windows")
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    ratios = {
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_ratio": per_word("n_stop_words"),
        "dup_line_ratio": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
    }
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    passed = reduce(lambda a, b: a & b, [ratios[r.measure].between(r.low, r.high) for r in rules], F.lit(True))
    return measured.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(passed, F.lit(False))
    )
