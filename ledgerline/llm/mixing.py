"""Mix documents so that domains reach target shares of all tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality import SPACE
from ledgerline.llm.tables import ship_code, stored

# Labelled rows that train the classifier, about; more are thinned out by hash.
TRAINING_ROWS = 20_000
WORD_BUCKETS = 1 << 15
MAX_TURNS = 40
CLOSE_ENOUGH = 0.001
# Rates this close to one or more whole copies become whole: ordinary documents stay once.
WHOLE_WITHIN = 0.15


def _features(docs: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SPACE), "")
    counted = docs.withColumn("words", words)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True)
    return hashed.transform(counted).withColumn("n_tokens", F.size("words").cast("long")).drop("words", "text")


def domain_posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """Probability of each domain for every document, in the order of the returned names.

    ``labelled`` gives the domain of some documents by doc_id.  A logistic
    regression on the words of about 20,000 of them predicts the rest.  With
    one domain all documents belong to it; without any, to ``all``.
    """
    labelled = labelled.filter("doc_id is not null and domain is not null").groupBy("doc_id").agg(
        F.min("domain").alias("domain")
    )
    with_text = docs.join(labelled, "doc_id")
    counts = {r["domain"]: r["count"] for r in with_text.groupBy("domain").count().collect()}
    domains = sorted(counts) or ["all"]
    features = _features(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"))
    if len(domains) == 1:
        return features.drop("features").withColumn("posterior", F.array(F.lit(1.0))), domains
    share = min(1.0, TRAINING_ROWS / sum(counts.values()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < int(share * 1_000_000)
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    training = _features(with_text.filter(drawn).select("text", label.cast("double").alias("label")))
    model = LogisticRegression(maxIter=25, regParam=0.001, family="multinomial").fit(training)
    predicted = model.transform(features).withColumn("posterior", vector_to_array("probability"))
    return predicted.select("doc_id", "text_hash", "n_tokens", "posterior"), domains


def _posteriors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("posterior").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_rates(profiles: DataFrame, goal: np.ndarray) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of every domain to ``goal``.

    Projected gradient descent on the squared differences.  A document's rate
    follows from its posterior and the steps alone, so each turn is one pass
    without a shuffle, and each task returns one number per domain.
    """
    size = len(goal)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                posterior = _posteriors(batch)
                rates = np.ones(len(posterior))
                for step in steps:
                    rates = np.maximum(0.0, rates - posterior @ step)
                sums += (rates * batch.column("n_tokens").to_numpy()) @ posterior
            yield pa.RecordBatch.from_pylist([{"tokens": sums.tolist()}])

        parts = profiles.select("n_tokens", "posterior").mapInArrow(run, "tokens array<double>").collect()
        return np.sum([r["tokens"] for r in parts], axis=0) if parts else np.zeros(size)

    steps: list[np.ndarray] = []
    scale = now = totals(steps)
    while len(steps) < MAX_TURNS and np.abs(now - goal).max() > CLOSE_ENOUGH * max(1.0, goal.sum()):
        steps.append((now - goal) / np.maximum(scale, 1.0))
        now = totals(steps)
    return steps


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], full: str) -> DataFrame:
    """How often each document enters the mix.

    ``weights`` are the wanted shares of all tokens per domain; those of
    domains that do not occur are left out.  The mix is as large as domain
    ``full`` allows with each of its documents used once.  A domain with less
    text than its share gives all it has, and nothing is repeated to fill up.

    Returns doc_id, text_hash, n_tokens, posterior (domain -> probability),
    rate and copies, one row per row of ``docs`` (doc_id, text).  Null texts
    have no tokens.
    """
    ship_code(docs.sparkSession)
    predicted, domains = domain_posteriors(docs, labelled)
    profiles = stored(predicted, "posteriors")
    wanted = np.array([weights.get(d, 0.0) for d in domains])
    wanted = wanted / wanted.sum() if wanted.sum() else np.full(len(domains), 1 / len(domains))
    at = domains.index(full) if full in domains else int(wanted.argmax())
    tokens = [F.sum(F.col("n_tokens") * F.get("posterior", F.lit(k))) for k in range(len(domains))]
    available = np.array([x or 0.0 for x in profiles.agg(*tokens).first()])
    steps = fit_rates(profiles, np.minimum(wanted * available[at] / (wanted[at] or 1.0), available))

    rate = F.lit(1.0)
    if steps:
        moves = F.array(*(F.array(*(F.lit(float(x)) for x in s)) for s in steps))
        rate = F.aggregate(
            moves,
            rate,
            lambda r, s: F.greatest(
                F.lit(0.0), r - sum((F.get("posterior", F.lit(k)) * s[k] for k in range(len(domains))), F.lit(0.0))
            ),
        )
    near = (F.round("rate") >= 1) & (F.abs(F.col("rate") - F.round("rate")) <= WHOLE_WITHIN)
    draw = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1_000_000)) / 1_000_000
    copies = F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + draw))
    return profiles.withColumn("rate", rate).select(
        "doc_id",
        "text_hash",
        "n_tokens",
        F.map_from_arrays(F.lit(domains), "posterior").alias("posterior"),
        "rate",
        copies.cast("int").alias("copies"),
    )
