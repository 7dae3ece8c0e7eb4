"""Find license notices in texts by matching word pairs along diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Runs of digits, lower-case letters and non-ASCII characters are words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license family wherever they stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary notices, matched with small changes; they name the exact license.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}

# Words that a notice may gain or lose before its remainder counts as another place.
DRIFT = 2
MIN_SHARE = 0.8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _pairs(words: Column) -> Column:
    """Hash of each word with the next one; empty for fewer than two words."""
    def hashed(ws: Column) -> Column:
        return F.transform(F.slice(ws, 1, F.size(ws) - 1), lambda w, i: F.xxhash64(w, F.get(ws, i + 1)))

    return F.transform(F.array(words), lambda ws: F.when(F.size(ws) > 1, hashed(ws)))[0]


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License labels of every text, with the places of the plain phrases.

    Every pair of neighbouring words is joined to the positions it has in the
    phrases and notices.  Hits with the same offset lie on one diagonal: a
    phrase stands where all its pairs voted for one diagonal.  A notice adds
    up diagonals at most two apart, and counts where at least 80 % of its pairs
    were found within its own length and drift.

    Returns one row per row of ``docs``: the id, n_words, n_base, first_word
    and last_word (null without a phrase), base_labels, labels (sorted, joined
    by commas, empty without any) and score, the largest matched share.  Null
    and empty texts have no words.  Only the id and the text are read.
    """
    spark = docs.sparkSession
    known = [(t, label, t.split(), True) for t, label in PHRASES.items()]
    known += [(t, label, t.split(), False) for t, label in NOTICES.items()]
    templates = (
        spark.createDataFrame(known, "template string, label string, words array<string>, exact boolean")
        .select("template", "label", "exact", (F.size("words") - 1).alias("length"), F.posexplode(_pairs(F.col("words"))))
        .withColumnsRenamed({"pos": "at", "col": "pair"})
    )
    ids = [F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("_text")]
    hits = (
        docs.select(*ids, F.posexplode(_pairs(words_of(F.col(text)))).alias("word", "pair"))
        .join(F.broadcast(templates), "pair")  # a constant table of about a hundred rows
        .withColumn("start", F.col("word") - F.col("at"))
    )
    place = ["doc_id", "_text", "template", "label", "exact", "length"]
    diagonals = hits.groupBy(*place, "start").agg(F.collect_set("at").alias("found"))

    in_text = Window.partitionBy("doc_id", "_text", "template").orderBy("start")
    gap = F.coalesce(F.col("start") - F.lag("start").over(in_text), F.lit(0))
    # Exact phrases never merge: each start is a place of its own.
    notices = (
        diagonals.filter(~F.col("exact"))
        .withColumn("_new", (gap > DRIFT).cast("int"))
        .withColumn("_run", F.sum("_new").over(in_text))
        .groupBy(*place, "_run")
        .agg(F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"))
        .drop("_run")
    )
    # Versions of one notice compete for a place; the best match names it.
    notice = F.struct(*place[2:], "start", "votes")
    notices = (
        notices.groupBy("doc_id", "_text", "start")
        .agg(F.max_by(notice, F.struct(F.col("votes") / F.col("length"), "length")).alias("_best"))
        .select("doc_id", "_text", "_best.*")
    )
    phrases = diagonals.filter("exact").withColumn("votes", F.size("found")).drop("found")
    spans = phrases.unionByName(notices).withColumn("share", F.col("votes") / F.col("length"))
    spans = spans.filter(F.when(F.col("exact"), F.col("votes") == F.col("length")).otherwise(F.col("share") >= MIN_SHARE))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    exact = F.col("exact")
    found = spans.groupBy("doc_id", "_text").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    every = docs.select(*ids, F.size(words_of(F.col(text))).cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._text") == F.col("f._text"))
    return every.join(found.alias("f"), same, "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
