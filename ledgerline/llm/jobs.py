"""Corpus jobs: ``job(spark, source_dir)`` over the tables documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.classifier import score_quality
from ledgerline.llm.html import extract_text
from ledgerline.llm.licenses import find_licenses
from ledgerline.llm.lines import duplicate_lines, remove_lines
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.neardup import near_duplicates
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.tables import stored
from ledgerline.llm.urlfilter import judge_urls

SHARDS = 24
RANKS = "byte_bpe_50k.tiktoken"

# Texts that score lower are taken for bad ones.
MIN_SCORE = 0.3

# Wanted shares of all tokens.
MIX = {"good": 0.95, "low": 0.03, "toxic": 0.02}

# host, path, verdict
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{RANKS}"


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts differ by one at most."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, ranks_file()).drop("text")
    return bpe.with_digests(bpe.decode(encoded, ranks_file())).drop("ids", "decoded")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_stop_words",
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document, and whether it is good enough."""
    scored = score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document."""
    return find_licenses(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, source_dir, "pages"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(_table(spark, source_dir, "documents")).drop("text_hash")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has too."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_lines(docs, stored(duplicate_lines(docs), "repeated_lines"))


def document_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain of the documents with both labels: toxic, low (quality) or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").otherwise("good")
    labels = _table(spark, source_dir, "labels").dropna(subset=["toxic", "quality"])
    return labels.select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate and copies of every document in a mix of 95 % good text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return mix_documents(docs, document_domains(spark, source_dir), MIX, full="good").drop("text_hash")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(_table(spark, source_dir, "embeddings"), every=100)
