"""From raw documents to tokens, in five stages.

Each stage takes (spark, docs, source_dir) and returns a table.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, jobs
from ledgerline.llm.lines import duplicate_lines, remove_lines
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.neardup import near_duplicates
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.tables import stored


def _decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents with the columns that an operator found for their id and text."""
    once = decisions.dropDuplicates(["doc_id", "text_hash"]).alias("x")
    same = F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.xxhash64("d.text") == F.col("x.text_hash"))
    return docs.alias("d").join(once, same)


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep each line once in the corpus; documents left without any text go."""
    cleaned = remove_lines(docs, stored(duplicate_lines(docs), "repeated_lines"))
    has_text = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.filter(has_text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the first by doc_id, null ids last.

    Every row is judged under a number of its own, as ids may repeat or be null.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    classes = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    first = rows.select("doc_id", "_row").join(classes, "_row").groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(stored(first.select("first._row"), "kept"), "_row").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains reach their shares."""
    mix = mix_documents(docs.select("doc_id", "text"), jobs.document_domains(spark, source_dir), jobs.MIX, full="good")
    chosen = mix.filter("copies > 0").select("doc_id", "text_hash", "copies")
    again = F.explode(F.sequence(F.lit(1), F.col("x.copies")))
    return _decided(docs, chosen).select("d.*", again.alias("_copy")).drop("_copy")


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), jobs.ranks_file()).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading each result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
