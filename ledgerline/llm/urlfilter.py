"""Judge URLs by host and path rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of a rule's digest that the join compares first.
SHORT_DIGITS = 8


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has the columns host, path and verdict.  A rule fits its host
    and all subdomains when the page's path starts with the rule's path; the
    longest fitting rule decides, and ``default`` where none fits.  Every
    distinct address is expanded into its host suffixes and the path prefixes
    whose lengths occur among the rules.  Expressions meet the rules on the
    first digits of a digest; the full digest confirms.

    Null URLs count as an empty host and path.  Existing columns named like
    the added ones are replaced.  Of repeated rules, ``block`` beats ``allow``.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    digest = F.sha2(F.concat("_host", "_path"), 256)
    keyed_rules = (
        rules.select(ascii_lower(F.col("host")).alias("_host"), F.col("path").alias("_path"), F.col("verdict"))
        .groupBy("_host", "_path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat("_host", "_path").alias("rule"),
            "verdict",
            digest.alias("_rule_digest"),
            F.substring(digest, 1, SHORT_DIGITS).alias("_short"),
        )
    )
    # At most one number per possible length of a URL path.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None]

    addresses = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
    expressions = (
        addresses.withColumn("_host", F.explode(suffixes))
        .withColumn("_path", F.explode(F.array_compact(prefixes)))
        .withColumn("_digest", digest)
        .withColumn("_short", F.substring("_digest", 1, SHORT_DIGITS))
        .drop("_host", "_path")
    )
    best = (
        expressions.join(keyed_rules, "_short")
        .filter(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_best"))
    )
    return (
        pages.join(best, ["host", "path"], "left")
        .withColumn("rule", F.col("_best.rule"))
        .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
        .drop("_best")
    )
