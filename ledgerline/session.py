"""Session settings the library is written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every run needs: UTC wall-clock times and adaptive execution,
# which re-plans joins on measured sizes and splits skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(builder: SparkSession.Builder, extra: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the required settings (and ``extra``) to a session builder."""
    for k, v in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder


def local_session(cores: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A single-machine session for development and tests."""
    conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        **(extra or {}),
    }
    builder = configure(SparkSession.builder.master(f"local[{cores}]").appName("ledgerline"), conf)
    return builder.getOrCreate()
