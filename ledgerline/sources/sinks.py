"""Sinks: versioned tables, views, stored check failures and the scratch area.

Plain Parquet has no atomic replace, so a published table is a directory of
versions.  Each write goes to a new version directory; Spark's committer
writes ``_SUCCESS`` only when the whole job has committed, and readers take
the newest version that has it.  A failed run therefore leaves the previous
version readable, and a table can be rebuilt from itself (read the current
version, write the next).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


class NoCheckpointDirError(RuntimeError):
    """The session names no shared folder for intermediate data."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for intermediate data.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); never a machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoCheckpointDirError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one run of ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{scratch_root(spark)}/ledgerline/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def _new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Version directories of a table whose write committed, oldest first."""
    out = []
    for name in list_dirs(spark, table_path):
        if name.startswith(VERSION_PREFIX) and path_exists(
            spark, f"{table_path}/{name}/_SUCCESS"
        ):
            out.append(name)
    return out


def current_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def publish_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Replace a table in full by writing a new committed version.

    Returns the version's path.  Earlier versions stay in place, so readers of
    an older version are never cut off; :func:`retired_versions` tells which
    ones may go.
    """
    target = f"{table_path}/{_new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def retired_versions(
    spark: SparkSession, table_path: str, keep: int = 3, older_than: dt.timedelta = dt.timedelta(days=7)
) -> list[str]:
    """Paths of versions that storage no longer needs, oldest first.

    A version is retired when ``keep`` newer ones are complete and the one that
    replaced it is older than ``older_than``, by which time its readers have
    ended.  Folders of failed runs count once they are that old and a newer
    version is complete.  Nothing is deleted here: hand the list to whatever
    cleans the storage.
    """
    limit = f"{VERSION_PREFIX}{dt.datetime.now(dt.timezone.utc) - older_than:%Y%m%dT%H%M%S%f}"
    complete = committed_versions(spark, table_path)
    names = [n for n in list_dirs(spark, table_path) if n.startswith(VERSION_PREFIX)]
    retired = []
    for name in names:
        newer = [n for n in complete if n > name]
        replaced = bool(newer) and newer[0] < limit
        if replaced and (name not in complete or len(newer) >= keep):
            retired.append(f"{table_path}/{name}")
    return retired


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current committed version of a published table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(version)


def start_version(root: str) -> str:
    """A folder for the next version of a set of tables; unread until committed."""
    return f"{root}/{_new_version_name()}"


def commit_version(spark: SparkSession, version: str) -> None:
    """Make all tables of a version current at once, after the last one is written."""
    fs, done, _ = _hadoop_fs(spark, f"{version}/_SUCCESS")
    fs.create(done, False).close()


def read_from_set(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the current version of a set."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{version}/{name}")


def new_batch(number: int) -> str:
    """A folder name for one attempt at a batch; attempts never share files."""
    return f"batch={number:012d}-{uuid.uuid4().hex[:8]}"


def complete_batches(spark: SparkSession, root: str, last_written: str = "") -> dict[int, str]:
    """Number -> path of the batches under ``root`` whose last table is complete."""
    paths = {n: f"{root}/{n}" for n in list_dirs(spark, root) if n.startswith("batch=")}
    return {int(n[6:].split("-")[0]): p for n, p in paths.items() if path_exists(spark, f"{p}{last_written}/_SUCCESS")}


def publish_stored(spark: SparkSession, path: str, name: str) -> None:
    """Give stored files a name in the catalog, in place of what it named before.

    Every session of the catalog can query it; a query that runs goes on with
    the files it began with.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a staging or intermediate result queryable by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def store_failures(violations: DataFrame, target: str) -> str:
    """Store the failing rows of all checks in one table partitioned by rule."""
    violations.hint("rebalance", F.col("rule_name")).write.mode("errorifexists").partitionBy("rule_name").parquet(target)
    return target


def query_marts(spark: SparkSession, sql: str) -> DataFrame:
    """Read-only SQL over published tables and views.  Errors are raised, not hidden."""
    head = sql.lstrip().split(None, 1)[0].lower() if sql.strip() else ""
    if head not in ("select", "with", "values", "table"):
        raise ValueError("query_marts runs read-only queries only")
    return spark.sql(sql)


def rows_written(spark: SparkSession, path: str) -> DataFrame:
    """Row count of a written table, read back from storage."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
