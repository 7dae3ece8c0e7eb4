"""Readers of the raw source tables.

``RawSources`` exposes the raw tables of one location by name, each read with
its declared schema and cast once at load.  A declared column missing from a
source is an error; extra source columns are ignored.  A value that its
declared type cannot hold unchanged makes its row a rejected row: it is kept
out of the typed table and can be read, as delivered, from
:meth:`RawSources.rejected` (the dead-letter rows of that table).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import CORE_TABLES, RAW_SCHEMAS
from ledgerline.sources.sinks import path_exists

# Names of the columns whose delivered value does not fit.
_REJECT_FLAG = "_rejected_columns"

# Long or free text that the models never read; it breaks no ties between versions.
PAYLOAD_COLUMNS = ("properties", "event_name", "subject", "body")


class MissingColumnError(ValueError):
    """A declared column is absent from a source."""


class EmptySourceError(ValueError):
    """The tables that tell the time of a run hold no rows."""


def _changed_by_cast(src: Column, src_type: T.DataType, target: T.DataType) -> Column:
    """Whether a cast loses a value or part of it, such as 1.5 to 1."""
    cast = src.try_cast(target)
    lost = cast.isNull()
    if not isinstance(src_type, T.StringType):
        lost = lost | ~cast.try_cast(src_type).eqNullSafe(src)
    elif isinstance(target, T.DecimalType):
        exact = src.try_cast(T.DecimalType(38, 18))
        lost = lost | (exact != cast)
    elif isinstance(target, T.DateType):
        lost = lost | (src.try_cast(T.TimestampNTZType()) != cast.cast(T.TimestampNTZType()))
    return src.isNotNull() & F.coalesce(lost, F.lit(False))


def _conform(df: DataFrame, schema: T.StructType, table: str) -> tuple[list[Column], Column]:
    """The declared columns, cast where the source type differs, and the names
    of the columns whose value does not fit (an array, empty for a good row).

    Columns already of the declared type are passed through untouched, so a
    well-typed Parquet source costs nothing extra.
    """
    source_types = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in source_types]
    if missing:
        raise MissingColumnError(f"{table}: declared columns missing from source: {missing}")
    cols: list[Column] = []
    unfit: list[Column] = []
    for f in schema.fields:
        src_name, src_type = source_types[f.name.lower()]
        src = F.col(f"`{src_name}`")
        if src_type == f.dataType:
            cols.append(src.alias(f.name))
        else:
            cols.append(src.try_cast(f.dataType).alias(f.name))
            unfit.append(F.when(_changed_by_cast(src, src_type, f.dataType), F.lit(f.name)))
    return cols, F.array_compact(F.array(*unfit)) if unfit else F.array().cast("array<string>")


class RawSources:
    """The raw tables of one location, by name.

    ``location`` is a directory holding ``<table>.parquet`` (a file or a
    directory of part files) per table, or a mapping from table name to path.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Mapping[str, str],
        fmt: str = "parquet",
        tables: Iterable[str] = CORE_TABLES,
    ):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.tables = tuple(tables)
        self._raw: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        if isinstance(self.location, Mapping):
            return self.location[table]
        return os.path.join(self.location, f"{table}.{self.fmt}")

    def has(self, table: str) -> bool:
        """Whether the location holds this table."""
        if isinstance(self.location, Mapping) and table not in self.location:
            return False
        return path_exists(self.spark, self.path(table))

    def delivered(self, table: str) -> DataFrame:
        """Rows of a raw table as the source holds them, before any cast."""
        if table not in self._raw:
            reader = self.spark.read.format(self.fmt)
            if self.fmt == "csv":
                # Read text as delivered; the declared types are applied by name below.
                reader = (
                    reader.option("header", True)
                    .option("multiLine", True)
                    .option("escape", '"')
                    .option("ignoreLeadingWhiteSpace", False)
                    .option("ignoreTrailingWhiteSpace", False)
                )
            self._raw[table] = reader.load(self.path(table))
        return self._raw[table]

    def table(self, table: str) -> DataFrame:
        """Typed rows of a raw table, repeats included, rejected rows left out."""
        df = self.delivered(table)
        columns, unfit = _conform(df, RAW_SCHEMAS[table], table)
        return df.where(F.size(unfit) == 0).select(*columns)

    def rejected(self, table: str) -> DataFrame:
        """Rows of a raw table holding a value that does not fit its declared type.

        Every source column keeps its delivered value and type, so a row can
        be repaired; ``_rejected_columns`` names the columns at fault.
        """
        df = self.delivered(table)
        _, unfit = _conform(df, RAW_SCHEMAS[table], table)
        return df.withColumn(_REJECT_FLAG, unfit).where(F.size(_REJECT_FLAG) > 0)

    def latest(self, table: str, any_version: Column | None = None) -> DataFrame:
        """The latest-loaded version of every id of a raw table.

        ``any_version`` leaves out ids of which no version meets it.
        """
        from ledgerline.operators.dedupe import latest_version, with_any_version

        rows = self.table(table)
        if any_version is not None:
            rows = with_any_version(rows, any_version)
        ties = [x for x in rows.columns if x not in PAYLOAD_COLUMNS]
        return latest_version(rows, ties=ties, together=any_version is not None)

    def load_report(self) -> DataFrame:
        """One row per table: rows read and rows rejected by the declared schema."""
        parts = []
        for name in self.tables:
            df = self.delivered(name)
            _, unfit = _conform(df, RAW_SCHEMAS[name], name)
            parts.append(
                df.agg(
                    F.count(F.lit(1)).alias("rows_read"),
                    F.count_if(F.size(unfit) > 0).alias("rows_rejected"),
                ).select(
                    F.lit(name).alias("table_name"),
                    F.col("rows_read").cast("bigint"),
                    F.col("rows_rejected").cast("bigint"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run_time_from_loads(self, *tables: str) -> dt.datetime:
        """Midnight after the latest load of ``tables``: the time a nightly run follows.

        Reads one column of each table and returns one scalar to the driver.
        """
        loads = reduce(DataFrame.unionByName, [self.table(t).select("_loaded_at") for t in tables])
        latest = loads.agg(F.max("_loaded_at")).first()[0]
        if latest is None:
            raise EmptySourceError(f"no rows in {', '.join(tables)}: cannot derive the run time")
        return dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())


def load_sources(
    spark: SparkSession, location: str | Mapping[str, str], fmt: str = "parquet"
) -> RawSources:
    """Expose the raw tables of a location by name."""
    return RawSources(spark, location, fmt=fmt)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Bulk-load a raw table from comma-separated files with a header line.

    The declared schema is applied (no inference); a header that names other
    columns, or the same in another order, is an error.  Quoted fields may hold
    commas, doubled quotes and line breaks; an empty field is NULL; edge
    spaces of a value are kept.  Because a quoted field may span lines, each
    file is read by one task: deliver a bulk load as many files of moderate
    size, not one huge file.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as comma-separated text with a header, NULL as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def jdbc_options_from_env(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Connection settings for the operational database, from the environment.

    ``PGHOST``, ``PGPORT`` (default 5432), ``PGDATABASE``, ``PGUSER`` and
    ``PGPASSWORD`` follow the usual Postgres client variables.  A full JDBC URL
    in ``JDBC_URL`` wins over the parts.
    """
    env = os.environ if env is None else env
    url = env.get("JDBC_URL")
    if not url:
        host = env.get("PGHOST", "localhost")
        port = env.get("PGPORT", "5432")
        database = env.get("PGDATABASE", "postgres")
        url = f"jdbc:postgresql://{host}:{port}/{database}"
    opts = {"url": url}
    if env.get("PGUSER"):
        opts["user"] = env["PGUSER"]
    if env.get("PGPASSWORD"):
        opts["password"] = env["PGPASSWORD"]
    if env.get("JDBC_DRIVER"):
        opts["driver"] = env["JDBC_DRIVER"]
    return opts


def read_jdbc(
    spark: SparkSession,
    schema: str,
    table: str,
    options: Mapping[str, str] | None = None,
    num_partitions: int = 8,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Extract a raw table from a relational database in parallel by id ranges.

    Spark splits ``[lower, upper]`` of ``id`` into ``num_partitions`` strides;
    the first and last stride are open-ended, so no row is missed at the edges
    and none is read twice.  When ``id_bounds`` is not given, one query for
    ``min(id)`` and ``max(id)`` finds them.  Filters and column selections on
    the result are pushed into the database.
    """
    opts = dict(jdbc_options_from_env() if options is None else options)
    qualified = f"{schema}.{table}" if schema else table
    if id_bounds is None:
        bounds = (
            spark.read.format("jdbc")
            .options(**opts)
            .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {qualified}")
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            lo, hi = 0, 0
    else:
        lo, hi = id_bounds
    raw = (
        spark.read.format("jdbc")
        .options(**opts)
        .option("dbtable", qualified)
        .option("partitionColumn", "id")
        .option("lowerBound", str(int(lo)))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .option("pushDownPredicate", "true")
        .load()
    )
    columns, _ = _conform(raw, RAW_SCHEMAS[table], table)
    return raw.select(*columns)
