"""The context of one run: its sources, its time and its configuration."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import RunConfig
from ledgerline.sources.readers import RawSources


@dataclass
class Run:
    spark: SparkSession
    sources: RawSources
    config: RunConfig | None = None
    _latest: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def cfg(self) -> RunConfig:
        """The run's configuration.

        Without one, the run time is midnight after the latest product-event
        load (a nightly run follows the last load).  It is looked up when a
        job first needs it and then holds for the whole run.
        """
        if self.config is None:
            self.config = RunConfig(as_of=self.sources.run_time_from_loads("product_events"))
        return self.config

    def raw(self, table: str) -> DataFrame:
        return self.sources.table(table)

    def latest(self, table: str) -> DataFrame:
        """The latest-loaded version of every record of a raw table."""
        if table not in self._latest:
            self._latest[table] = self.sources.latest(table)
        return self._latest[table]


def open_run(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> Run:
    """Open a run over the raw tables in ``source_dir`` as they are now."""
    return Run(spark, RawSources(spark, source_dir), config)
