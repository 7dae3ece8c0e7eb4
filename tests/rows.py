"""Build small raw tables for tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerline.config import RunConfig
from ledgerline.sources.schemas import RAW_SCHEMAS

AS_OF = dt.datetime(2024, 2, 10)
LOADED = dt.datetime(2024, 2, 9, 12, 0)
CFG = RunConfig(as_of=AS_OF)


def raw(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    filled = []
    for r in rows:
        r = dict(r)
        r.setdefault("_loaded_at", LOADED)
        unknown = set(r) - set(names)
        assert not unknown, unknown
        filled.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(filled, schema)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args)
