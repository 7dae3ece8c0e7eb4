import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.incremental import append_to_event_table, events_by_month, incremental_events, write_by_month
from ledgerline.sources.event_store import batch_changes, latest_event_time, read_events, upsert_events
from ledgerline.sources.readers import MissingColumnError, RawSources, read_csv, write_csv
from ledgerline.sources.sinks import publish_table, read_table
from ledgerline.streaming import events as streaming
from rows import raw, ts


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_with_awkward_text(spark):
    # Made-up event payloads with commas, quotes and line breaks.
    events = raw(spark, "product_events", [
        {"id": 1, "user_id": 2, "event_name": "a,b", "properties": '{"k": "v, \"q\""}',
         "occurred_at": ts(2024, 1, 1, 1, 2, 3, 456789)},
        {"id": 2, "user_id": None, "event_name": "line\nbreak", "properties": None, "occurred_at": None},
    ]).select("id", "user_id", "company_id", "event_name", "properties", "occurred_at", "_loaded_at")
    path = os.path.join(scratch(), "csv")
    write_csv(events, path)
    back = read_csv(spark, path, "product_events")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))


def test_declared_schema_rejects_and_missing_columns(spark):
    root = scratch()
    df = spark.createDataFrame([(1, "12", "x"), (2, "notanumber", "y")],
                               "id long, employee_count string, name string")
    full = df
    for f in ["domain", "industry", "country", "website"]:
        full = full.withColumn(f, F.lit(None).cast("string"))
    full = full.withColumn("owner_id", F.lit(None).cast("long")).withColumn(
        "created_at", F.lit(None).cast("timestamp_ntz")).withColumn(
        "_loaded_at", F.lit(None).cast("timestamp_ntz")).withColumn("extra", F.lit(1))
    full.write.parquet(os.path.join(root, "accounts.parquet"))
    df.write.parquet(os.path.join(root, "contacts.parquet"))
    src = RawSources(spark, root, tables=["accounts"])
    report = src.load_report().first()
    assert (report.rows_read, report.rows_rejected) == (2, 1)
    assert src.table("accounts").count() == 1 and src.rejected("accounts").first().id == 2
    with pytest.raises(MissingColumnError):
        RawSources(spark, root).table("contacts")


def test_incremental_load_by_stored_latest_time(spark):
    existing = raw(spark, "product_events", [
        {"id": 1, "occurred_at": ts(2024, 1, 10), "event_name": "old"},
        {"id": 2, "occurred_at": ts(2024, 1, 5), "event_name": "old"},
    ])
    incoming = raw(spark, "product_events", [
        {"id": 3, "occurred_at": ts(2024, 1, 9)},
        {"id": 4, "occurred_at": ts(2024, 1, 10)},
        {"id": 2, "occurred_at": ts(2024, 1, 11), "event_name": "new"},
        {"id": 5, "occurred_at": None},
    ])
    out = {r.id: r for r in incremental_events(existing, incoming).collect()}
    assert set(out) == {1, 2} and out[2].event_name == "new"
    empty = existing.limit(0)
    assert incremental_events(empty, incoming).count() == 4


def _events(spark, *rows):
    """Made-up events: id, time, name and day of the load in January 2024."""
    return raw(spark, "product_events", [
        {"id": i, "user_id": 1, "occurred_at": at, "event_name": name, "_loaded_at": ts(2024, 1, day)}
        for i, at, name, day in rows
    ])


def test_stored_incremental_load_is_repeatable(spark):
    table = os.path.join(scratch(), "events")
    append_to_event_table(spark, table, _events(spark, (1, ts(2024, 1, 10), "a", 10), (5, None, "a", 10)))
    incoming = _events(spark, (1, ts(2024, 1, 12), "b", 9), (2, ts(2024, 1, 11), "b", 9), (3, ts(2024, 1, 10), "late", 12))
    first = sorted(map(tuple, append_to_event_table(spark, table, incoming).collect()))
    second = sorted(map(tuple, append_to_event_table(spark, table, incoming).collect()))
    assert first == second
    assert {(r[0], r[3]) for r in first} == {(1, "b"), (2, "b"), (5, "a")}


def test_a_batch_rewrites_only_the_days_it_changes(spark):
    store = os.path.join(scratch(), "events")

    def files():
        return {r.day: r.file for r in read_events(spark, store).select(
            F.to_date("occurred_at").alias("day"), F.input_file_name().alias("file")).distinct().collect()}

    days = [ts(2024, 1, d, 8) for d in range(1, 5)]
    upsert_events(spark, store, _events(spark, *((i, t, "a", 5) for i, t in enumerate(days)), (9, None, "a", 5)), 0)
    before = files()
    assert set(before) == {t.date() for t in days} | {None}
    # Event 1 moves to the day of event 2, event 3 comes again unchanged, event 0 in an older version.
    batch = _events(spark, (1, days[2], "b", 6), (3, days[3], "a", 5), (0, days[0], "old", 4), (None, days[0], "no id", 9))
    upsert_events(spark, store, batch, 1)
    after = files()
    assert {d for d in before if after.get(d) != before[d]} == {days[1].date(), days[2].date()}
    assert days[1].date() not in after
    rows = {r.id: (r.occurred_at, r.event_name) for r in read_events(spark, store).collect()}
    assert rows == {0: (days[0], "a"), 1: (days[2], "b"), 2: (days[2], "a"), 3: (days[3], "a"), 9: (None, "a")}
    assert sorted((r.id, r.change) for r in batch_changes(spark, store, 1).collect()) == [(1, -1), (1, 1)]
    # The same batch again, as after a failure, is known to be done.
    upsert_events(spark, store, batch, 1)
    assert files() == after and read_events(spark, store).count() == 5


def test_a_few_late_events_leave_the_files_of_their_day(spark):
    store = os.path.join(scratch(), "events")

    def files():
        return {f.split("/events/")[1] for f in read_events(spark, store).inputFiles() if "/days/" in f}

    one, two = ts(2024, 1, 1, 8), ts(2024, 1, 2, 8)
    upsert_events(spark, store, _events(spark, *((i, one if i < 40 else two, "a", 5) for i in range(80))), 0)
    before = files()
    # A late event, one that is corrected within its day, and the last two, which move to the day before.
    batch = [(100, one, "late", 6), (1, one, "b", 6), (78, one, "b", 6), (79, one, "b", 6)]
    upsert_events(spark, store, _events(spark, *batch), 1)
    assert before < files()
    expected = {i: (one if i < 40 else two, "a") for i in range(80)} | {i: (at, name) for i, at, name, _ in batch}

    def rows():
        found = read_events(spark, store).collect()
        assert len(found) == len(expected)
        return {r.id: (r.occurred_at, r.event_name) for r in found}

    assert rows() == expected and latest_event_time(spark, store) == two
    # Corrected once more, and one goes back to the day that it came from.
    batch = [(1, one, "c", 7), (79, two, "c", 7)]
    upsert_events(spark, store, _events(spark, *batch), 2)
    expected |= {i: (at, name) for i, at, name, _ in batch}
    assert before < files() and rows() == expected
    # Then all events of the second day move: nothing of it is left, and the first is rewritten.
    batch = [(i, one, "d", 8) for i in range(40, 80)]
    upsert_events(spark, store, _events(spark, *batch), 3)
    expected |= {i: (at, name) for i, at, name, _ in batch}
    assert not before & files() and rows() == expected and latest_event_time(spark, store) == one


def test_month_partitions_hold_exactly_their_month(spark):
    events = raw(spark, "product_events", [
        {"id": 1, "occurred_at": ts(2024, 1, 31, 23)},
        {"id": 2, "occurred_at": ts(2024, 2, 1)},
        {"id": 3, "occurred_at": None},
    ])
    path = os.path.join(scratch(), "by_month")
    write_by_month(events_by_month(events), path)
    back = spark.read.parquet(path)
    assert [r.id for r in back.where(F.col("event_month") == dt.date(2024, 2, 1)).collect()] == [2]
    assert [r.id for r in back.where(F.col("event_month").isNull()).collect()] == [3]
    assert back.count() == 3


def test_stream_restart_neither_loses_nor_duplicates(spark):
    root = scratch()
    source, store, ckpt = f"{root}/in", f"{root}/store", f"{root}/ckpt"
    first = raw(spark, "product_events", [
        {"id": 1, "event_name": "A", "_loaded_at": ts(2024, 1, 1)},
        {"id": 2, "event_name": "B", "_loaded_at": ts(2024, 1, 1)},
    ])
    first.write.parquet(f"{source}/one")
    streaming.ingest_events(spark, f"{source}/*", store, ckpt).awaitTermination()
    # A re-delivery, a correction and a late event arrive after a restart.
    later = raw(spark, "product_events", [
        {"id": 1, "event_name": "A", "_loaded_at": ts(2024, 1, 1)},
        {"id": 2, "event_name": "B2", "_loaded_at": ts(2024, 1, 3)},
        {"id": 3, "event_name": "C", "occurred_at": ts(2023, 1, 1), "_loaded_at": ts(2024, 1, 3)},
        {"id": None, "event_name": "no id", "_loaded_at": ts(2024, 1, 3)},
    ])
    later.write.parquet(f"{source}/two")
    streaming.ingest_events(spark, f"{source}/*", store, ckpt).awaitTermination()
    streaming.ingest_events(spark, f"{source}/*", store, ckpt).awaitTermination()
    out = {r.id: r.event_name for r in streaming.read_event_store(spark, store).collect()}
    assert out == {1: "a", 2: "b2", 3: "c"}


def test_jdbc_settings_come_from_the_environment():
    from ledgerline.sources.readers import jdbc_options_from_env

    # Made-up connection settings for the test.
    opts = jdbc_options_from_env({"PGHOST": "db.internal", "PGDATABASE": "crm", "PGUSER": "reader"})
    assert opts["url"] == "jdbc:postgresql://db.internal:5432/crm" and opts["user"] == "reader"
    assert jdbc_options_from_env({"JDBC_URL": "jdbc:derby:memory:x"})["url"] == "jdbc:derby:memory:x"


def test_streamed_usage_follows_a_corrected_event_to_another_day(spark):
    root = scratch()
    source, store, usage, ckpt = f"{root}/in", f"{root}/store", f"{root}/usage", f"{root}/ckpt"
    users = raw(spark, "product_users", [{"id": 1, "account_id": 7}])
    raw(spark, "product_events", [
        {"id": 1, "user_id": 1, "occurred_at": ts(2024, 1, 1, 9), "_loaded_at": ts(2024, 1, 1, 10)},
    ]).write.parquet(f"{source}/one")
    streaming.stream_daily_usage(spark, f"{source}/*", store, usage, users, ckpt).awaitTermination()
    first = {(r.usage_date, r.events) for r in streaming.read_usage_table(spark, usage).collect()}
    assert first == {(dt.date(2024, 1, 1), 1)}
    # A corrected re-send moves the event to the next day; a late event arrives too.
    raw(spark, "product_events", [
        {"id": 1, "user_id": 1, "occurred_at": ts(2024, 1, 2, 9), "_loaded_at": ts(2024, 1, 3)},
        {"id": 2, "user_id": 1, "occurred_at": ts(2023, 12, 30), "_loaded_at": ts(2024, 1, 3)},
    ]).write.parquet(f"{source}/two")
    streaming.stream_daily_usage(spark, f"{source}/*", store, usage, users, ckpt).awaitTermination()
    after = {(r.usage_date, r.events) for r in streaming.read_usage_table(spark, usage).collect()}
    assert after == {(dt.date(2024, 1, 2), 1), (dt.date(2023, 12, 30), 1)}


def test_rejected_rows_keep_their_delivered_values(spark):
    root = scratch()
    rows = raw(spark, "product_companies", [{"id": i} for i in range(4)]).drop("seat_count")
    seats = F.when(F.col("id") == 1, 1.5).when(F.col("id") == 2, 1e12).when(F.col("id") == 3, 3.0)
    rows.withColumn("seat_count", seats).write.parquet(f"{root}/product_companies.parquet")
    src = RawSources(spark, root, tables=["product_companies"])
    bad = {r.id: (r.seat_count, r._rejected_columns) for r in src.rejected("product_companies").collect()}
    assert bad == {1: (1.5, ["seat_count"]), 2: (1e12, ["seat_count"])}
    assert {r.id: r.seat_count for r in src.table("product_companies").collect()} == {0: None, 3: 3}


def test_marts_change_together_and_are_read_by_name(spark, data_dir, monkeypatch):
    from ledgerline.jobs import storage
    from ledgerline.sources.sinks import current_version, query_marts

    sf, root = os.path.join(data_dir, "sf0.001"), scratch()
    catalog = storage.mart_catalog(spark, sf, root).collect()
    assert {r.mart for r in catalog} == set(storage.MARTS)
    ids = next(r for r in catalog if (r.mart, r.column_name) == ("account_dimension", "account_id"))
    n = query_marts(spark, "SELECT count(*) AS n FROM account_dimension").first().n
    assert (ids.data_type, ids.row_count, ids.null_count) == ("bigint", n, 0)
    # Another user's session finds the marts too.
    assert query_marts(spark.newSession(), "SELECT count(*) AS n FROM account_dimension").first().n == n

    def fail(*_):
        raise RuntimeError("revenue failed")

    before = current_version(spark, root)
    monkeypatch.setattr(storage, "build_revenue", fail)
    with pytest.raises(RuntimeError):
        storage.nightly_mart_build(spark, sf, root)
    assert current_version(spark, root) == before


def test_views_and_read_only_queries(spark):
    from ledgerline.sources.sinks import publish_view, query_marts

    publish_view(spark.createDataFrame([(1, "smb"), (2, "smb"), (3, "enterprise")],
                                       "account_id long, account_segment string"), "dim_view")
    rows = query_marts(spark, "SELECT account_segment, count(*) AS n FROM dim_view GROUP BY 1 ORDER BY 1").collect()
    assert [(r.account_segment, r.n) for r in rows] == [("enterprise", 1), ("smb", 2)]
    with pytest.raises(ValueError):
        query_marts(spark, "DROP VIEW dim_view")


def test_published_versions_keep_the_previous_one_readable(spark):
    from ledgerline.sources.sinks import committed_versions

    table = os.path.join(scratch(), "t")
    publish_table(spark.createDataFrame([(1,)], "x int"), table)
    publish_table(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert len(committed_versions(spark, table)) == 2
    assert sorted(r.x for r in read_table(spark, table).collect()) == [2, 3]


def test_only_replaced_and_old_versions_are_retired(spark, tmp_path):
    from ledgerline.sources.sinks import retired_versions

    day = dt.timedelta(days=1)
    now = dt.datetime.now(dt.timezone.utc)
    names = {age: f"v={now - age * day:%Y%m%dT%H%M%S%f}-x" for age in (40, 30, 20, 10, 9, 1)}
    for age, name in names.items():
        (tmp_path / name).mkdir()
        if age != 10:  # a run that failed
            (tmp_path / name / "_SUCCESS").touch()

    def retired(keep):
        return [p.rpartition("/")[2] for p in retired_versions(spark, str(tmp_path), keep)]

    assert retired(3) == [names[40], names[30], names[10]]
    assert retired(1) == [names[40], names[30], names[20], names[10]]
    assert retired_versions(spark, str(tmp_path / "none")) == []


def test_csv_sources_are_cast_by_name_and_bad_values_rejected(spark):
    root = scratch()
    events = raw(spark, "product_events", [
        {"id": 1, "user_id": 2, "event_name": " Login ", "occurred_at": ts(2024, 1, 1, 8)},
        {"id": 2, "user_id": None, "event_name": "a,b", "occurred_at": None},
    ]).select("id", "user_id", "company_id", "event_name", "properties", "occurred_at", "_loaded_at")
    write_csv(events, os.path.join(root, "product_events.csv"))
    # A made-up bad delivery: a user id that is not a number.
    bad = spark.createDataFrame(
        [("3", "not-a-number", None, "x", None, None, "2024-01-02T00:00:00.000000")],
        "id string, user_id string, company_id string, event_name string, properties string,"
        " occurred_at string, _loaded_at string",
    )
    bad.write.option("header", True).mode("append").csv(os.path.join(root, "product_events.csv"))
    src = RawSources(spark, root, fmt="csv", tables=["product_events"])
    report = src.load_report().first()
    assert (report.rows_read, report.rows_rejected) == (3, 1)
    got = sorted(map(tuple, src.table("product_events").collect()))
    assert got == sorted(map(tuple, events.collect()))
