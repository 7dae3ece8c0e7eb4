from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import _rows_before_ranges, row_number_within


def test_hot_group_path_matches_the_window(spark):
    # A third of the rows share the NULL key, as a missing e-mail would.
    rows = [(i, None if i % 3 == 0 else f"k{i % 7}", (i * 37) % 11) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, k string, t int")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    split = row_number_within(df, ["k"], order, "rn")
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    # The big group was ranked without one task holding it all: ranks are still 1..n.
    ranks = [r.rn for r in split.where(F.col("k").isNull()).collect()]
    assert sorted(ranks) == list(range(1, 201))


def test_plain_path_below_threshold(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, k string")
    out = row_number_within(df, ["k"], [F.col("id").asc()], "rn")
    assert sorted((r.id, r.rn) for r in out.collect()) == [(1, 1), (2, 2), (3, 1)]


def test_lag_matches_window_lag_on_a_hot_group(spark):
    from ledgerline.operators.ranking import lag_within

    rows = [(i, None if i % 2 == 0 else i % 5, (i * 13) % 17, i * 10) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, t int, v long")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = lag_within(df, ["k"], order, "v", "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ranks_do_not_depend_on_file_splits(spark, tmp_path):
    rows = [(i, None if i % 3 == 0 else i % 5, i % 7) for i in range(4000)]
    spark.createDataFrame(rows, "id long, k long, t long").repartition(8).write.parquet(str(tmp_path / "t"))
    order = [F.col("t").asc(), F.col("id").asc()]
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        ranked = row_number_within(spark.read.parquet(str(tmp_path / "t")), ["k"], order, "rn")
        spark.conf.set(name, "4096")
        got = sorted((r.id, r.rn) for r in ranked.collect())
    finally:
        spark.conf.set(name, before)
    groups = {}
    for i, k, t in sorted(rows, key=lambda r: (r[2], r[0])):
        groups.setdefault(k, []).append(i)
    assert got == sorted((i, n) for ids in groups.values() for n, i in enumerate(ids, 1))


def test_groups_without_a_key_share_one_row_per_task(spark):
    # Half of each key is NULL, so every row may be a group of its own; one group spans all tasks.
    rows = [(i, None, i if i % 2 else -1) for i in range(10_000)] + [(20_000, "a", None)]
    df = spark.createDataFrame(rows, "id long, a string, b long")
    numbered = df.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_pos", 33))
    numbered = numbered.withColumn("_number", F.row_number().over(Window.partitionBy("_range", "a", "b").orderBy("_pos")))
    assert _rows_before_ranges(numbered, ["a", "b"]).count() == df.rdd.getNumPartitions()

    ranked = row_number_within(df, ["a", "b"], [F.col("id").asc()], "rn").collect()
    assert sorted((r.id, r.rn) for r in ranked if r.b == -1) == [(2 * i, i + 1) for i in range(5000)]
    assert all(r.rn == 1 for r in ranked if r.b != -1)
