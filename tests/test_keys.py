"""Gap-free keys and prefix aggregates against a brute-force global window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys, distinct_keep_first, first_seen_in_period, prefix_aggregate


def _input(spark, n=20000, parts=7):
    return (
        spark.range(n)
        .select((F.col("id") * 7919 % 100003).alias("o"), (F.col("id") % 3).alias("g"),
                (F.col("id") * 13 % 101).alias("v"), (F.col("id") % 5 + 1).alias("w"))
        .repartition(parts)
    )


def _expected(df):
    w = Window.orderBy("g", "o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("k", F.row_number().over(w) + 9)
              .withColumn("wk", F.coalesce(F.sum("w").over(before), F.lit(0)) + 10)
              .withColumn("m", F.max("v").over(before)))


def test_keys_match_global_numbering_on_both_paths(spark):
    df = _input(spark)
    exp = _expected(df).select("o", "g", "k", "wk", "m")
    for rows_per_bucket in (1_000_000, 500):
        got = assign_keys(df, ["o"], "k", 10, groups=["g"], rows_per_bucket=rows_per_bucket)
        got = assign_keys(got, ["o"], "wk", 10, groups=["g"], weight="w", rows_per_bucket=rows_per_bucket)
        got = prefix_aggregate(got, ["o"], F.col("v"), "max", "m", groups=["g"], rows_per_bucket=rows_per_bucket)
        got = got.select("o", "g", "k", "wk", "m")
        assert got.exceptAll(exp).count() == 0
        assert exp.exceptAll(got).count() == 0


def test_keys_do_not_depend_on_partitioning(spark):
    base = _input(spark, 5000, 1)
    a = assign_keys(base, ["o"], "k", 0, groups=["g"], rows_per_bucket=300).select("o", "g", "k")
    b = assign_keys(base.repartition(13, "v"), ["o"], "k", 0, groups=["g"], rows_per_bucket=300).select("o", "g", "k")
    assert a.exceptAll(b).count() == 0
    keys = sorted(r[0] for r in a.select("k").collect())
    assert keys == list(range(5000))


def test_keys_on_timestamps(spark):
    df = spark.sql(
        "SELECT id AS page_id, timestamp_ntz'2024-04-01 12:00:00' + make_interval(0,0,0,0,0,0, id % 50) AS t "
        "FROM range(400)"
    )
    got = assign_keys(df, ["t", "page_id"], "k", 1, rows_per_bucket=40).select("page_id", "k")
    exp = df.select("page_id", F.row_number().over(Window.orderBy("t", "page_id")).alias("k"))
    assert got.exceptAll(exp).count() == 0


def test_first_seen_keeps_nulls_and_earliest_period(spark):
    rows = [("a", 2, 10), ("a", 1, 30), ("a", 1, 20), (None, 1, 5), (None, 0, 7), ("b", 3, 1)]
    df = spark.createDataFrame(rows, "v string, p int, id long")
    got = {r["v"]: (r["first_period"], r["first_id"]) for r in first_seen_in_period(df, ["v"], F.col("p")).collect()}
    assert got == {"a": (1, 20), None: (0, 7), "b": (3, 1)}
    plain = {r["v"]: r["first_id"] for r in distinct_keep_first(df, ["v"]).collect()}
    assert plain == {"a": 10, None: 5, "b": 1}


def test_first_seen_uses_hash_aggregation(spark):
    df = spark.createDataFrame([("a", 1, 2)], "v string, p int, id long")
    plan = first_seen_in_period(df, ["v"], F.col("p"))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_stamping_matches_global_order_even_with_one_huge_page(spark):
    import datetime as dt

    from starforge.plans.crawl import stamp_rows

    t = dt.datetime(2024, 4, 1, 12, 0)
    rows = [(1, t, pos) for pos in range(0, 3000) if pos % 7]  # one large page with gaps (rejected rows)
    rows += [(2, t - dt.timedelta(minutes=1), pos) for pos in range(5)]
    rows += [(3, t, pos) for pos in range(1, 4)]
    df = spark.createDataFrame(rows, "page_id long, fetched_at timestamp_ntz, row_pos int").repartition(5)
    got = {(r.page_id, r.row_pos): r.id for r in stamp_rows(df, 100).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0], r[2]))
    assert got == {(p, pos): 100 + i for i, (p, _, pos) in enumerate(ordered)}


def test_large_inputs_keep_rows_with_a_null_group(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 3).alias("g"))
    small = assign_keys(df, ["id"], "k", groups=["g"])
    large = assign_keys(df, ["id"], "k", groups=["g"], rows_per_bucket=100)
    assert large.count() == 1000
    assert small.exceptAll(large).count() == 0


def test_large_inputs_number_rows_whose_order_column_is_null(spark):
    df = spark.range(1000).select("id", F.lit(None).cast("long").alias("o"))
    keys = assign_keys(df, ["o", "id"], "k", rows_per_bucket=100)
    assert keys.filter("k = id").count() == 1000
