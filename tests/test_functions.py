"""Column functions on small hand-built rows, awkward values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import calendar_attributes, clean_measure, flag_from_url, load_date, split_ticker, strip_code
from starforge.schema import MEASURE_TYPE


def test_clean_measure_keeps_only_plain_numbers(spark):
    texts = ["2.5", "2.50", " 3.10 ", "-2.75", "+4", "-", "", "1,234.50", "3.10%", "1.20b", None,
             "1e3", ".5", "5.", "12345678901234.5", "0.1234567", "\t7\n", "١٢"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", clean_measure("t").alias("v")).collect()}
    assert df.select(clean_measure("t")).schema[0].dataType == MEASURE_TYPE
    assert got["2.5"] == got["2.50"] == Decimal("2.5")
    assert got[" 3.10 "] == Decimal("3.1")
    assert got["-2.75"] == Decimal("-2.75")
    assert got["+4"] == Decimal("4")
    assert got["\t7\n"] == Decimal("7")
    assert got["0.1234567"] == Decimal("0.123457")
    for bad in ["-", "", "1,234.50", "3.10%", "1.20b", None, "1e3", ".5", "5.", "12345678901234.5", "١٢"]:
        assert got[bad] is None, bad


def test_load_date_is_the_stored_calendar_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 5),), (dt.datetime(2024, 1, 1, 23, 59, 59, 999999),), (None,)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(load_date("ts")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 1), None]
    text = spark.createDataFrame([("2021-05-03 09:00:00.000001",), ("2021-05-03 09:00:01",), ("junk",)], "s string")
    got = [r[0] for r in text.select(load_date("s", text.schema["s"].dataType)).collect()]
    assert got == [dt.date(2021, 5, 3), dt.date(2021, 5, 3), None]


def test_calendar_attributes_use_english_names(spark):
    df = spark.createDataFrame([(dt.date(2021, 5, 3),), (dt.date(2021, 7, 1),), (dt.date(2024, 12, 29),)], "loaddate date")
    rows = calendar_attributes(df).orderBy("loaddate").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (3, "Monday", "May", 2, 2021),
        (1, "Thursday", "July", 3, 2021),
        (29, "Sunday", "December", 4, 2024),
    ]


def test_ticker_split_and_code_strip(spark):
    links = ["ALFA (0012)", "ALFA CO (0012)", "ALFA", " LEAD (1)", "X ((7001SS))", None]
    df = spark.createDataFrame([(t,) for t in links], "t string")
    short, rest = split_ticker("t")
    got = df.select(short.alias("s"), rest.alias("r"), strip_code(rest).alias("c")).collect()
    assert [tuple(r) for r in got] == [
        ("ALFA", "(0012)", "0012"),
        ("ALFA", "CO (0012)", "CO (0012"),
        ("ALFA", None, None),
        ("", "LEAD (1)", "LEAD (1"),
        ("X", "((7001SS))", "7001SS"),
        (None, None, None),
    ]


def test_flag_from_url_matches_literally(spark):
    prefix = "https://listing.example/images/"
    srcs = [prefix + "Yes.png", prefix + "no.png", "https://other.example/images/Yes.png",
            "https://listingXexample/images/Yes.png", prefix + ".png", "x" + prefix + "A.png.png",
            prefix + "Yes.PNG", None]
    df = spark.createDataFrame([(s,) for s in srcs], "s string")
    got = [r[0] for r in df.select(flag_from_url("s")).collect()]
    assert got == ["Yes", "no", None, None, None, "A", None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2.5",)], "t string").select(clean_measure("t"), flag_from_url(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_project_rename_selects_in_order(spark):
    from starforge.operators.staging import project_rename

    df = spark.createDataFrame([(1, "2024-01-02", "x")], "date_key long, loaddate string, other string")
    out = project_rename(df, {"date_key": "loaddate_key", "loaddate": "loaddate"})
    assert out.columns == ["loaddate_key", "loaddate"]
    assert tuple(out.first()) == (1, "2024-01-02")
