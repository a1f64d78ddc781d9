"""Market breadth from rows that arrive late or twice, and sector indices with gaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starforge.plans.indices import sector_index
from starforge.schema import STAGING_SCHEMA
from starforge.session import scratch_path
from starforge.streaming.breadth import COUNTS, add_batch, read_market_breadth, start_market_breadth

FIRST = dt.datetime(2024, 1, 1, 9)


def _row(id, code, day, price, sector="A", cap="1.0m", hour=0):
    when = None if day is None else FIRST + dt.timedelta(days=day, hours=hour)
    values = dict(id=id, stockcode=code, lastprice=price, sector=sector, marketcap=cap, loaddatetime=when)
    return tuple(values.get(name) for name in STAGING_SCHEMA.names)


def _breadth(rows):
    """The counts from all rows at once."""
    at = {name: n for n, name in enumerate(STAGING_SCHEMA.names)}
    closes: dict = {}
    for row in sorted({r for r in rows if r[at["loaddatetime"]] and r[at["lastprice"]] != "-"}, key=lambda r: (r[at["loaddatetime"]], r[0])):
        closes.setdefault(row[at["stockcode"]], {})[row[at["loaddatetime"]].date()] = float(row[at["lastprice"]])
    counts: dict = {}
    for history in closes.values():
        earlier = None
        for day in sorted(history):
            price = history[day]
            kind = 3 if earlier is None else 0 if price > earlier else 1 if price < earlier else 2
            counts.setdefault(day, [0, 0, 0, 0])[kind] += 1
            earlier = price
    return {(day, *found) for day, found in counts.items()}


def _read(spark, path):
    return {tuple(row) for row in read_market_breadth(spark, path).select("loaddate", *COUNTS).collect()}


def test_breadth_follows_rows_in_any_order(spark):
    rng = random.Random(3)
    rows = [_row(n, f"{rng.randrange(6)}", rng.choice([*range(8), None]), rng.choice(["1", "2.0", "2", "3.5", "-"]), hour=rng.randrange(3)) for n in range(90)]
    source, path = scratch_path(spark, "test-staging"), scratch_path(spark, "test-breadth")
    arrived = []
    for part in (rows[:30], rows[30:60] + rows[:5], rows[60:]):  # each start goes on after the last one
        spark.createDataFrame(part, STAGING_SCHEMA).repartition(2).write.mode("append").parquet(source)
        arrived += part
        start_market_breadth(spark, source, path, max_files_per_trigger=1).awaitTermination()
        assert _read(spark, path) == _breadth(arrived)


def test_a_batch_that_runs_again_changes_nothing(spark):
    path = scratch_path(spark, "test-breadth")
    batches = [[_row(1, "a", 0, "1"), _row(2, "a", 2, "3")], [_row(3, "a", 1, "4"), _row(4, "b", 1, "1")], []]
    for number, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, STAGING_SCHEMA)
        add_batch(frame, number, path)
        add_batch(frame, number, path)
    assert _read(spark, path) == _breadth(sum(batches, []))


def test_index_keeps_members_that_miss_days_or_change_sector(spark):
    rows = [
        _row(1, "a", 0, "10", cap="1b"), _row(2, "b", 0, "5", cap="3000M"), _row(3, "a", 1, "11", cap="2b"),
        _row(4, "a", 2, "22", sector="B"), _row(5, "b", 4, "10"), _row(6, "a", 4, "11", sector="B"), _row(7, "c", 3, "1", sector="C"),
        _row(8, "a", 1, "0"), _row(9, "a", 1, "99", cap="-", hour=5), _row(10, "a", None, "7"), _row(3, "a", 1, "11", cap="2b"),
    ]
    found = {(r.loaddate.day - 1, r.sector): (r.members, r.index_value) for r in sector_index(spark.createDataFrame(rows, STAGING_SCHEMA)).collect()}
    first = 100 * (1000 * 1.1 + 3000) / 4000
    second = first * (2000 * 2 + 3000) / 5000
    want = {
        (1, "A"): (2, first), (2, "A"): (2, second), (3, "A"): (1, second), (4, "A"): (1, 2 * second),
        (3, "B"): (1, 100.0), (4, "B"): (1, 50.0), (4, "C"): (1, 100.0),
    }
    assert found.keys() == want.keys()
    for key, (members, value) in want.items():
        assert found[key] == (members, pytest.approx(value))


def test_no_rows_give_no_index(spark):
    assert sector_index(spark.createDataFrame([], STAGING_SCHEMA)).isEmpty()
