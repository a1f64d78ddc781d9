"""Property tests: generated inputs checked against plain-Python statements of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.functions.measures import clean_measure
from starforge.operators.keys import assign_keys

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
WHITE = " \t\n\x0b\f\r"


def expected_measure(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.strip(WHITE)
    if not PLAIN.fullmatch(t):
        return None
    value = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 12 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.,% \tabme", max_size=12),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,14}(\.[0-9]{1,9})?[ ]?\Z", fullmatch=True),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=1, max_size=300))
def test_clean_measure_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", clean_measure("t").alias("v")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_measure(v), (v, got[i])


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=400, unique=True),
    st.integers(min_value=1, max_value=9),
    st.sampled_from([1_000_000, 50, 7]),
    st.integers(min_value=0, max_value=3),
)
def test_keys_are_ranks_whatever_the_partitioning(spark, orders, parts, per_bucket, groups):
    rows = [(o, (o % (groups + 1)) if groups else 0) for o in orders]
    df = spark.createDataFrame(rows, "o long, g long").repartition(parts)
    got = {r.o: r.k for r in assign_keys(df, ["o"], "k", 5, groups=["g"], rows_per_bucket=per_bucket).collect()}
    ranked = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {o: 5 + i for i, (o, _) in enumerate(ranked)}
