"""Similar names against brute force, and daily summaries that stay as they were stored."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from starforge.plans.quality import similar_company_names
from starforge.plans.summaries import distinct_companies_by_range, read_company_summaries, store_company_summaries
from starforge.session import scratch_path
from starforge.sources.tables import read_staging


def _one_error_apart(a: str, b: str) -> bool:
    letters = set(b)
    edits = {a[:n] + a[n + 1 :] for n in range(len(a))}
    edits |= {a[:n] + c + a[n:] for n in range(len(a) + 1) for c in letters}
    edits |= {a[:n] + c + a[n + 1 :] for n in range(len(a)) for c in letters}
    edits |= {a[:n] + a[n + 1] + a[n] + a[n + 2 :] for n in range(len(a) - 1)}
    return b in edits


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abé 😀", k=rng.randrange(7))) for _ in range(150)]
    names += ["Gemilang Berhad", "gemilang  berhda", "GEMILANG BERHAD ", "gemilang berhed", None, " ", "x" * 250, "x" * 249 + "y"]
    rows = [(n, name, str(n % 40) if n % 7 else None) for n, name in enumerate(names)]
    members: dict[str, list] = {}
    for key, name, code in rows:
        clean = " ".join((name or "").replace(" ", " ").lower().split())
        if clean:
            members.setdefault(clean, []).append((key, code))
    want = {
        (a, b, min(members[a])[0], min(members[b])[0], bool({c for _, c in members[a]} & {c for _, c in members[b]} - {None}))
        for a, b in itertools.combinations(sorted(members), 2) if _one_error_apart(a, b)
    }
    frame = spark.createDataFrame(rows, "company_key long, companyfullname string, stockcode string")
    found = [tuple(row) for row in similar_company_names(frame).collect()]
    assert set(found) == want and len(found) == len(want) > 50


def test_a_new_date_leaves_stored_summaries_alone(spark, sf_small):
    staging, path = read_staging(spark, sf_small), scratch_path(spark, "summaries-test")
    store_company_summaries(staging.where("loaddatetime < '2024-02-01'"), path)
    before = {row.loaddate: bytes(row.companies) for row in read_company_summaries(spark, path).collect()}
    store_company_summaries(staging, path)
    after = {row.loaddate: bytes(row.companies) for row in read_company_summaries(spark, path).collect()}
    assert len(after) > len(before) > 0 and before.items() <= after.items()
    whole = distinct_companies_by_range(read_company_summaries(spark, path)).agg(F.max("companies")).first()[0]
    exact = staging.where("loaddatetime is not null").select("stockcode").distinct().count()
    assert abs(whole - exact) <= 0.05 * exact
