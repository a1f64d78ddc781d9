"""Allow and block lists for URLs, matched by hashed host and path expressions.

Every URL is expanded into the host suffixes and path prefixes that a rule could
name.  Their digests meet the rules' digests in an equi-join on a short prefix, the
full digests confirm each match, and the longest matching rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the string columns ``host``, ``path`` and ``verdict``.  A rule fits
    its host and all subdomains when the URL's path starts with the rule's path.  The
    longest rule (host and path together) wins, then the longer host, and between
    equal rules the smallest verdict in alphabetical order.  Without a fitting rule
    ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path.  Rules with a null
    column are ignored.  Repeated rows are judged alike and all returned.  Columns of
    ``pages`` with the names of the four results are replaced.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.sort_array(F.collect_set(F.length("path"))).alias("lengths"),  # no more than the longest path has characters
    ).first()
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shape.lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    digest = F.sha2(F.concat("rule_host", "rule_path"), 256)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(shape.labels))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, shape.lengths)), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("rule_host"), prefixes.alias("prefixes"))
        .select("host", "path", "rule_host", F.explode("prefixes").alias("rule_path"))
        .select("host", "path", digest.alias("digest"))
        .withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS)))
    )
    known = (
        rules.withColumnsRenamed({"host": "rule_host", "path": "rule_path"})
        .select("rule_host", "rule_path", "verdict", digest.alias("rule_digest"))
        .withColumn("short", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    )
    rule = F.concat("rule_host", "rule_path")
    best = (
        expressions.join(known, "short").filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.min(F.struct(-F.length(rule), -F.length("rule_host"), "verdict", rule.alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(best, ["host", "path"], "left").select(
        *(judged[c] for c in judged.columns), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
