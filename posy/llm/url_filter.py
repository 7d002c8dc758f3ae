"""Allow or block URLs by host and path rules, as a join on hash prefixes.

A URL is expanded into every expression that a rule could have written for
it: each suffix of its host with each prefix of its path. Expressions meet
the rules on the first bytes of their digest; the whole digest then confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains where the URL's path starts with the rule's
    path. The longest fitting rule (host and path together) decides; of two
    as long, the one with the longer host, then ``block``. Without a rule,
    ``rule`` is null and ``verdict`` is ``default``.

    A URL that is null or has no ``://`` has empty host and path. Rules with a
    null in any column are ignored. Columns named like the added ones are
    replaced. Equal host and path are judged once, however many pages have them.
    """
    known = (
        rules.select("host", "path", "verdict").na.drop().distinct()
        .withColumn("digest", _digest(F.col("host"), F.col("path")))
        .withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .select("digest_prefix", "digest", F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
            "verdict", F.concat("host", "path").alias("rule"),
        ).alias("found"))
    )
    lengths = sorted(r[0] for r in rules.na.drop().select(F.length("path")).distinct().collect())  # as many as paths differ in length
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    ))
    prefix = F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"))
    placed = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    verdicts = (
        placed.select("host", "path").distinct()
        .withColumn("suffix", suffix).withColumn("n", prefix).filter(F.length("path") >= F.col("n"))
        .withColumn("own_digest", _digest(F.col("suffix"), F.expr("substring(path, 1, n)")))
        .withColumn("digest_prefix", F.substring("own_digest", 1, PREFIX_DIGITS))
        .join(known, "digest_prefix").filter(F.col("own_digest") == F.col("digest"))
        .groupBy("host", "path").agg(F.max("found").alias("_found"))
    )
    columns = [c for c in placed.columns if c not in ("host", "path", "rule", "verdict")]
    return placed.join(verdicts, ["host", "path"], "left").select(
        *columns, "host", "path",
        F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit(default)).alias("verdict"),
    )
