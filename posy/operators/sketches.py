"""Approximate answers in bounded memory: heavy hitters, distinct counts, quantiles, sampled mining."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.operators.mining import frequent_itemsets
from posy.sources.store import cut_lineage


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summarizer with at most ``capacity`` counters.

    Counts are taken per Arrow batch with vectorized ``value_counts``; after
    each merge every counter is lowered by the (capacity+1)-th largest, which
    keeps memory bounded and undercounts any word by at most n / (capacity+1).
    The function is a closure, so it travels to the executors by value.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf["word"].value_counts(dropna=False), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "est": summary.values.astype("int64")})

    return summarize


def heavy_hitters(words: DataFrame, share: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """(word, est) for every word holding at least ``share`` of all words.

    Pass one builds a Misra-Gries summary per partition and merges them
    (summaries add and are reduced again), leaving at most ``capacity``
    candidates, a number fixed by ``slack``, not by the data. Pass two counts
    just those candidates exactly over a broadcast of the candidate list, so
    every reported estimate is exact and no word below ``share - slack`` can
    pass the threshold.
    """
    capacity = int(2 / slack) + 1
    n = words.select(F.count(F.lit(1))).first()[0]
    local = words.select("word").mapInPandas(_misra_gries(capacity), "word string, est long")
    merged = local.groupBy("word").agg(F.sum("est").alias("est"))
    ranked = merged.orderBy(F.col("est").desc()).limit(capacity + 1).collect()
    cut = ranked[capacity]["est"] if len(ranked) > capacity else 0
    candidates = [r["word"] for r in ranked if r["est"] > cut]
    if not candidates or n == 0:
        return words.select("word", F.lit(0).cast("bigint").alias("est")).filter(F.lit(False))
    cand = words.sparkSession.createDataFrame([(w,) for w in candidates], "word string")
    exact = (
        words.join(F.broadcast(cand), "word", "left_semi")
        .groupBy("word").agg(F.count(F.lit(1)).alias("est"))
    )
    return exact.filter(F.col("est") >= F.lit(share * n))


def approx_distinct_per_group(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` from a mergeable HLL sketch (Apache DataSketches).

    Small groups stay in the sketch's coupon-list mode, which is exact up to
    hash collisions of 26-bit coupons, so a group of three is not reported as
    two; large groups switch to 2^lg_k registers (about 0.8% relative
    standard error at lg_k=14, at most 16 KiB per group). Sketches are built
    map-side and merged, so a hot group is never gathered in one task.
    """
    return df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("est")
    )


def approx_quantiles(df: DataFrame, column: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """(q, value) from one Greenwald-Khanna sketch aggregate; rank error at most N / accuracy."""
    row = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value"
    )


def sampled_frequent_itemsets(basket_items: DataFrame, min_support: float, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Itemsets frequent in a Bernoulli sample of the baskets, with full-scale estimates.

    The sample's support threshold is lowered by a tenth to miss fewer sets
    near the threshold; ``est_freq`` scales the sample count by 1/fraction.
    """
    sample = basket_items.sample(withReplacement=False, fraction=fraction, seed=seed).persist()
    try:
        found = cut_lineage(frequent_itemsets(sample, min_support * 0.9))
    finally:
        sample.unpersist()
    return found.select(
        "items",
        F.col("freq").alias("sample_freq"),
        F.round(F.col("freq") / F.lit(fraction)).cast("bigint").alias("est_freq"),
    )
