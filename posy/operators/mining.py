"""Frequent label sets and association rules.

Two miners produce the same itemsets:

* ``fpgrowth`` hands one basket population to MLlib's parallel FP-growth,
  which shards conditional transactions by item across the cluster.
* ``levelwise`` mines many populations at once (one per value of ``keys``,
  e.g. a customer segment), each against its own support threshold. Level k
  keeps, for every basket, the frequent (k-1)-sets it contains and extends
  each with a larger frequent label of the same basket; counts use partial
  aggregation; every level's table is written to the checkpoint folder, so
  lineage, and the work a lost executor repeats, stays one level deep.

Rules are derived from the itemsets with two joins, identically for both
miners: ``confidence = freq(A + c) / freq(A)``, ``lift = confidence /
(freq(c) / N)``, ``support = freq(A + c) / N``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

# Default thresholds: over all baskets, and inside one customer group.
MIN_SUPPORT_ALL, MIN_CONFIDENCE_ALL = 0.1, 0.6
MIN_SUPPORT_GROUP, MIN_CONFIDENCE_GROUP = 0.02, 0.3


def basket_counts(basket_items: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number of baskets ``n`` per key (one row when there are no keys)."""
    return basket_items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _min_count(min_support: float) -> F.Column:
    # ceil(min_support * N) in double precision, as MLlib computes it.
    return F.ceil(F.lit(float(min_support)) * F.col("n").cast("double"))


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: float = MIN_SUPPORT_ALL,
    keys: tuple[str, ...] = (),
    method: str = "auto",
) -> DataFrame:
    """Every label set in at least ``ceil(min_support * N)`` baskets of its key.

    ``basket_items`` has ``keys`` and ``items`` (distinct labels). Output:
    ``keys``, ``items`` (sorted by code point), ``freq``. ``method`` is
    ``fpgrowth`` (no keys only), ``levelwise`` or ``auto`` (FP-growth
    without keys, level-wise with keys).
    """
    if method == "auto":
        method = "levelwise" if keys else "fpgrowth"
    if method == "fpgrowth":
        if keys:
            raise ValueError("fpgrowth mines one basket population; use method='levelwise' with keys")
        return _fpgrowth_itemsets(basket_items, min_support)
    if method == "levelwise":
        return _levelwise_itemsets(basket_items, min_support, keys)
    raise ValueError(f"unknown mining method {method!r}")


def _fpgrowth_itemsets(basket_items: DataFrame, min_support: float) -> DataFrame:
    data = basket_items.select("items")
    if data.isEmpty():
        return data.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(data)
    # The model's itemsets are an uncached view of the mining run; store them
    # once so rule derivation does not mine again for every join.
    return _checkpoint(
        model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


_POP = "_population"


def _with_population(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """Keyed view of ``df``: without keys, one constant key marks the single population."""
    if keys:
        return df, list(keys)
    return df.withColumn(_POP, F.lit(0)), [_POP]


def _materialize(df: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Store one level's table (see :func:`cut_lineage`) and return it with its row count."""
    stored = cut_lineage(df)
    return stored, stored.count()


def _levelwise_itemsets(basket_items: DataFrame, min_support: float, keys: tuple[str, ...]) -> DataFrame:
    b, k = _with_population(basket_items.select(*keys, "items"), tuple(keys))
    # One row per population; bounded by the number of keys (segments).
    thresholds = cut_lineage(
        basket_counts(b, tuple(k)).withColumn("min_count", _min_count(min_support))
    )

    singles = cut_lineage(
        b.select(*k, F.explode("items").alias("label"))
        .groupBy(*k, "label").agg(F.count(F.lit(1)).alias("freq"))
        .join(F.broadcast(thresholds), k)
        .filter(F.col("freq") >= F.col("min_count"))
        .select(*k, "label", "freq")
    )
    levels = [singles.select(*k, F.array("label").alias("items"), "freq")]

    # Cut every basket down to its frequent labels (one row per population,
    # bounded by the label vocabulary) and drop baskets that cannot hold a pair.
    frequent_labels = singles.groupBy(*k).agg(F.collect_set("label").alias("frequent"))
    rows, n_rows = _materialize(
        b.join(F.broadcast(frequent_labels), k)
        .select(*k, F.array_sort(F.array_intersect("items", "frequent")).alias("items"))
        .filter(F.size("items") >= 2)
        .select(*k, "items", F.posexplode("items").alias("last", "label"))
        .select(*k, "items", F.array("label").alias("itemset"), "last")
        .filter(F.col("last") < F.size("items") - 1),
        0,
    )
    depth = 1
    while n_rows > 0:
        depth += 1
        cand = rows.select(
            *k, "items", "itemset", "last",
            F.posexplode(F.slice("items", F.col("last") + 2, F.size("items"))).alias("step", "label"),
        ).select(
            *k, "items",
            F.concat("itemset", F.array("label")).alias("itemset"),
            (F.col("last") + 1 + F.col("step")).alias("last"),
        )
        level, n_level = _materialize(
            cand.groupBy(*k, "itemset").agg(F.count(F.lit(1)).alias("freq"))
            .join(F.broadcast(thresholds), k)
            .filter(F.col("freq") >= F.col("min_count"))
            .select(*k, "itemset", "freq"),
            depth,
        )
        if n_level == 0:
            break
        levels.append(level.select(*k, F.col("itemset").alias("items"), "freq"))
        survivors = level.select(*k, "itemset")
        rows, n_rows = _materialize(
            cand.join(survivors, [*k, "itemset"], "left_semi")
            # Sets ending at the basket's last label cannot be extended.
            .filter(F.col("last") < F.size("items") - 1),
            depth,
        )

    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    # Stored once, so readers see one table in file-sized splits.
    return cut_lineage(out.drop(_POP) if not keys else out)


def association_rules(
    itemsets: DataFrame,
    n_baskets: DataFrame,
    min_confidence: float = MIN_CONFIDENCE_ALL,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Single-consequent rules ``A -> [c]`` from frequent itemsets of ``keys``.

    ``n_baskets`` holds ``keys`` and ``n`` (see :func:`basket_counts`).
    Output: ``keys``, ``antecedent`` (sorted), ``consequent``, ``confidence``,
    ``lift``, ``support``.
    """
    keys = tuple(keys)
    unions = itemsets.filter(F.size("items") >= 2).select(
        *keys, F.col("items").alias("union"), F.col("freq").alias("freq_union"),
        F.explode("items").alias("label"),
    ).withColumn("antecedent", F.array_remove("union", F.col("label")))
    ante = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    single = itemsets.filter(F.size("items") == 1).select(
        *keys, F.col("items")[0].alias("label"), F.col("freq").alias("freq_label")
    )
    rules = (
        unions.join(ante, [*keys, "antecedent"])
        .withColumn("confidence", F.col("freq_union") / F.col("freq_ante"))
        .filter(F.col("confidence") >= F.lit(float(min_confidence)))
        .join(single, [*keys, "label"])
    )
    if keys:
        rules = rules.join(F.broadcast(n_baskets.select(*keys, "n")), list(keys))
    else:
        rules = rules.withColumn("n", n_baskets.select(F.first("n")).scalar())
    return rules.select(
        *keys,
        "antecedent",
        F.array("label").alias("consequent"),
        "confidence",
        (F.col("confidence") / (F.col("freq_label") / F.col("n"))).alias("lift"),
        (F.col("freq_union") / F.col("n")).alias("support"),
    )


def mine_rules(
    basket_items: DataFrame,
    min_support: float,
    min_confidence: float,
    keys: tuple[str, ...] = (),
    method: str = "auto",
) -> tuple[DataFrame, DataFrame]:
    """(itemsets, rules) of the baskets, per key when ``keys`` are given."""
    itemsets = frequent_itemsets(basket_items, min_support, keys, method)
    rules = association_rules(itemsets, basket_counts(basket_items, keys), min_confidence, keys)
    return itemsets, rules


def top_rules(rules: DataFrame, n: int = 10, keys: tuple[str, ...] = ("segment",)) -> DataFrame:
    """The ``n`` strongest rules per key: confidence, then lift, descending; then antecedent, consequent.

    Planned as a window group limit, so each task keeps only n rules per key
    before the shuffle, however many rules a key holds.
    """
    from pyspark.sql import Window

    order = Window.partitionBy(*keys).orderBy(
        F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()
    )
    return (
        rules.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(*keys, "rank", "antecedent", "consequent", "confidence", "lift")
    )


def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets in report order: most frequent first, ties by the label arrays."""
    return itemsets.orderBy(F.col("freq").desc(), F.col("items"))


def sort_rules(rules: DataFrame) -> DataFrame:
    """Rules in report order: confidence ascending, ties by antecedent then consequent."""
    return rules.orderBy(F.col("confidence"), F.col("antecedent"), F.col("consequent"))
