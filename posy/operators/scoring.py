"""Applying rules to carts: which rules fire for which cart, and what they predict.

A rule ``A -> c`` fires for a cart when every label of ``A`` is in the cart.
Instead of enumerating the cart's subsets (exponential) or broadcasting the
whole rule table into every task (it grows with the data), each rule is
joined to the carts on one *pivot* label: the antecedent label held by the
fewest carts. Only carts holding the pivot are then checked for the rest of
the antecedent. The rules are stored first, so their number is known: few
are sent to every task, many meet the carts in a shuffle whose hot labels
adaptive execution splits. The carts, of which there is one copy per label,
are never broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

# Up to so many rules, some ten MB, are sent to every task.
BROADCAST_RULES = 100_000


def fired_rules(
    carts: DataFrame,
    rules: DataFrame,
    cart_keys: tuple[str, ...],
    rule_keys: tuple[str, ...] = (),
) -> DataFrame:
    """(cart_keys, items, rule_keys, antecedent, label) for every rule whose antecedent lies in ``items``.

    ``carts`` has ``cart_keys`` and ``items`` (distinct labels); ``rules`` has
    ``rule_keys``, ``antecedent`` and ``consequent`` (one label). ``label`` is
    the consequent label.
    """
    cart_keys, rule_keys = tuple(cart_keys), tuple(rule_keys)
    held = (
        carts.select(F.explode("items").alias("pivot"))
        .groupBy("pivot").agg(F.count(F.lit(1)).alias("carts"))
    )
    r = rules.select(*rule_keys, "antecedent", F.col("consequent")[0].alias("label"))
    pivots = cut_lineage(
        r.select(*rule_keys, "antecedent", "label", F.explode("antecedent").alias("pivot"))
        .join(held, "pivot")
        .groupBy(*rule_keys, "antecedent", "label")
        # Fewest carts first; ties go to the smaller label so the choice is stable.
        .agg(F.min(F.struct("carts", "pivot")).alias("p"))
        .select(*rule_keys, "antecedent", "label", F.col("p.pivot").alias("pivot"))
    )
    exploded = carts.select(*cart_keys, "items", F.explode("items").alias("pivot"))
    few = pivots.count() <= BROADCAST_RULES
    return (
        exploded.join(pivots.hint("broadcast" if few else "merge"), "pivot")
        .filter(F.forall("antecedent", lambda x: F.array_contains(F.col("items"), x)))
        .select(*cart_keys, "items", *rule_keys, "antecedent", "label")
    )


def predict(carts: DataFrame, rules: DataFrame, cart_keys: tuple[str, ...], rule_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per cart (and rule key): distinct predicted labels not already in the cart, sorted.

    Only carts with at least one such label appear; see :func:`with_predictions`.
    """
    fired = fired_rules(carts, rules, cart_keys, rule_keys)
    return (
        fired.filter(~F.array_contains(F.col("items"), F.col("label")))
        .groupBy(*cart_keys, *rule_keys)
        .agg(F.array_sort(F.collect_set("label")).alias("prediction"))
    )


def with_predictions(carts: DataFrame, rules: DataFrame, cart_keys: tuple[str, ...]) -> DataFrame:
    """Every cart with ``prediction`` (empty when no rule adds a label), ``item_size``, ``prediction_size``."""
    pred = predict(carts, rules, cart_keys)
    return (
        carts.join(pred, list(cart_keys), "left")
        .withColumn("prediction", F.coalesce("prediction", F.array().cast("array<string>")))
        .withColumn("item_size", F.size("items"))
        .withColumn("prediction_size", F.size("prediction"))
    )


def suggested_labels(carts: DataFrame, rules: DataFrame, cart_key: str = "customer", exclude_owned: bool = False) -> DataFrame:
    """(cart_key, label) for each consequent of a rule whose antecedent lies in the cart.

    Labels the cart already holds are kept unless ``exclude_owned``; this is
    the union of predictions over every subset of the cart, computed without
    the subsets.
    """
    fired = fired_rules(carts, rules, (cart_key,))
    if exclude_owned:
        fired = fired.filter(~F.array_contains(F.col("items"), F.col("label")))
    return fired.select(cart_key, "label").distinct()


def rank_predictions(scored: DataFrame, key: str = "purchase", top: int = 10) -> DataFrame:
    """The first ``top`` scored carts by item_size ascending, prediction descending, then key.

    Arrays compare element by element with a proper prefix first, so an empty
    prediction is last among carts of equal size. This is a global top-k:
    each task keeps its own best ``top`` rows and only those are merged.
    """
    order = [F.col("item_size").asc(), F.col("prediction").desc(), F.col(key).asc()]
    top_rows = scored.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        key, "prediction", "item_size", "prediction_size",
    )


def merged_predictions(
    subsets: DataFrame, rules: DataFrame, models: DataFrame, key: str = "customer", model_key: str = "segment"
) -> DataFrame:
    """Predictions of every model's rules on every candidate subset, one row per distinct prediction.

    ``subsets`` has (key, subset_id, items, item_size); ``rules`` carries
    ``model_key``; every model named in ``models``, with rules or without, is
    applied to every candidate. A candidate
    scored by a model with no firing rule (or only owned consequents)
    predicts the empty array; this is detected by counting, per candidate,
    the models that predicted something, so no candidate-by-model product is
    ever formed. Candidates with the same labels are scored once. ``subsets``
    is read twice. Per (key, prediction) the candidate with the smallest
    item_size, then the smallest numeric subset_id, is kept.
    """
    n_models = models.select(F.countDistinct(model_key)).scalar()
    sets = cut_lineage(subsets.select("items").distinct())
    pred = predict(sets.withColumn("candidate", F.col("items")), rules, ("candidate",), (model_key,))
    found = pred.groupBy("candidate").agg(F.collect_set("prediction").alias("predictions"), F.count(F.lit(1)).alias("m"))
    none = F.array().cast("array<array<string>>")
    empty = F.when(F.coalesce("m", F.lit(0)) < n_models, F.array(F.array().cast("array<string>"))).otherwise(none)
    by_set = cut_lineage(
        sets.join(found, F.col("items") == F.col("candidate"), "left")
        .select("items", F.concat(F.coalesce("predictions", none), empty).alias("predictions"))
    )
    cands = subsets.join(by_set, "items").select(key, "subset_id", "item_size", F.explode("predictions").alias("prediction"))
    best = cands.groupBy(key, "prediction").agg(
        F.min(F.struct("item_size", F.col("subset_id").cast("long").alias("sid"), "subset_id")).alias("b")
    )
    return best.select(
        key, "prediction", F.col("b.subset_id").alias("subset_id"),
        F.col("b.item_size").alias("item_size"), F.size("prediction").alias("prediction_size"),
    )


def rule_coverage(carts: DataFrame, rules: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per pair of thresholds: how many rules it keeps, and the share of carts they add a label to.

    ``carts`` has ``kind`` (``basket`` or ``cart``), ``cart_id`` and ``items``;
    ``rules`` has ``min_support`` (the threshold it was mined at) and
    ``confidence``; ``thresholds`` has ``min_support`` and ``min_confidence``.
    Rules are applied once: a cart is covered at every confidence up to that
    of its most confident rule with a new label. Shares of nothing are null.
    """
    pair = ["min_support", "min_confidence"]

    def reached(df: DataFrame) -> DataFrame:
        return df.join(thresholds, "min_support").filter(F.col("confidence") >= F.col("min_confidence")).groupBy(*pair)

    def total(kind: str):
        return carts.filter(F.col("kind") == kind).select(F.count(F.lit(1))).scalar()

    best = (
        fired_rules(carts, rules, ("kind", "cart_id"), ("min_support", "confidence"))
        .filter(~F.array_contains(F.col("items"), F.col("label")))
        .groupBy("kind", "cart_id", "min_support").agg(F.max("confidence").alias("confidence"))
    )
    covered = reached(best).agg(
        F.count_if(F.col("kind") == "basket").alias("covered_baskets"), F.count_if(F.col("kind") == "cart").alias("covered_carts")
    )
    return (
        thresholds.join(reached(rules).agg(F.count(F.lit(1)).alias("rules")), pair, "left").join(covered, pair, "left")
        .fillna(0, ["rules", "covered_baskets", "covered_carts"])
        .withColumns({"baskets": total("basket"), "carts": total("cart")})
        .select(
            *pair, "rules",
            "baskets", "covered_baskets", F.try_divide("covered_baskets", "baskets").alias("basket_share"),
            "carts", "covered_carts", F.try_divide("covered_carts", "carts").alias("cart_share"),
        )
    )


def segment_rule_lift_gap(rules: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Each segment rule's lift beside the lift of the same rule over all baskets, and their ratio.

    The overall lift is counted from ``basket_items`` whether or not the rule
    is frequent there; it is null only for a rule that no basket holds.
    """
    both = F.array_sort(F.concat("antecedent", "consequent"))
    asked = rules.select(F.explode(F.array("antecedent", "consequent", both)).alias("antecedent")).distinct()
    basket_items = cut_lineage(basket_items.select("items"))  # read three times below
    held = cut_lineage(
        fired_rules(basket_items, cut_lineage(asked.withColumn("consequent", F.col("antecedent"))), ())
        .groupBy("antecedent").agg(F.count(F.lit(1)).cast("double").alias("freq"))
    )
    out = rules.withColumn("both", both)
    for column in ("antecedent", "consequent", "both"):
        out = out.join(held.select(F.col("antecedent").alias(column), F.col("freq").alias(f"freq_{column}")), column, "left")
    n = basket_items.select(F.count(F.lit(1))).scalar()
    overall = F.col("freq_both") * n / (F.col("freq_antecedent") * F.col("freq_consequent"))
    return out.withColumn("overall_lift", overall).select(
        "segment", "antecedent", "consequent", "lift", "overall_lift", (F.col("lift") / F.col("overall_lift")).alias("lift_ratio")
    )


def serving_rules(rules: DataFrame) -> DataFrame:
    """The fewest (antecedent, consequent) that suggest the same labels for every cart as ``rules``.

    A rule is left out when another with the same consequent needs only some
    of its antecedent's labels. Rules of several groups count together.
    """
    distinct = cut_lineage(rules.select("antecedent", "consequent").distinct())
    # Antecedents are carts here, each label marked with the consequent, so that only rules for it meet.
    marked = F.transform("antecedent", lambda label: F.struct(F.col("consequent")[0].alias("for"), label.alias("label")))
    carts = distinct.select("antecedent", "consequent", marked.alias("items"))
    fired = fired_rules(
        carts.withColumnsRenamed({"antecedent": "whole", "consequent": "suggests"}),
        carts.select(F.col("items").alias("antecedent"), "consequent"), ("whole", "suggests"),
    )
    wider = fired.filter(F.size("antecedent") < F.size("whole")).select(F.col("whole").alias("antecedent"), F.col("suggests").alias("consequent"))
    return distinct.join(wider, ["antecedent", "consequent"], "left_anti")


def backtest(seeds: DataFrame, rules: DataFrame, later: DataFrame) -> DataFrame:
    """Per customer with a seed cart and later purchases: how well the rules foretold what it bought.

    ``seeds`` has (customer, items), ``later`` (customer, label) of the later
    lines. Labels of the seed count neither as suggested nor as bought.
    ``precision`` and ``recall`` are null where nothing was suggested or bought.
    """
    seeds = cut_lineage(seeds)
    return judge(seeds, suggested_labels(seeds, rules, exclude_owned=True), later)


def judge(seeds: DataFrame, suggested: DataFrame, later: DataFrame) -> DataFrame:
    """:func:`backtest` of given suggestions: distinct (customer, label), none of them in the customer's seed."""
    suggested = suggested.withColumn("suggested", F.lit(1))
    bought = (
        later.filter(F.col("customer").isNotNull()).select("customer", "label").distinct().join(seeds, "customer")
        # A customer who bought only what its seed holds still has a row.
        .select("customer", "label", F.when(~F.array_contains("items", F.col("label")), 1).alias("bought"))
    )
    count = lambda c: F.count(c).alias(c)
    counts = bought.join(suggested, ["customer", "label"], "full").groupBy("customer").agg(
        count("suggested"), count("bought"), F.count(F.col("suggested") + F.col("bought")).alias("hits"),
    )
    return counts.join(bought.select("customer").distinct(), "customer", "left_semi").select(
        "customer", "suggested", "bought", "hits",
        F.try_divide("hits", "suggested").alias("precision"), F.try_divide("hits", "bought").alias("recall"),
    )


def compare_methods(seeds: DataFrame, all_rules: DataFrame, segment_rules: DataFrame, assignment: DataFrame, later: DataFrame) -> DataFrame:
    """One row per method: how well rules over all customers, the own segment's and every segment's foretell purchases.

    Sums of :func:`judge` over the same customers for each method, so their
    precision and recall can be set side by side.
    """
    seeds = cut_lineage(seeds)
    fired = fired_rules(seeds, segment_rules, ("customer",), ("segment",)).filter(~F.array_contains("items", F.col("label")))
    fired = cut_lineage(fired.select("customer", "segment", "label").distinct())
    methods = {
        "all_customers": suggested_labels(seeds, all_rules, exclude_owned=True),
        "own_segment": fired.join(assignment.select("customer", "segment").distinct(), ["customer", "segment"], "left_semi"),
        "all_segments": fired,
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    rows = [
        judge(seeds, suggested.select("customer", "label").distinct(), later)
        .agg(F.count(F.lit(1)).alias("customers"), total("suggested"), total("bought"), total("hits"))
        .select(F.lit(method).alias("method"), "*")
        for method, suggested in methods.items()
    ]
    return reduce(DataFrame.unionByName, rows).withColumns(
        {"precision": F.try_divide("hits", "suggested"), "recall": F.try_divide("hits", "bought")}
    )
