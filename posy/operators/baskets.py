"""Baskets, customer label sets, seed carts and candidate subsets.

A basket is the set of distinct item labels of one purchase, across all of
its boxes. Grouping is by purchase (bounded: a purchase has a handful of
boxes), and per-customer aggregates use Spark's partial aggregation, so a
customer holding a large share of the boxes is combined map-side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posy.functions.labels import item_label, sorted_set
from posy.sources.store import cut_lineage

# Default basket-size thresholds: more than 6 labels when mining all
# baskets, more than 4 inside one customer group.
MIN_LABELS_ALL = 6
MIN_LABELS_GROUP = 4

# Candidate carts are every non-empty subset of a seed cart; above this many
# labels the expansion is refused rather than silently truncated.
MAX_SUBSET_ITEMS = 20


def baskets(purchased: DataFrame, min_labels: int = MIN_LABELS_ALL, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per purchase (per ``keys`` + purchase) with more than ``min_labels`` distinct labels.

    ``items`` is sorted by code point and ``n_items`` is its size. Pass
    ``min_labels=0`` (or any negative value) for every basket.
    """
    out = (
        purchased.groupBy(*keys, "purchase")
        .agg(sorted_set("label").alias("items"))
        .withColumn("n_items", F.size("items"))
    )
    return out.filter(F.col("n_items") > min_labels)


def customer_baskets(purchased: DataFrame, customers: DataFrame, min_labels: int = MIN_LABELS_GROUP) -> DataFrame:
    """Baskets from the lines of the customers listed in ``customers`` (column ``customer``).

    A purchase whose boxes belong to several customers keeps only the listed
    customers' lines. The customer list is applied as a semi-join, which the
    planner broadcasts when the list is small.
    """
    members = customers.select("customer").filter(F.col("customer").isNotNull())
    return baskets(purchased.join(members, "customer", "left_semi"), min_labels)


def segment_baskets(purchased: DataFrame, assignment: DataFrame, min_labels: int = MIN_LABELS_GROUP) -> DataFrame:
    """Each segment's baskets from its members' whole history.

    ``assignment`` holds (customer, segment); repeated rows count once. A
    purchase spread over members of several segments is split by segment.
    """
    members = assignment.select("customer", "segment").distinct()
    return baskets(purchased.join(members, "customer"), min_labels, keys=("segment",))


def customer_labels(purchased: DataFrame) -> DataFrame:
    """Per customer: sorted distinct labels bought, their number and distinct purchases."""
    return (
        purchased.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            sorted_set("label").alias("labels"),
            F.countDistinct("purchase").alias("purchases"),
        )
        .select("customer", "labels", F.size("labels").alias("n_labels"), "purchases")
    )


def label_frequency(purchased: DataFrame) -> DataFrame:
    """Per label: purchased lines, distinct purchases, distinct customers and basket share."""
    n_baskets = purchased.select(F.countDistinct("purchase")).scalar()
    return (
        purchased.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("purchase").alias("baskets"),
            F.countDistinct("customer").alias("customers"),
        )
        .withColumn("share", F.col("baskets") / n_baskets)
    )


def label_pairs(basket_items: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every unordered label pair (label_a < label_b) of each basket's sorted ``items``."""
    return (
        basket_items.select(*keys, F.posexplode("items").alias("pos", "label_a"), "items")
        .select(
            *keys, "label_a",
            F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("label_b"),
        )
    )


def pair_cooccurrence(purchased: DataFrame, min_count: int = 2) -> DataFrame:
    """Label pairs bought together in at least ``min_count`` baskets, with support and lift.

    A pair can only reach ``min_count`` when both labels do, so each basket is
    first cut down to its labels held by at least ``min_count`` baskets
    (a semi-join);
    only the surviving pairs are emitted and counted with partial aggregation.
    """
    all_baskets = baskets(purchased, min_labels=-1).select("purchase", "items")
    n = all_baskets.select(F.count(F.lit(1))).scalar()
    singles = (
        all_baskets.select(F.explode("items").alias("label"))
        .groupBy("label").agg(F.count(F.lit(1)).alias("freq"))
        .filter(F.col("freq") >= min_count)
    )
    kept = (
        all_baskets.select("purchase", F.explode("items").alias("label"))
        .join(singles.select("label"), "label", "left_semi")
        .groupBy("purchase").agg(sorted_set("label").alias("items"))
        .filter(F.size("items") >= 2)
    )
    pairs = (
        label_pairs(kept)
        .groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )
    fa = singles.select(F.col("label").alias("label_a"), F.col("freq").alias("freq_a"))
    fb = singles.select(F.col("label").alias("label_b"), F.col("freq").alias("freq_b"))
    return (
        pairs.join(fa, "label_a").join(fb, "label_b")
        .select(
            "label_a", "label_b", "baskets",
            (F.col("baskets") / n).alias("support"),
            (F.col("baskets").cast("double") * n / (F.col("freq_a").cast("double") * F.col("freq_b"))).alias("lift"),
        )
    )


def customer_purchase_summary(boxes: DataFrame, purchased: DataFrame) -> DataFrame:
    """Per customer: boxes, bought boxes, purchases, charge-date span, stems and distinct labels.

    Both sides are aggregated by customer before they are joined, so the join
    reuses the aggregates' partitioning.
    """
    bought = F.col("purchase").isNotNull()
    per_box = (
        boxes.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("boxes"),
            F.count(F.when(bought, 1)).alias("bought_boxes"),
            F.countDistinct("purchase").alias("purchases"),
            F.min(F.when(bought, F.col("charge_date"))).alias("first_charge"),
            F.max(F.when(bought, F.col("charge_date"))).alias("last_charge"),
            F.sum(F.when(bought, F.col("total_items"))).alias("stems"),
        )
    )
    per_label = (
        purchased.filter(F.col("customer").isNotNull())
        .groupBy("customer").agg(F.countDistinct("label").alias("labels"))
    )
    return per_box.join(per_label, "customer", "left").select(
        "customer", "boxes", "bought_boxes", "purchases", "first_charge", "last_charge",
        "stems", F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"),
    )


def seed_from_history(bought: DataFrame, n_lines: int = 3) -> DataFrame:
    """Seed cart per customer: distinct labels of its first ``n_lines`` bought lines by item_id.

    Lines count whether or not they yield a label; a customer whose chosen
    lines give no label gets no row. The top-n per customer is planned as a
    window group limit, which keeps only n rows per customer on the map side
    before the shuffle, so a very large customer costs no more than a small one.
    """
    place = F.row_number().over(Window.partitionBy("customer").orderBy("item_id"))
    return (
        bought.filter(F.col("customer").isNotNull()).select("customer", "item_id", "label")
        .withColumn("rn", place).filter(F.col("rn") <= n_lines)
        .groupBy("customer").agg(sorted_set("label").alias("items"))
        .filter(F.size("items") > 0)
    )


def seed_from_varieties(varieties: DataFrame, keys: DataFrame, cart_id: str = "varieties") -> DataFrame:
    """One seed cart holding the distinct labels of the listed variety keys (column ``variety_id``).

    Unknown keys, repeats and varieties without a label add nothing; the
    result always has exactly one row, possibly with an empty cart.
    """
    labelled = varieties.select(
        "variety_id", item_label("product_group", "color").alias("label")
    )
    return (
        labelled.join(keys.select("variety_id").distinct(), "variety_id", "left_semi")
        .agg(sorted_set("label").alias("items"))
        .select(F.lit(cart_id).alias("cart_id"), "items")
    )


def cart_subsets(carts: DataFrame, key: str = "customer", max_items: int = MAX_SUBSET_ITEMS) -> DataFrame:
    """Every non-empty subset of each cart's sorted ``items``, numbered as candidate carts.

    Subsets are listed largest first and, within one size, in the order
    combinations of the cart's positions are enumerated; ``subset_id`` is the
    0-based index as text, so the whole cart is ``'0'``. A cart above
    ``max_items`` labels raises instead of being dropped or cut.
    """
    n = F.size("items")
    checked = carts.select(
        key,
        F.when(n > max_items, F.raise_error(F.concat(
            F.lit(f"cart of more than {max_items} labels cannot be expanded: "), F.col(key).cast("string"))))
        .otherwise(F.col("items")).alias("items"),
    )
    masks = checked.select(
        key, "items",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 1)).alias("mask"),
    ).filter(F.size("items") > 0)
    picked = masks.select(
        key,
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("items"),
        F.expr("filter(sequence(0, size(items) - 1), i -> ((mask >> i) & 1) = 1)").alias("positions"),
    ).withColumn("item_size", F.size("items"))
    order = Window.partitionBy(key).orderBy(F.col("item_size").desc(), F.col("positions").asc())
    return picked.select(
        key,
        (F.row_number().over(order) - 1).cast("string").alias("subset_id"),
        "items", "item_size",
    )


def monthly_label_share(purchased: DataFrame) -> DataFrame:
    """Per (month, label): baskets of that charge month holding the label, and their share.

    ``month`` is the charge date's ``yyyyMM``; a basket belongs to every month
    its boxes are charged in. Lines without a charge date are left out.
    """
    dated = purchased.filter(F.col("charge_date").isNotNull()).select(
        (F.col("charge_date") / 100).cast("bigint").alias("month"), "purchase", "label"
    )
    per_month = dated.groupBy("month").agg(F.countDistinct("purchase").alias("month_baskets"))
    per_label = dated.groupBy("month", "label").agg(F.countDistinct("purchase").alias("baskets"))
    # One row per month: a few dozen rows for years of data.
    return per_label.join(F.broadcast(per_month), "month").select(
        "month", "label", "baskets", (F.col("baskets") / F.col("month_baskets")).alias("share")
    )


def next_purchase_labels(purchased: DataFrame) -> DataFrame:
    """Per ordered pair of labels: customers who bought the second on a later date than the first.

    A customer counts for a pair when its first date with ``label`` lies before
    its last date with ``next_label``, so two dates per customer and label are
    all that is compared. ``share`` is that of the customers who ever bought
    ``label``; ``lift`` compares it with the share of all customers who ever
    bought ``next_label``. Lines without customer or charge date are left out.
    """
    dates = cut_lineage(
        purchased.filter(F.col("customer").isNotNull() & F.col("charge_date").isNotNull())
        .groupBy("customer", "label").agg(F.min("charge_date").alias("first"), F.max("charge_date").alias("last"))
    )
    everyone = dates.select(F.countDistinct("customer")).scalar()
    buyers = dates.groupBy("label").agg(F.count(F.lit(1)).alias("buyers"))
    later = dates.select("customer", F.col("label").alias("next_label"), F.col("last").alias("next_last"))
    pairs = (
        dates.select("customer", "label", "first").join(later, "customer").filter(F.col("first") < F.col("next_last"))
        .groupBy("label", "next_label").agg(F.count(F.lit(1)).alias("customers"))
    )
    next_buyers = buyers.select(F.col("label").alias("next_label"), F.col("buyers").alias("next_buyers"))
    share = F.col("customers") / F.col("buyers")
    return pairs.join(buyers, "label").join(next_buyers, "next_label").select(
        "label", "next_label", "customers", share.alias("share"), (share / (F.col("next_buyers") / everyone)).alias("lift")
    )
