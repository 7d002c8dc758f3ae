"""Purchased lines, rejected lines and catalogue checks.

A purchased line is a box line whose box was bought and whose item label can
be formed from the line's own product group and the variety's colour. Every
basket, rule and suggestion job starts from this table, so it is built with
one pass over the lines: a join to the boxes (a shuffle on the box key that
the box de-duplication already satisfies) and a join to the catalogue, which
the planner broadcasts when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.functions.labels import item_label, sorted_set

# Up to so many varieties' colours, some forty MB, are sent to every task.
BROADCAST_VARIETIES = 300_000

PURCHASED = "purchased"
UNBOUGHT = "unbought"

# Reasons a line cannot become a purchased line, in the order they are tested.
REJECT_REASONS = ("no_box", "no_variety", "no_color", "no_group")


def classify_lines(lines: DataFrame, boxes: DataFrame, varieties: DataFrame) -> DataFrame:
    """Every distinct box line with its box fields, label and ``status``.

    ``status`` is ``purchased``, ``unbought`` (the box exists but was not
    bought) or the first reject reason that applies. ``lines`` and ``boxes``
    may hold exact copies of records; they are dropped here.
    Lines without a box key skip the box join, so null keys never pile up in
    one shuffle partition.
    """
    cols = ["item_id", "cart_box", "variety", "product_group"]
    keyed = lines.select(*cols).filter(F.col("cart_box").isNotNull())
    unkeyed = lines.select(*cols).filter(F.col("cart_box").isNull()).dropDuplicates(["item_id"])

    b = boxes.select(
        "box_id", "purchase", "customer", "charge_date", F.col("variety").alias("box_kind")
    )
    with_box = (
        keyed.join(b, F.col("cart_box") == F.col("box_id"), "left")
        # Copies of a line (or of its box) are equal in every column, so one
        # hash distinct after the join drops both; it reuses the join's
        # partitioning on the box key instead of shuffling again.
        .distinct()
    )
    no_box = unkeyed.select(
        *cols,
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("box_id", "string"), ("purchase", "string"), ("customer", "string"),
           ("charge_date", "bigint"), ("box_kind", "string")]],
    )
    v = varieties.select("variety_id", F.col("color").alias("variety_color"))
    joined = with_box.unionByName(no_box).join(v, F.col("variety") == F.col("variety_id"), "left")
    status = (
        F.when(F.col("box_id").isNull(), "no_box")
        .when(F.col("purchase").isNull(), UNBOUGHT)
        .when(F.col("variety_id").isNull(), "no_variety")
        .when(F.col("variety_color").isNull(), "no_color")
        .when(F.col("product_group").isNull(), "no_group")
        .otherwise(PURCHASED)
    )
    return joined.select(
        "item_id", "cart_box", "purchase", "customer", "charge_date", "box_kind", "variety",
        item_label("product_group", "variety_color").alias("label"),
        status.alias("status"),
    )


def purchased_lines(lines: DataFrame, boxes: DataFrame, varieties: DataFrame) -> DataFrame:
    """One row per purchased line: its purchase, customer, charge date, box kind and label.

    ``lines`` and ``boxes`` may hold exact copies of records. Built directly with inner joins so that Spark prunes unbought boxes and
    colourless varieties before the shuffle.
    """
    b = (
        boxes.filter(F.col("purchase").isNotNull())
        .select("box_id", "purchase", "customer", "charge_date", F.col("variety").alias("box_kind"))
    )
    v = varieties.filter(F.col("color").isNotNull()).select(
        "variety_id", F.col("color").alias("variety_color")
    )
    return (
        lines.select("item_id", "cart_box", "variety", "product_group")
        .filter(F.col("product_group").isNotNull())
        .join(b, F.col("cart_box") == F.col("box_id"))
        .distinct()
        .join(v, F.col("variety") == F.col("variety_id"))
        .select(
            "item_id", "cart_box", "purchase", "customer", "charge_date", "box_kind", "variety",
            item_label("product_group", "variety_color").alias("label"),
        )
    )


def bought_lines(lines: DataFrame, boxes: DataFrame, varieties: DataFrame) -> DataFrame:
    """One row per line of a bought box; ``label`` is null where the line or its variety lacks a part of it.

    Jobs that need seed carts, features and baskets store this table once and
    derive all three from it. Its rows with a label are the purchased lines.
    ``lines`` and ``boxes`` may hold exact copies of records.

    Lines get their colour first: most catalogues fit into every task, and
    then the lines are shuffled once, to their boxes, without variety keys.
    """
    b = boxes.filter(F.col("purchase").isNotNull()).select("box_id", "purchase", "customer", "charge_date")
    v = varieties.select("variety_id", F.col("color").alias("variety_color"))
    if v.count() <= BROADCAST_VARIETIES:
        v = F.broadcast(v)
    return (
        lines.select("item_id", "cart_box", "variety", "product_group")
        .join(v, F.col("variety") == F.col("variety_id"), "left")
        .select("item_id", "cart_box", "product_group", "variety_color")
        .join(b, F.col("cart_box") == F.col("box_id"))
        .distinct()
        .select(
            "item_id", "purchase", "customer", "charge_date", "product_group",
            item_label("product_group", "variety_color").alias("label"),
        )
    )


def with_purchase_date(bought: DataFrame, boxes: DataFrame) -> DataFrame:
    """``bought`` lines with ``purchase_date``, the earliest charge date of the purchase's boxes; undated ones are left out."""
    dates = (
        boxes.filter(F.col("purchase").isNotNull() & F.col("charge_date").isNotNull())
        .groupBy("purchase").agg(F.min("charge_date").alias("purchase_date"))
    )
    return bought.join(dates, "purchase")


def rejected_lines(lines: DataFrame, boxes: DataFrame, varieties: DataFrame) -> DataFrame:
    """Lines that cannot become purchased lines, each with the first failing reason."""
    return (
        classify_lines(lines, boxes, varieties)
        .filter(F.col("status").isin(*REJECT_REASONS))
        .select("item_id", "cart_box", "variety", F.col("status").alias("reason"))
    )


def split_lines(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(purchased, rejected) views of one classified-lines plan."""
    purchased = classified.filter(F.col("status") == PURCHASED).drop("status")
    rejected = classified.filter(F.col("status").isin(*REJECT_REASONS)).select(
        "item_id", "cart_box", "variety", F.col("status").alias("reason")
    )
    return purchased, rejected


def variety_validation(varieties: DataFrame) -> DataFrame:
    """Each variety with its label, or the reason it has none, and whether it is a box product."""
    label = item_label("product_group", "color")
    return varieties.select(
        "variety_id",
        label.alias("label"),
        F.when(label.isNotNull(), "ok")
        .when(F.col("product_group").isNull(), "no_group")
        .otherwise("no_color")
        .alias("status"),
        F.coalesce(F.col("product_group") == F.lit("box"), F.lit(False)).alias("is_box"),
    )


def labelled_varieties(varieties: DataFrame) -> DataFrame:
    """(variety_id, label) for every catalogue variety that has a label."""
    return varieties.select(
        "variety_id", item_label("product_group", "color").alias("label")
    ).filter(F.col("label").isNotNull())


def catalog_labels(varieties: DataFrame) -> DataFrame:
    """Per catalogue label: how many varieties bear it and their sorted keys."""
    return (
        labelled_varieties(varieties)
        .groupBy("label")
        .agg(
            F.count("variety_id").alias("varieties"),
            sorted_set("variety_id").alias("variety_ids"),
        )
    )
