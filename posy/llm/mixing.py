"""Mix document sources to target weights, counted in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: How many times a source may be repeated.
MAX_EPOCHS = 3
#: Documents whose order is settled by one task.
DOCUMENTS_PER_RANGE = 50_000
#: The budgets of up to so many sources are sent to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "!")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source_key, source_size, target) from (source_key, source, source_size), one row for each source.

    The sources share the words of all of them by weight, each stopping at
    ``max_epochs`` times its own size. Taken in order of size per weight, the
    sources that stop come first, so the share per unit of weight is the
    largest of those that result from stopping the first 0, 1, 2... sources.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    number = F.row_number().over(by_name) - 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
        .withColumn("room", F.lit(max_epochs) * F.col("source_size"))
        .withColumn("stopped", F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", (F.sum("source_size").over(everything) - F.col("stopped")) / F.col("left_weight"))
        .withColumn("share", F.max("share").over(everything))
        .select("source_key", "source_size", F.least(F.col("room").cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with the columns size, source_size, target and taken, all in words.

    Each source is put in a random order fixed by ``seed``, the ids and the
    texts, and read from its start, again and again, until its target is met
    to the word. ``taken`` counts the words read of a document: a multiple of
    its size but for the last document read.

    Only sums travel: words per range of the random order locate the range in
    which a source ends, and that range alone is sorted. Ranges split a large
    source over many tasks.

    A null text has size 0; a null source is a source of its own, the last by
    name. Rows that repeat id and text share one place in the order, so the
    last word taken may fall between them. Columns named like the added ones
    are replaced.
    """
    ranges = documents.count() // DOCUMENTS_PER_RANGE + 1
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    place = {
        "source_key": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "order_key": key,
    }
    sized = cut_lineage(
        documents.select(*[c.alias(n) for n, c in place.items()], F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .withColumn("range", F.floor((F.shiftrightunsigned("order_key", 11) / F.lit(float(1 << 53))) * ranges))
        .withColumn("order_key", F.shiftrightunsigned("order_key", 11))
    )
    by_range = cut_lineage(sized.groupBy("source_key", "source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(by_range.groupBy("source_key", "source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    budgets = cut_lineage(
        targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last_range = (
        by_range.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(budgets.select("source_key", "rest"), "source_key")
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source_key", "range", (F.col("rest") - F.col("before")).alias("rest"))
    )
    ahead = Window.partitionBy("source_key").orderBy("order_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sized.join(last_range, ["source_key", "range"])
        .groupBy("source_key", "order_key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source_key", F.col("order_key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    )
    plan = cut_lineage(budgets.select("source_key", "source_size", "target", "epochs").join(cuts, "source_key", "left"))
    plan = plan.select(F.col("source_key").alias("_source_key"), F.struct("*").alias("_plan"))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    at = F.shiftrightunsigned(key, 11)
    part = (
        F.when(at < F.col("_plan.cut_key"), F.col("size")).when(at == F.col("_plan.cut_key"), F.col("_plan.cut_words")).otherwise(0)
    )
    added = ("size", "source_size", "target", "taken")
    return (
        documents.withColumns({"_source_key": place["source_key"], "size": word_count(F.col(text))})
        .join(plan, "_source_key")
        .withColumns({
            "source_size": F.col("_plan.source_size"),
            "target": F.col("_plan.target"),
            "taken": (F.col("_plan.epochs") * F.col("size") + part).cast("long"),
        })
        .select(*[F.col(f"`{c}`") for c in documents.columns if c not in added], *added)
    )
