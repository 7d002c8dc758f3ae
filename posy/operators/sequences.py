"""Orders in which customers buy: frequent sequences of label sets."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

MIN_SUPPORT = 0.1
#: Patterns are followed to any length; the miner wants a number.
ANY_LENGTH = (1 << 31) - 1


def purchase_histories(lines: DataFrame) -> DataFrame:
    """(customer, sequence): the label sets of each customer's charge dates, in order of date."""
    dated = lines.filter(F.col("customer").isNotNull() & F.col("charge_date").isNotNull() & F.col("label").isNotNull())
    days = dated.groupBy("customer", "charge_date").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    in_order = F.array_sort(F.collect_list(F.struct("charge_date", "labels")))
    return days.groupBy("customer").agg(F.transform(in_order, lambda day: day["labels"]).alias("sequence"))


def purchase_sequences(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(sequence, customers, support) of each sequence of label sets in at least ``min_support`` of the histories.

    A history holds a sequence when its sets lie, in order, in the label sets
    of later and later dates; others may lie between. ``lines`` has customer,
    charge_date and label. PrefixSpan spreads the histories by their frequent
    prefixes, until what follows a prefix is small enough for one task.
    """
    histories = cut_lineage(purchase_histories(lines).select("sequence"))
    n = histories.count()
    if not n:
        return lines.sparkSession.createDataFrame([], "sequence array<array<string>>, customers long, support double")
    found = PrefixSpan(minSupport=min_support, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    return cut_lineage(found).select(
        F.transform("sequence", lambda labels: F.array_sort(labels)).alias("sequence"),
        F.col("freq").alias("customers"), (F.col("freq") / F.lit(n)).alias("support"),
    )
