"""A stored customer segmentation that later customers are placed in without fitting again.

A model is a folder of three tables: ``vocabulary`` (position, product),
``centres`` (segment, centre: the mean of its fitted members) and ``members``
(customer, segment). All but the members are bounded by the catalogue and the
number of segments.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.operators import features as X
from posy.operators import segments as G
from posy.sources.store import cut_lineage


def fit_segments(incidence: DataFrame, path: str, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED, limit: int = X.ACTIVE_LIMIT) -> None:
    """Fit k-means to the active customers of ``incidence`` (customer, product) and store the model at ``path``.

    Without active customers the model has no centres, and places nobody.
    """
    spark = incidence.sparkSession
    vocab = X.vocabulary(incidence)
    vectors = cut_lineage(X.purchase_vectors(incidence, limit, vocab))
    if vectors.isEmpty():
        members = spark.createDataFrame([], "customer string, segment int")
        centres = spark.createDataFrame([], "segment int, centre array<double>")
    else:
        fitted = cut_lineage(G.kmeans(vectors, k, seed)[0])
        members = fitted.select("customer", "segment")
        centres = fitted.groupBy("segment").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"))
    spark.createDataFrame(list(enumerate(vocab)), "position int, product string").write.parquet(f"{path}/vocabulary")
    centres.write.parquet(f"{path}/centres")
    members.write.parquet(f"{path}/members")


def place_customers(incidence: DataFrame, path: str, limit: int = X.ACTIVE_LIMIT) -> DataFrame:
    """(customer, segment) of the active customers in ``incidence`` that the model at ``path`` wasn't fitted to.

    Each goes to the nearest centre, equally near ones to the smaller segment.
    Products outside the vocabulary count towards activity only. A customer's
    squared distance to a centre c is |c|² plus 1 - 2c for each of its products,
    so distances are sums over purchases and no vector is built.
    """
    spark: SparkSession = incidence.sparkSession
    centres = spark.read.parquet(f"{path}/centres")
    norms = centres.select("segment", F.aggregate("centre", F.lit(0.0), lambda s, c: s + c * c).alias("norm"))
    gains = (
        centres.select("segment", F.posexplode("centre").alias("position", "c"))
        .join(spark.read.parquet(f"{path}/vocabulary"), "position")
        .groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("segment", (1 - 2 * F.col("c")).alias("gain")))).alias("gains"))
    )
    new = incidence.join(spark.read.parquet(f"{path}/members"), "customer", "left_anti")
    active = new.groupBy("customer").agg(F.count(F.lit(1)).alias("products")).filter(F.col("products") > limit).select("customer")
    known = new.join(F.broadcast(gains), "product").select("customer", F.explode("gains").alias("segment", "gain"))  # one row per product
    sums = known.groupBy("customer", "segment").agg(F.sum("gain").alias("gain"))
    centre = F.explode(norms.select(F.collect_list(F.struct("segment", "norm"))).scalar()).alias("c")
    everyone = active.select("customer", centre).select("customer", "c.*")
    distance = F.col("norm") + F.coalesce("gain", F.lit(0.0))
    return (
        everyone.join(sums, ["customer", "segment"], "left")
        .groupBy("customer").agg(F.min(F.struct(distance.alias("distance"), "segment"))["segment"].alias("segment"))
    )


def scan_segment_counts(vectors: DataFrame, counts: range | list[int], seed: int = G.DEFAULT_SEED) -> DataFrame:
    """Per number of groups k and segment: its customers, centre and cost, and how even the sizes of this k are.

    ``cost`` is the sum of squared distances to the centre, ``balance`` the
    sample standard deviation of the sizes. Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors)
    found = spark.createDataFrame([], "k int, segment int, customers long, centre array<double>, squares double")
    if not vectors.isEmpty():
        for k in counts:
            sums = G.kmeans(vectors, k, seed)[0].groupBy("segment").agg(
                F.count(F.lit(1)).alias("customers"), vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
                vector_to_array(Summarizer.normL2(F.col("features"))).alias("norms"),
            )
            squares = F.aggregate("norms", F.lit(0.0), lambda s, x: s + x * x)
            found = found.unionByName(sums.select(F.lit(k).alias("k"), "segment", "customers", "centre", squares.alias("squares")))
    found = cut_lineage(found)  # one row per k and segment
    centred = F.aggregate("centre", F.lit(0.0), lambda s, c: s + c * c) * F.col("customers")
    balance = found.groupBy("k").agg(F.stddev_samp("customers").alias("balance"))
    return found.join(balance, "k").select(
        "k", "segment", "customers", "centre", F.greatest(F.col("squares") - centred, F.lit(0.0)).alias("cost"), "balance"
    )
