"""Customer segmentation with MLlib and reports over any segmentation.

Clusterers take a table of (customer, features vector) and return an
assignment (customer, segment). Segment numbers are renumbered by size
(largest first, ties by least member), so labels do not depend on the
clusterer's internal order. Reports (sizes, balance, roster, group share)
accept any assignment, fitted or given.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 3
DEFAULT_SEED = 1


def renumber(assigned: DataFrame, raw: str = "prediction") -> DataFrame:
    """Replace raw cluster ids by 0.. ordered by size descending, then least member.

    The mapping has one row per cluster (at most k) and is broadcast.
    """
    sizes = assigned.groupBy(raw).agg(F.count(F.lit(1)).alias("size"), F.min("customer").alias("least"))
    mapping = sizes.select(
        raw, (F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("least"))) - 1).alias("segment")
    )
    return assigned.join(F.broadcast(mapping), raw).drop(raw)


def kmeans(vectors: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED, max_iter: int = 100):
    """(assignment, model): converged k-means on ``features``.

    ``tol=0`` makes Lloyd iterations run until no centre moves, so every
    customer ends nearest to the mean of its own group. A fit that stops at
    ``max_iter`` first is repeated from the same start with twice as many.
    """
    while True:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 2
    out = model.transform(vectors).select("customer", "features", "prediction")
    return renumber(out), model


def bisecting_kmeans(vectors: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    """(assignment, model): divisive k-means; may find fewer than k groups."""
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features").fit(vectors)
    out = model.transform(vectors).select("customer", "features", "prediction")
    return renumber(out), model


def gaussian_mixture(vectors: DataFrame, k: int = 2, seed: int = DEFAULT_SEED):
    """(assignment with membership probabilities, model)."""
    model = GaussianMixture(k=k, seed=seed, featuresCol="features").fit(vectors)
    out = model.transform(vectors).select(
        "customer", "features", "prediction", vector_to_array("probability").alias("probability")
    )
    return out.withColumnRenamed("prediction", "segment"), model


def segment_sizes(assignment: DataFrame) -> DataFrame:
    """Distinct customers per non-empty segment."""
    return (
        assignment.select("customer", "segment").distinct()
        .groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    )


def segment_balance(assignment: DataFrame) -> DataFrame:
    """One row: number of segments and the sample standard deviation of their sizes."""
    return segment_sizes(assignment).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.stddev_samp("customers").alias("balance"),
    )


def segment_roster(assignment: DataFrame) -> DataFrame:
    """Member list, size and position (largest first) of each segment.

    The member list puts a whole segment in one row; it is a report. Jobs
    join on the assignment table instead.
    """
    roster = (
        assignment.select("customer", "segment").distinct()
        .groupBy("segment")
        .agg(F.array_sort(F.collect_list("customer")).alias("customers"))
        .withColumn("count", F.size("customers").cast("bigint"))
    )
    return roster.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("segment")))
    )


def segment_group_share(vectors: DataFrame, assignment: DataFrame, vocab: list[str]) -> DataFrame:
    """Per (segment, product): members who bought it and their share of the segment.

    Feature vectors are summed per segment (a partial aggregate of one
    vector per segment), so every vocabulary product appears, zeros included,
    without pairing segments with products.
    """
    spark = vectors.sparkSession
    members = assignment.select("customer", "segment").distinct()
    sums = (
        vectors.join(members, "customer")
        .groupBy("segment")
        .agg(Summarizer.sum(F.col("features")).alias("bought"), F.count(F.lit(1)).alias("size"))
    )
    positions = spark.createDataFrame(list(enumerate(vocab)), "position int, product string")
    return (
        sums.select("segment", "size", F.posexplode(vector_to_array("bought")).alias("position", "customers"))
        .join(F.broadcast(positions), "position")
        .select(
            "segment", "product", F.col("customers").cast("bigint").alias("customers"),
            (F.col("customers") / F.col("size")).alias("share"),
        )
    )


def balance_score(assignment: DataFrame) -> float | None:
    """Sample standard deviation of segment sizes as a driver-side scalar (None if undefined)."""
    row = segment_balance(assignment).first()
    return None if row is None else row["balance"]


def principal_axes(vectors: DataFrame, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the sample covariance, largest first.

    The covariance comes from two distributed aggregates (MLlib's Pearson
    correlation and the per-column sample variances); only the d x d matrix,
    d being the vocabulary size, reaches the driver, where NumPy's symmetric
    eigensolver decomposes it. Each axis' sign is fixed so that its largest
    component is positive.
    """
    corr = Correlation.corr(vectors, "features").first()[0].toArray()
    var = vectors.select(Summarizer.variance(F.col("features")).alias("v")).first()["v"].toArray()
    sd = np.sqrt(np.maximum(var, 0.0))
    # Columns without variance have an undefined correlation but zero covariance.
    cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
    np.fill_diagonal(cov, var)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return vals[order], axes * np.where(signs == 0, 1.0, signs)


def _dot(values: F.Column, axis: np.ndarray) -> F.Column:
    weights = F.array(*[F.lit(float(w)) for w in axis])
    return F.aggregate(F.zip_with(values, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def pca_projection(vectors: DataFrame, key: str = "customer") -> DataFrame:
    """(key, pc1, pc2): uncentred projections on the two leading principal axes.

    Fewer than two rows give no rows. The projection is a dot product
    evaluated in the JVM for every row.
    """
    rows = vectors.filter(F.col("features").isNotNull())
    if rows.limit(2).count() < 2:
        return rows.select(key, F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2")).filter(F.lit(False))
    _, axes = principal_axes(rows, 2)
    values = vector_to_array("features")
    pc2 = _dot(values, axes[:, 1]) if axes.shape[1] > 1 else F.lit(0.0)
    return rows.select(key, _dot(values, axes[:, 0]).alias("pc1"), pc2.alias("pc2"))


def array_features(df: DataFrame) -> DataFrame:
    """``features`` ARRAY<DOUBLE> as an MLlib dense vector."""
    return df.withColumn("features", array_to_vector("features"))
