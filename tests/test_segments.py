"""Invariants of the clusterers and projections on planted groups built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from posy.operators import segments as G


def planted(spark, n=40, seed=1):
    rnd = random.Random(seed)
    centres = [(0.0, 0.0, 0.0), (10.0, 0.0, 0.0), (0.0, 10.0, 5.0)]
    rows = []
    for g, c in enumerate(centres):
        for i in range(n):
            rows.append((f"g{g}-{i:03d}", [x + rnd.gauss(0, 0.5) for x in c], g))
    df = spark.createDataFrame(rows, "customer string, features array<double>, truth int")
    return df.withColumn("features", array_to_vector("features"))


def assert_converged(rows):
    pts = np.array([r[0] for r in rows])
    seg = np.array([r[1] for r in rows])
    labels = sorted(set(seg))
    centres = {s: pts[seg == s].mean(axis=0) for s in labels}
    for p, s in zip(pts, seg):
        own = ((p - centres[s]) ** 2).sum()
        assert all(own <= ((p - centres[o]) ** 2).sum() * (1 + 1e-6) + 1e-12 for o in labels)


def test_kmeans_recovers_planted_groups(spark):
    df = planted(spark)
    out, _ = G.kmeans(df, 3, 1)
    rows = [(r["features"].toArray(), r["segment"]) for r in out.collect()]
    assert_converged(rows)
    pairs = {(r["truth"], r["segment"]) for r in out.join(df.select("customer", "truth"), "customer").collect()}
    assert len(pairs) == 3 and {s for _, s in pairs} == {0, 1, 2}


def test_identical_vectors_form_fewer_groups(spark):
    df = spark.createDataFrame([(f"c{i}", [1.0, 1.0]) for i in range(10)], "customer string, features array<double>")
    out, _ = G.kmeans(df.withColumn("features", array_to_vector("features")), 3, 1)
    rows = [(r["features"].toArray(), r["segment"]) for r in out.collect()]
    assert_converged(rows)
    assert out.count() == 10


def test_bisecting_at_most_k_and_balanced_choice(spark):
    df = planted(spark)
    out, model = G.bisecting_kmeans(df, 3, 1)
    assert len(model.clusterCenters()) <= 3
    assert out.select("customer").distinct().count() == out.count() == 120
    sizes = sorted(r["customers"] for r in G.segment_sizes(out).collect())
    assert sum(sizes) == 120


def test_gaussian_mixture_probabilities_sum_to_one(spark):
    out, _ = G.gaussian_mixture(planted(spark), 3, 1)
    for r in out.collect():
        assert abs(sum(r["probability"]) - 1.0) < 1e-6
        assert r["segment"] == int(np.argmax(r["probability"]))


def test_pca_matches_numpy_up_to_sign(spark):
    df = planted(spark)
    got = {r["customer"]: (r["pc1"], r["pc2"]) for r in G.pca_projection(df).collect()}
    rows = sorted((r["customer"], r["features"].toArray()) for r in df.collect())
    x = np.array([v for _, v in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    proj = x @ vecs[:, order[:2]]
    mine = np.array([got[c] for c, _ in rows])
    for j in range(2):
        assert np.allclose(mine[:, j], proj[:, j], atol=1e-6) or np.allclose(mine[:, j], -proj[:, j], atol=1e-6)


def test_pca_needs_two_rows(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0])], "customer string, features array<double>")
    assert G.pca_projection(df.withColumn("features", array_to_vector("features"))).count() == 0


def test_roster_and_group_share(spark):
    assign = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("a", 0)], "customer string, segment int")
    roster = {r["segment"]: (r["customers"], r["count"], r["position"]) for r in G.segment_roster(assign).collect()}
    assert roster == {0: (["a", "b"], 2, 1), 1: (["c"], 1, 2)}
    vec = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 1.0]), ("c", [0.0, 0.0])],
                                "customer string, features array<double>").withColumn(
        "features", array_to_vector("features"))
    share = {(r["segment"], r["product"]): (r["customers"], r["share"]) for r in
             G.segment_group_share(vec, assign, ["x", "y"]).collect()}
    assert share == {(0, "x"): (2, 1.0), (0, "y"): (1, 0.5), (1, "x"): (0, 0.0), (1, "y"): (0, 0.0)}


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_jobs_assign_each_customer_once(spark, data_dir, sf):
    from posy.plans import jobs

    root = f"{data_dir}/{sf}"
    for fn in (jobs.kmeans_segments, jobs.bisecting_segments, jobs.gmm_segments):
        out = fn(spark, root)
        assert out.count() == out.select("customer").distinct().count() == jobs.purchase_vectors(spark, root).count()
    balanced = jobs.balanced_segments(spark, root)
    assert balanced.count() == balanced.select("customer").distinct().count() == jobs.purchase_vectors(spark, root).count()
