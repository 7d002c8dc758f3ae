"""Queries without a fixed answer, checked on the real tables by invariants and exact recomputation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from posy.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def converged(points: np.ndarray, seg: np.ndarray) -> bool:
    labels = sorted(set(seg.tolist()))
    centres = np.array([points[seg == s].mean(axis=0) for s in labels])
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(seg)), [labels.index(s) for s in seg]]
    return bool(np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9))


def test_kmeans_segments_converged(spark, root):
    vec = {r["customer"]: r["features"] for r in jobs.purchase_vectors(spark, root).collect()}
    seg = {r["customer"]: r["segment"] for r in jobs.kmeans_segments(spark, root).collect()}
    assert set(seg) == set(vec) and set(seg.values()) <= {0, 1, 2}
    keys = sorted(vec)
    assert converged(np.array([vec[k] for k in keys]), np.array([seg[k] for k in keys]))


def test_kmeans_by_variety_converged(spark, root):
    pos = {r["customer"]: (r["positions"], r["size"]) for r in jobs.purchase_vectors_by_variety(spark, root).collect()}
    seg = {r["customer"]: r["segment"] for r in jobs.kmeans_segments_by_variety(spark, root).collect()}
    keys = sorted(pos)
    size = next(iter(pos.values()))[1]
    x = np.zeros((len(keys), size))
    for i, k in enumerate(keys):
        x[i, pos[k][0]] = 1.0
    assert set(seg) == set(pos)
    assert converged(x, np.array([seg[k] for k in keys]))


def _pca_matches(x: np.ndarray, got: np.ndarray) -> bool:
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    if np.isclose(vals[order[0]], vals[order[1]]) or np.isclose(vals[order[1]], vals[order[2]]):
        return True  # tied eigenvalues: any orthonormal choice is accepted
    proj = x @ vecs[:, order[:2]]
    return all(np.allclose(got[:, j], proj[:, j], atol=1e-6) or np.allclose(got[:, j], -proj[:, j], atol=1e-6)
               for j in range(2))


def test_purchase_pca_projection(spark, root):
    vec = {r["customer"]: r["features"] for r in jobs.purchase_vectors(spark, root).collect()}
    got = {r["customer"]: (r["pc1"], r["pc2"]) for r in jobs.purchase_pca_projection(spark, root).collect()}
    keys = sorted(vec)
    assert set(got) == set(keys)
    assert _pca_matches(np.array([vec[k] for k in keys]), np.array([got[k] for k in keys]))


def test_special_box_segments(spark, root):
    z = {r["customer"]: r["features"] for r in jobs.profile_zscores(spark, root).collect() if r["features"]}
    out = {r["customer"]: r for r in jobs.special_box_segments(spark, root).collect()}
    keys = sorted(z)
    assert set(out) == set(keys)
    x = np.array([z[k] for k in keys])
    assert converged(x, np.array([out[k]["segment"] for k in keys]))
    assert _pca_matches(x, np.array([(out[k]["pc1"], out[k]["pc2"]) for k in keys]))


def test_bisecting_gmm_and_balanced(spark, root):
    n = jobs.purchase_vectors(spark, root).count()
    bis = jobs.bisecting_segments(spark, root)
    assert bis.count() == bis.select("customer").distinct().count() == n
    assert bis.select("segment").distinct().count() <= 3
    for r in jobs.gmm_segments(spark, root).collect():
        assert abs(sum(r["probability"]) - 1) < 1e-6 and r["segment"] == int(np.argmax(r["probability"]))
    balanced = jobs.balanced_segments(spark, root).collect()
    sizes = Counter(r["segment"] for r in balanced)
    assert len({r["customer"] for r in balanced}) == len(balanced) == n
    assert all(r["segment_size"] == sizes[r["segment"]] for r in balanced)


def test_stream_word_count_sums_to_word_count(spark, root):
    exact = {r["word"]: r["count"] for r in jobs.word_count(spark, root).collect()}
    per_batch = jobs.stream_word_count(spark, root).collect()
    total = Counter()
    for r in per_batch:
        total[r["word"]] += r["count"]
    assert dict(total) == exact
    assert len({(r["batch_id"], r["word"]) for r in per_batch}) == len(per_batch)


def test_approx_top_words_bounds(spark, root):
    exact = {r["word"]: r["count"] for r in jobs.word_count(spark, root).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["est"] for r in jobs.approx_top_words(spark, root).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.001 * n)
    assert all(exact[w] >= 0.0005 * n and abs(e - exact[w]) <= 0.0005 * n for w, e in got.items())


def test_approx_customers_per_label(spark, root):
    exact = {r["label"]: r["customers"] for r in jobs.label_frequency(spark, root).collect()}
    got = {r["label"]: r["est_customers"] for r in jobs.approx_customers_per_label(spark, root).collect()}
    assert set(got) <= set(exact)
    assert all(abs(e - exact[k]) <= 0.1 * exact[k] for k, e in got.items())


def test_approx_basket_size_quantiles(spark, root):
    from posy.operators import baskets as B

    sizes = sorted(r["n_items"] for r in B.baskets(jobs.purchased(spark, root), -1).collect())
    n = len(sizes)
    for r in jobs.approx_basket_size_quantiles(spark, root).collect():
        lo = sizes[max(0, math.ceil((r["q"] - 0.01) * n) - 1)]
        hi = sizes[min(n - 1, math.ceil((r["q"] + 0.01) * n) - 1)]
        assert lo <= r["size_at_q"] <= hi


def test_sampled_itemsets_estimate_scale(spark, root):
    sampled = jobs.sampled_frequent_itemsets(spark, root).collect()
    assert sampled and all(r["est_freq"] >= r["sample_freq"] for r in sampled)
