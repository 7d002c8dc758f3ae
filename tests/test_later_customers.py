"""Stored segments, the scan of group counts, live carts and the backtest, on made-up and real tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from posy.operators import segment_model as D
from posy.operators.scoring import with_predictions
from posy.plans import jobs
from posy.sources.tables import Tables
from tests.fixture import L, tables


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_new_customers_go_to_the_nearest_stored_centre(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.customer: (r.segment, r.is_new) for r in jobs.new_customer_segments(spark, root).collect()}
    t = Tables(spark, root)
    lines = jobs.X.recent_bought_lines(t.lines(), t.box_records(), 20240101).collect()
    early, whole = {}, {}
    for r in lines:
        if r.product_group is not None:
            whole.setdefault(r.customer, set()).add(r.product_group)
            if r.charge_date <= 20250101:
                early.setdefault(r.customer, set()).add(r.product_group)
    vocab = sorted(set().union(*early.values()))
    fitted = {c: p for c, p in early.items() if len(p) > 3}
    new = {c: p for c, p in whole.items() if len(p) > 3 and c not in fitted}
    assert new and {c: n for c, (_, n) in got.items()} == dict.fromkeys(fitted, False) | dict.fromkeys(new, True)
    vector = lambda products: np.array([float(v in products) for v in vocab])
    segments = sorted({got[c][0] for c in fitted})
    assert 2 <= len(segments) <= 3 and set(segments) <= {0, 1, 2}
    centres = {s: np.mean([vector(p) for c, p in fitted.items() if got[c][0] == s], axis=0) for s in segments}
    for customer, products in (fitted | new).items():
        far = {s: ((vector(products) - c) ** 2).sum() for s, c in centres.items()}
        assert far[got[customer][0]] <= min(far.values()) * (1 + 1e-6)


def test_no_fitted_customers(spark, tmp_path):
    incidence = spark.createDataFrame([("a", "rose"), ("a", "lily")], "customer string, product string")
    D.fit_segments(incidence, f"{tmp_path}/model")
    assert D.place_customers(incidence, f"{tmp_path}/model", limit=0).count() == 0


def test_scan_of_group_counts(spark):
    points = np.random.default_rng(2).normal(size=(60, 3)).round(3)
    rows = [(str(i), p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "customer string, features array<double>").withColumn("features", array_to_vector("features"))
    found = D.scan_segment_counts(vectors, [2, 3, 5]).collect()
    for k in (2, 3, 5):
        own = [r for r in found if r.k == k]
        centres = np.array([r.centre for r in own])
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for i, r in enumerate(own):
            assert r.customers == (nearest == i).sum() and np.allclose(points[nearest == i].mean(axis=0), r.centre)
            assert np.isclose(r.cost, distance[nearest == i, i].sum())
            assert np.isclose(r.balance, np.std([o.customers for o in own], ddof=1))
    same = vectors.withColumn("features", array_to_vector(F.array(F.lit(1.0), F.lit(2.0))))
    assert [(r.customers, round(r.cost, 9), r.balance) for r in D.scan_segment_counts(same, [3]).collect()] == [(60, 0.0, None)]
    assert D.scan_segment_counts(vectors.limit(0), [2]).count() == 0


def test_suggestions_do_not_depend_on_later_purchases(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    for name in ("cart_box_item", "variety"):
        Tables(spark, root).raw(name).write.parquet(f"{tmp_path}/{name}.parquet")
    boxes = Tables(spark, root).raw("cart_box")
    day = boxes.groupBy("purchase").agg(F.min("charge_date").alias("day"))
    # Of the later purchases, every second one is taken away.
    gone = day.filter((F.col("day") > jobs.BACKTEST_CUTOFF) & (F.crc32("purchase") % 2 == 0)).select("purchase")
    boxes.join(gone, "purchase", "left_anti").select(*boxes.columns).write.parquet(f"{tmp_path}/cart_box.parquet")
    before = {r.customer: r.suggested for r in jobs.suggestion_backtest(spark, root).collect()}
    after = {r.customer: r.suggested for r in jobs.suggestion_backtest(spark, str(tmp_path)).collect()}
    assert after and len(after) < len(before) and after.items() <= before.items()


@pytest.mark.parametrize("sizes", [(3, 3, 1), (1, 3, 3), (2, 2, 2)])
def test_most_even_fit_wins(spark, sizes):
    fits = [
        (str(i), spark.createDataFrame([(f"{s}-{m}", s) for s, n in enumerate((most, 4)) for m in range(n)], "customer string, segment int"))
        for i, most in enumerate(sizes)
    ]
    assert jobs.most_even(fits)[1] == str(sizes.index(max(sizes)))  # of equals the first
    single = spark.createDataFrame([("a", 0)], "customer string, segment int")
    assert jobs.most_even([("single", single), *fits])[1] != "single"


@pytest.mark.parametrize("by", ["history", "varieties"])
def test_suggestion_job_equals_a_search_over_all_rules(spark, data_dir, by):
    """The whole job, given the segments that it found itself, against plain Python."""
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    lines = jobs.bought(spark, root)
    segments = {r.customer: r.segment for r in jobs._recent_segments(lines, 3).collect()}
    labels, pairs = {}, set()
    for r in t.variety().collect():
        if r.product_group is not None and r.color is not None:
            labels.setdefault(f"{r.product_group} {r.color}", set()).add(r.variety_id)
    for r in t.replacement().collect():
        pairs |= {(r.variety, r.replace), (r.replace, r.variety)}
    rules = jobs.segment_rules_for(jobs.purchased(spark, root), spark.createDataFrame(list(segments.items()), "customer string, segment int"))
    rules = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    if by == "history":
        carts = {r.customer: set(r["items"]) for r in jobs.seed_from_history(spark, root).collect()}
        got = jobs.suggest_for_customer(spark, root)
    else:
        keys = t.variety().orderBy("variety_id").limit(40).select("variety_id")
        chosen = {r.variety_id for r in keys.collect()}
        carts = {"varieties": {label for label, ids in labels.items() if ids & chosen}}
        got = jobs.suggest_for_varieties(spark, root, keys)
    want = set()
    for cart, held in carts.items():
        found = set().union(*(labels.get(c, set()) for a, c in rules if a <= held))
        want |= {(cart, v) for v in found} | {(cart, b) for a, b in pairs if a in found and b is not None and b not in found}
    rows = got.collect()
    assert want and len(rows) == len(want) and {(r[0], r.variety_id) for r in rows} == want


def test_segment_suggestions_join_lines_to_boxes_once(spark, data_dir, tmp_path, monkeypatch):
    root, joins = f"{data_dir}/sf0.001", []
    for name in ("bought_lines", "purchased_lines"):
        join = getattr(jobs.L, name)
        monkeypatch.setattr(jobs.L, name, lambda *tables, join=join: joins.append(tables) or join(*tables))
    customers = Tables(spark, root).box_records().filter("customer is not null").select("customer").distinct()
    jobs.write_segment_suggestions(spark, root, customers.withColumn("segment", F.crc32("customer") % 2), f"{tmp_path}/out")
    assert len(joins) == 1 and spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_written_pairs_and_rejects_make_up_all_records(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    jobs.write_replacement_pairs(spark, root, str(tmp_path))
    pairs, rejected = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("pairs", "rejected"))
    assert rejected.count() > 0
    assert rejected.count() + pairs.agg({"records": "sum"}).first()[0] == Tables(spark, root).replacement().count()
