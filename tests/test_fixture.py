"""Golden results on the hand-sized shop."""

from __future__ import annotations

import pytest

from posy.operators import baskets as B
from posy.operators import catalog as C
from posy.operators import features as X
from posy.operators import lines as Ln
from posy.operators import mining as M
from posy.operators import scoring as S
from posy.operators import segments as G
from tests.fixture import G as FERN
from tests.fixture import L, R, W, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def purchased(t):
    return Ln.purchased_lines(t["cart_box_item"], t["cart_box"], t["variety"])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_baskets_span_boxes_and_filter_strictly(purchased):
    got = {r["purchase"]: r["items"] for r in B.baskets(purchased, 1).collect()}
    assert got == {"p1": sorted([R, W, L]), "p2": sorted([R, W]), "p3": sorted([R, L]), "p4": sorted([R, W, FERN])}
    assert sorted(r["purchase"] for r in B.baskets(purchased, 2).collect()) == ["p1", "p4"]


def test_rejects_carry_the_first_reason(t):
    rej = Ln.rejected_lines(t["cart_box_item"], t["cart_box"], t["variety"])
    assert rows(rej, "item_id", "reason") == [("i13", "no_color"), ("i14", "no_variety")]


@pytest.mark.parametrize("method", ["fpgrowth", "levelwise"])
def test_itemsets_and_rules(purchased, method):
    b = B.baskets(purchased, 1).select("items")
    its = M.frequent_itemsets(b, 0.5, method=method)
    assert {tuple(r["items"]): r["freq"] for r in its.collect()} == {
        (R,): 4, (W,): 3, (L,): 2, (R, W): 3, (L, R): 2}
    rules = M.association_rules(its, M.basket_counts(b), 0.6)
    got = {(tuple(r["antecedent"]), r["consequent"][0]): (round(r["confidence"], 6), round(r["lift"], 6))
           for r in rules.collect()}
    assert got == {((R,), W): (0.75, 1.0), ((W,), R): (1.0, 1.0), ((L,), R): (1.0, 1.0)}


def test_seed_carts(t):
    seeds = {r["customer"]: r["items"] for r in
             B.seed_from_history(Ln.bought_lines(t["cart_box_item"], t["cart_box"], t["variety"])).collect()}
    assert seeds["c3"] == sorted([R, L])
    keys = t["variety"].sparkSession.createDataFrame([("v1",), ("v3",), ("v1",), ("zz",)], "variety_id string")
    cart = B.seed_from_varieties(t["variety"], keys).collect()
    assert [(r["cart_id"], r["items"]) for r in cart] == [("varieties", sorted([R, L]))]


def _rules(purchased):
    b = B.baskets(purchased, 1).select("items")
    return M.mine_rules(b, 0.5, 0.6)[1]


def test_subset_scoring_and_containment(spark, purchased):
    rules = _rules(purchased)
    cart = spark.createDataFrame([("c", sorted([R, L]))], "customer string, items array<string>")
    subsets = B.cart_subsets(cart)
    pred = S.with_predictions(subsets, rules, ("customer", "subset_id"))
    got = {tuple(r["items"]): r["prediction"] for r in pred.collect()}
    assert got == {(L, R): [W], (R,): [W], (L,): [R]}
    assert rows(S.suggested_labels(cart, rules), "label") == [(R,), (W,)]
    assert rows(S.suggested_labels(cart, rules, exclude_owned=True), "label") == [(W,)]


def test_labels_to_varieties_and_substitutes(spark, t):
    labels = spark.createDataFrame([(R,), (W,)], "label string")
    found = C.labels_to_varieties(t["variety"], labels)
    assert sorted(r["variety_id"] for r in found.collect()) == ["v1", "v2", "v5"]
    subs = C.replacements(t["replacement"], found.select("variety_id"))
    assert sorted(r["substitute"] for r in subs.collect()) == ["v4", "v6"]


def test_purchase_vectors(t):
    inc = X.purchase_incidence(t["cart_box_item"], t["cart_box"], 20180101)
    vocab = X.vocabulary(inc)
    assert vocab == ["lily", "rose"]
    vec = X.as_dense_array(X.purchase_vectors(inc, 0, vocab))
    assert {r["customer"]: r["features"] for r in vec.collect()} == {"c1": [1.0, 1.0], "c2": [0.0, 1.0]}


def test_special_box_profile_and_zscores(t):
    prof = X.special_box_profile(t["cart_box"], "special")
    assert rows(prof, "customer", "total_items", "current_percentage", "count") == [
        ("c1", 15.0, 60.0, 2), ("c2", 30.0, 80.0, 1), ("c3", 45.0, 40.0, 1)]
    z = {r["customer"]: [round(x, 6) for x in r["features"]] for r in X.profile_zscores(prof).collect()}
    assert z == {"c1": [0.0, 1.154701, -1.0], "c2": [1.0, -0.57735, 0.0], "c3": [-1.0, -0.57735, 1.0]}


def test_zero_deviation_gives_zero(spark):
    prof = spark.createDataFrame([("a", 5.0, 1.0, 1), ("b", 5.0, 2.0, 1)],
                                 "customer string, total_items double, current_percentage double, count long")
    z = X.profile_zscores(prof).collect()
    assert all(r["acount"] == 0.0 and r["atotal_items"] == 0.0 for r in z)


def test_balance_score(spark):
    def assignment(sizes):
        return spark.createDataFrame(
            [(f"{s}-{i}", s) for s, n in enumerate(sizes) for i in range(n)], "customer string, segment int")
    assert G.balance_score(assignment([4, 4, 4])) == 0.0
    assert round(G.balance_score(assignment([8, 2, 2])), 6) == 3.464102
    assert G.balance_score(assignment([5])) is None


def test_variety_validation(t):
    got = {r["variety_id"]: (r["status"], r["is_box"]) for r in Ln.variety_validation(t["variety"]).collect()}
    assert got["v7"] == ("no_color", False) and got["v1"] == ("ok", False)


def test_catalog_labels(t):
    got = {r["label"]: r["variety_ids"] for r in Ln.catalog_labels(t["variety"]).collect()}
    assert got[W] == ["v2", "v5"] and "rose None" not in got
