"""Customers whose carts hold the same labels share the work on them; carts are made up."""

from __future__ import annotations

from posy.operators import baskets as B
from posy.operators import scoring as S


def test_equal_candidates_are_scored_once(spark, monkeypatch):
    scored, predict = [], S.predict
    monkeypatch.setattr(S, "predict", lambda carts, *rest: scored.append(carts.count()) or predict(carts, *rest))
    rules = spark.createDataFrame([(0, ["a"], ["x"]), (1, ["b"], ["y"])], "segment int, antecedent array<string>, consequent array<string>")
    carts = spark.createDataFrame([(f"c{i}", ["a", "b"]) for i in range(10)], "customer string, items array<string>")
    got = S.merged_predictions(B.cart_subsets(carts), rules, rules).collect()
    assert scored == [3]
    assert sorted((r["customer"], r["prediction"], r["subset_id"]) for r in got) == sorted(
        (f"c{i}", *row) for i in range(10) for row in (([], "1"), (["x"], "1"), (["y"], "2"))
    )
