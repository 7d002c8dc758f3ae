"""Reports on rules against a count over all carts, on random made-up baskets and on the shop's tables."""

from __future__ import annotations

import random

import pytest

from posy.operators import mining as M
from posy.operators import scoring as S
from posy.plans import jobs
from posy.sources.store import cut_lineage


def test_lift_gap_equals_a_count_over_all_baskets(spark):
    rng = random.Random(3)
    baskets = [(i % 2, sorted(rng.sample("abcdefg", rng.randint(2, 5)))) for i in range(60)]
    df = spark.createDataFrame(baskets, "segment int, items array<string>")
    rules = M.mine_rules(df, 0.1, 0.3, keys=("segment",))[1]
    got = S.segment_rule_lift_gap(rules, df.select("items")).collect()

    def freq(labels):
        return sum(set(labels) <= set(items) for _, items in baskets)

    assert len(got) == rules.count() > 0
    for r in got:
        a, c = r["antecedent"], r["consequent"]
        overall = freq(a + c) * len(baskets) / (freq(a) * freq(c))
        assert r["overall_lift"] == pytest.approx(overall)
        assert r["lift_ratio"] == pytest.approx(r["lift"] / overall)


def test_coverage_equals_a_check_of_every_cart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r["min_support"], r["min_confidence"]): r for r in jobs.rule_coverage(spark, root, ((0.02, 0.3), (0.02, 0.6), (0.9, 0.6))).collect()}
    baskets = [set(r["items"]) for r in jobs.baskets(spark, root, 4).collect()]
    carts = [set(r["items"]) for r in jobs.seed_from_history(spark, root).collect()]
    assert len(got) == 3
    for (support, confidence), r in got.items():
        rules = [(set(x["antecedent"]), x["consequent"][0]) for x in jobs.association_rules(spark, root, 4, support, confidence).collect()]

        def covered(items):
            return sum(any(a <= i and c not in i for a, c in rules) for i in items)

        assert (r["rules"], r["baskets"], r["carts"]) == (len(rules), len(baskets), len(carts))
        assert (r["covered_baskets"], r["covered_carts"]) == (covered(baskets), covered(carts))
        assert r["basket_share"] == pytest.approx(covered(baskets) / len(baskets))


def test_coverage_of_no_carts_is_null(spark):
    carts = spark.createDataFrame([], "kind string, cart_id string, items array<string>")
    rules = spark.createDataFrame([(0.1, ["a"], ["b"], 0.5)], "min_support double, antecedent array<string>, consequent array<string>, confidence double")
    pairs = spark.createDataFrame([(0.1, 0.3)], "min_support double, min_confidence double")
    assert tuple(S.rule_coverage(carts, rules, pairs).first()) == (0.1, 0.3, 1, 0, 0, None, 0, 0, None)


def test_carts_are_not_broadcast_to_meet_the_rules(spark):
    carts = cut_lineage(spark.createDataFrame([(i, ["a", "b", "c"]) for i in range(50)], "cart int, items array<string>"))
    rules = spark.createDataFrame([(["a", "b"], ["x"]), (["d"], ["y"])], "antecedent array<string>, consequent array<string>")
    fired = S.fired_rules(carts, rules, ("cart",))
    plan = fired._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert fired.count() == 50
