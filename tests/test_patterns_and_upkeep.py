"""Ranked substitutes, purchase sequences, rule upkeep, serving rules and learned taste, on small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from posy.operators import substitutes as H
from posy.operators import taste as Y
from posy.operators.scoring import compare_methods, serving_rules
from posy.operators.sequences import purchase_sequences


def test_ranked_substitutes_equal_a_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_NUMBERS", 30)  # several tasks for the larger group
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "b"), ("e", "d"), ("x", "y"), ("z", "z"), ("a", None), (None, "a")]
    got = H.ranked_substitutes(spark.createDataFrame(pairs, "variety string, replace string"), 0.02).collect()
    edges = {p for a, b in pairs if a and b and a != b for p in ((a, b), (b, a))}
    keys = sorted({a for a, _ in edges})
    move = np.array([[float((a, b) in edges) for a in keys] for b in keys])
    scores = 0.15 * np.linalg.inv(np.eye(len(keys)) - 0.85 * move / move.sum(axis=0))
    want = {(a, b): scores[j, i] for i, a in enumerate(keys) for j, b in enumerate(keys) if a != b and scores[j, i] >= 0.02}
    assert len(got) == len(want) and {(r.variety_id, r.substitute) for r in got} == want.keys()
    assert all(abs(r.score - want[r.variety_id, r.substitute]) < 1e-8 and r.direct == ((r.variety_id, r.substitute) in edges) for r in got)


def _grown(pattern, labels):
    for label in labels:
        yield (*pattern, (label,))
        if pattern and label > pattern[-1][-1]:
            yield (*pattern[:-1], (*pattern[-1], label))


def _holds(history, pattern):
    days = iter(history)
    return all(any(set(part) <= day for day in days) for part in pattern)


def test_purchase_sequences_equal_a_search(spark):
    draw = random.Random(3)
    lines = [(f"c{c}", d, label) for c in range(9) for d in range(1, 5) for label in "abcd" if draw.random() < 0.4]
    histories = {}
    for customer, day, label in lines:
        histories.setdefault(customer, {}).setdefault(day, set()).add(label)
    histories = [[days[d] for d in sorted(days)] for days in histories.values()]
    want, grown = {}, [()]
    while grown:
        found = {p: sum(_holds(h, p) for h in histories) for g in grown for p in _grown(g, "abcd")}
        grown = [p for p, n in found.items() if n >= np.ceil(0.3 * len(histories))]
        want |= {p: found[p] for p in grown}
    odd = [(None, 1, "a"), ("c0", None, "a"), ("c0", 1, None), lines[0]]
    table = spark.createDataFrame(lines + odd, "customer string, charge_date long, label string")
    rows = purchase_sequences(table, 0.3).collect()
    assert max(len(p) for p in want) > 2 and len(rows) == len(want)
    assert {tuple(tuple(s) for s in r.sequence): r.customers for r in rows} == want
    assert all(r.support == r.customers / len(histories) for r in rows)
    assert purchase_sequences(table.limit(0)).count() == 0


def _rules(df):
    return {(tuple(r.antecedent), r.consequent[0]): (round(r.confidence, 9), round(r.lift, 9), round(r.support, 9)) for r in df.collect()}


def test_serving_rules_suggest_the_same_with_none_to_spare(spark):
    draw = random.Random(7)
    rules = {(tuple(sorted(draw.sample("abcde", draw.randint(1, 3)))), draw.choice("vwx")) for _ in range(25)}
    table = [(segment, list(a), [c]) for segment in (0, 1) for a, c in rules]
    got = serving_rules(spark.createDataFrame(table, "segment int, antecedent array<string>, consequent array<string>")).collect()
    kept = {(tuple(r.antecedent), r.consequent[0]) for r in got}
    suggest = lambda some, cart: {c for a, c in some if set(a) <= cart}
    carts = [set(c) for n in range(6) for c in combinations("abcde", n)]
    assert len(got) == len(kept) < len(rules) and all(suggest(kept, c) == suggest(rules, c) for c in carts)
    assert all(any(suggest(kept - {rule}, c) != suggest(rules, c) for c in carts) for rule in kept)


def test_learned_taste(spark, tmp_path):
    draw = random.Random(9)
    labels = [f"{side}{k}" for side in "lr" for k in range(8)]
    own = {f"{side}-{c}": {x for x in labels if draw.random() < (0.6 if x[0] == side else 0.05)} for side in "lr" for c in range(20)}
    own |= {"everything": set(labels), "l-one": {"l0"}}
    own = {c: held for c, held in own.items() if held}
    pairs = [(c, x) for c, held in own.items() for x in sorted(held)]
    Y.fit_taste(spark.createDataFrame(pairs, "customer string, label string").repartition(5), str(tmp_path))
    found = Y.suggest_by_taste(spark, str(tmp_path), 3)
    got = {}
    for r in found.orderBy("customer", "position").collect():
        got.setdefault(r.customer, []).append((r.position, r.label, r.score))
    assert got.keys() == own.keys() - {"everything"}
    for customer, rows in got.items():
        assert [p for p, _, _ in rows] == list(range(1, 1 + min(3, len(labels) - len(own[customer]))))
        assert len({x for _, x, _ in rows} - own[customer]) == len(rows) and [s for *_, s in rows] == sorted((s for *_, s in rows), reverse=True)
    first = [(c[0], rows[0][1][0]) for c, rows in got.items() if len([x for x in own[c] if x[0] == c[0]]) < 8]
    assert sum(a == b for a, b in first) > 0.9 * len(first)

    later = [(c, x) for c in [*own, "stranger"] for x in [*labels, "unknown"] if draw.random() < 0.3]
    quality = Y.taste_quality(found, spark.createDataFrame(later * 2, "customer string, label string"), str(tmp_path), 3).first()
    fans = {x: sum(x in held for held in own.values()) for x in labels}
    popular = {c: sorted(set(labels) - held, key=lambda x: (-fans[x], x))[:3] for c, held in own.items()}
    new = [(c, x) for c, x in later if c in own and x in labels and x not in own[c]]
    assert quality.first_purchases == len(new) and quality.popular == sum(x in popular[c] for c, x in new)
    assert quality.suggested == sum(x in {y for _, y, _ in got[c]} for c, x in new)


def test_methods_compared(spark):
    seeds = spark.createDataFrame([("a", ["x"]), ("b", ["x", "y"]), ("c", ["z"])], "customer string, items array<string>")
    rules = [(0, ["x"], ["v"]), (1, ["x"], ["w"]), (1, ["y"], ["x"]), (0, ["y"], ["w"])]
    rules = spark.createDataFrame(rules, "segment int, antecedent array<string>, consequent array<string>")
    later = spark.createDataFrame([("a", "v"), ("a", "x"), ("b", "w"), ("b", "w"), ("d", "v")], "customer string, label string")
    assignment = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], "customer string, segment int")
    rows = compare_methods(seeds, rules.filter("segment = 0"), rules, assignment, later).collect()
    assert {r.method: tuple(r)[1:5] for r in rows} == {"all_customers": (2, 3, 2, 2), "own_segment": (2, 2, 2, 2), "all_segments": (2, 4, 2, 2)}
    nobody = compare_methods(seeds, rules, rules, assignment, later.limit(0)).collect()
    assert [tuple(r)[1:] for r in nobody] == [(0, 0, 0, 0, None, None)] * 3
