"""Brute-force and law checks on small random inputs built here."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from posy.operators import baskets as B
from posy.operators import catalog as C
from posy.operators import mining as M
from posy.operators import scoring as S
from posy.operators import sketches as K

LABELS = ["a", "b", "c", "d", "e", "f", "g", "Rose red", "rose red", "rose red ", "baby breath white", "é"]


def random_baskets(seed: int, n: int = 60) -> list[list[str]]:
    rnd = random.Random(seed)
    weights = [8, 6, 5, 4, 3, 2, 2, 1, 3, 1, 2, 1]
    out = []
    for _ in range(n):
        size = rnd.randint(1, 7)
        out.append(sorted(set(rnd.choices(LABELS, weights=weights, k=size))))
    return out


def brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(b, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= need}


def basket_df(spark, baskets, keyed=False):
    if keyed:
        rows = [(i % 3, b) for i, b in enumerate(baskets)]
        return spark.createDataFrame(rows, "segment int, items array<string>")
    return spark.createDataFrame([(b,) for b in baskets], "items array<string>")


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("method", ["fpgrowth", "levelwise"])
def test_itemsets_equal_brute_force(spark, seed, method):
    baskets = random_baskets(seed)
    got = {tuple(r["items"]): r["freq"] for r in
           M.frequent_itemsets(basket_df(spark, baskets), 0.08, method=method).collect()}
    assert got == brute_itemsets(baskets, 0.08)
    for items, freq in got.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub] >= freq


def test_keyed_mining_uses_each_keys_own_threshold(spark):
    baskets = random_baskets(3, 90)
    its = M.frequent_itemsets(basket_df(spark, baskets, keyed=True), 0.1, keys=("segment",))
    got = {(r["segment"], tuple(r["items"])): r["freq"] for r in its.collect()}
    want = {}
    for s in range(3):
        part = [b for i, b in enumerate(baskets) if i % 3 == s]
        want.update({(s, k): v for k, v in brute_itemsets(part, 0.1).items()})
    assert got == want


def test_rules_match_definition(spark):
    baskets = random_baskets(4)
    b = basket_df(spark, baskets)
    _, rules = M.mine_rules(b, 0.1, 0.3)
    freq = brute_itemsets(baskets, 0.1)
    n = len(baskets)
    want = {}
    for items, f in freq.items():
        if len(items) < 2:
            continue
        for c in items:
            a = tuple(x for x in items if x != c)
            conf = f / freq[a]
            if conf >= 0.3:
                want[(a, c)] = (round(conf, 9), round(conf / (freq[(c,)] / n), 9), round(f / n, 9))
    got = {(tuple(r["antecedent"]), r["consequent"][0]):
           (round(r["confidence"], 9), round(r["lift"], 9), round(r["support"], 9)) for r in rules.collect()}
    assert got == want


def test_subsets_numbered_like_combinations(spark):
    carts = [("x", ["a", "b", "c", "d"]), ("y", ["q"]), ("z", ["m", "n"])]
    df = B.cart_subsets(spark.createDataFrame(carts, "customer string, items array<string>"))
    got = {(r["customer"], r["subset_id"]): r["items"] for r in df.collect()}
    for cust, items in carts:
        combos = [list(c) for k in range(len(items), 0, -1) for c in itertools.combinations(items, k)]
        for i, combo in enumerate(combos):
            assert got[(cust, str(i))] == combo
        assert sum(1 for k in got if k[0] == cust) == 2 ** len(items) - 1


def test_oversized_cart_raises(spark):
    big = [("x", [f"l{i:02d}" for i in range(21)])]
    with pytest.raises(Exception, match="more than 20"):
        B.cart_subsets(spark.createDataFrame(big, "customer string, items array<string>")).count()


def test_containment_equals_union_over_subsets(spark):
    baskets = random_baskets(5)
    _, rules = M.mine_rules(basket_df(spark, baskets), 0.1, 0.2)
    rule_rows = [(tuple(r["antecedent"]), r["consequent"][0]) for r in rules.collect()]
    rnd = random.Random(7)
    carts = [(f"c{i}", sorted(set(rnd.sample(LABELS, rnd.randint(1, 4))))) for i in range(25)]
    cdf = spark.createDataFrame(carts, "customer string, items array<string>")
    got = {(r["customer"], r["label"]) for r in S.suggested_labels(cdf, rules).collect()}
    subsets = B.cart_subsets(cdf)
    scored = S.with_predictions(subsets, rules, ("customer", "subset_id"))
    via_subsets = {(r["customer"], lab) for r in scored.collect() for lab in r["prediction"]}
    owned = {(c, con) for c, items in carts for a, con in rule_rows if set(a) <= set(items) and con in items}
    brute = {(c, con) for c, items in carts for a, con in rule_rows if set(a) <= set(items)}
    assert got == brute == via_subsets | owned


def test_merged_predictions_keep_smallest_candidate(spark):
    rules = spark.createDataFrame(
        [(0, ["a"], ["x"]), (0, ["b"], ["y"]), (1, ["a", "b"], ["x"]), (1, ["z"], ["w"])],
        "segment int, antecedent array<string>, consequent array<string>")
    subsets = B.cart_subsets(spark.createDataFrame([("c", ["a", "b"])], "customer string, items array<string>"))
    got = {tuple(r["prediction"]): (r["subset_id"], r["item_size"]) for r in
           S.merged_predictions(subsets, rules, rules).collect()}
    # Subsets: '0' = [a, b], '1' = [a], '2' = [b]; segment 1 predicts nothing for [a] and [b].
    assert got == {("x", "y"): ("0", 2), ("x",): ("1", 1), ("y",): ("2", 1), (): ("1", 1)}


def test_replacements_are_outside_the_set(spark):
    rnd = random.Random(11)
    keys = [f"k{i}" for i in range(30)]
    pairs = [(f"r{i}", rnd.choice(keys), rnd.choice(keys + [None])) for i in range(60)]
    rep = spark.createDataFrame(pairs, "replacement_id string, variety string, replace string")
    members = spark.createDataFrame([(k,) for k in keys[:8]], "variety_id string")
    got = {r["substitute"] for r in C.replacements(rep, members).collect()}
    s = set(keys[:8])
    want = {b for _, a, b in pairs if b is not None and a in s and b not in s and a != b}
    want |= {a for _, a, b in pairs if b is not None and b in s and a not in s and a != b}
    assert got == want and not (got & s)


def test_substitute_groups_match_search(spark):
    rnd = random.Random(3)
    keys = [f"k{i:02d}" for i in range(40)]
    pairs = [(f"r{i}", rnd.choice(keys), rnd.choice(keys)) for i in range(35)] + [("rx", "k00", None)]
    rep = spark.createDataFrame(pairs, "replacement_id string, variety string, replace string")
    got = {r["variety_id"]: (r["group_id"], r["group_size"]) for r in C.substitute_groups(rep).collect()}
    adj = {}
    for _, a, b in pairs:
        if b is not None and a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    want = {}
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        want[start] = (min(seen), len(seen))
    assert got == want


def test_heavy_hitters_guarantee(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    # One word holds a third of all words; the rest follow a long tail.
    words = ["hot"] * 20000 + rnd.choices(vocab, weights=[1 / (i + 1) for i in range(3000)], k=40000)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    got = {r["word"]: r["est"] for r in K.heavy_hitters(df, 0.001).collect()}
    true = Counter(words)
    n = len(words)
    assert all(w in got for w, c in true.items() if c >= 0.001 * n)
    assert all(true[w] >= 0.0005 * n and abs(e - true[w]) <= 0.0005 * n for w, e in got.items())


def test_approx_distinct_within_ten_percent(spark):
    rnd = random.Random(9)
    rows = [(f"g{g}", f"c{rnd.randint(0, 5000)}") for g in range(5) for _ in range(3000 * (g + 1))]
    df = spark.createDataFrame(rows, "grp string, customer string")
    got = {r["grp"]: r["est"] for r in K.approx_distinct_per_group(df, "grp", "customer").collect()}
    true = {}
    for g, c in rows:
        true.setdefault(g, set()).add(c)
    assert all(abs(got[g] - len(v)) <= 0.1 * len(v) for g, v in true.items())


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(2)
    vals = sorted(rnd.choice([1, 2, 2, 3, 3, 3, 4, 5, 8, 13]) for _ in range(5000))
    df = spark.createDataFrame([(v,) for v in vals], "n_items int")
    n = len(vals)
    for r in K.approx_quantiles(df, "n_items").collect():
        lo = vals[max(0, math.floor((r["q"] - 0.01) * n) - 1)]
        hi = vals[min(n - 1, math.ceil((r["q"] + 0.01) * n) - 1)]
        assert lo <= r["value"] <= hi


def test_pair_cooccurrence_brute_force(spark):
    baskets = random_baskets(8, 40)
    rows = [(f"p{i}", lab) for i, b in enumerate(baskets) for lab in b]
    purchased = spark.createDataFrame(rows, "purchase string, label string")
    got = {(r["label_a"], r["label_b"]): r["baskets"] for r in B.pair_cooccurrence(purchased, 2).collect()}
    want = Counter(p for b in baskets for p in itertools.combinations(b, 2))
    assert got == {k: v for k, v in want.items() if v >= 2}
