"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from posy.llm import hard_negatives as hn


def expected(rows, anchors):
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a in anchors:
        own = min(((c, v) for i, v, c in usable if i == a), default=None)
        if own is None:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own[1], v)), i, c == own[0]) for i, v, c in usable if i != a and len(v) == len(own[1]))
        for down, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -80 * down <= -100 * s[0] <= -100 * down]
            out |= {(a, positive, k + 1, i, -down, -s) for k, (s, i, _) in enumerate(fits[:5])}
    return out


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hn, "BLOCK_SCORES", 100)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.25, 0.125, 0.5, rng.random()]) for _ in range(4)], rng.randrange(3)) for i in range(200)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], 1 + i % 2) for i in range(200, 230)]  # ties
    rows += [(300, None, 1), (310, [0.1, None, 0.1, 0.1], 1), (320, [float("nan")] * 4, 1), (330, [float("inf")] * 4, 2)]
    rows += [(340, [0.3] * 4, None), (None, [0.3] * 4, 1), (350, [], 1), (360, [0.5], 2), (370, [0.5], 2), (371, [0.5], 0), (380, [3e9] * 4, 0)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found if r[0] != 380} == {r for r in expected(rows, range(0, 380, 10))}
    assert hn.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hn.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hn.mine_hard_negatives(table, F.col("vec_id") == 0).select("positive_id", "rank", "negative_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 2, 2)]
