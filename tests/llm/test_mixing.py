"""Targets and words taken by a mix of sources, over small made-up tables."""

import random
import re

from posy.llm import mixing


def shares(sizes, weights, most):
    """Share out all words by weight, again and again, until no source is above its limit."""
    left, target = dict(zip(sizes, weights, strict=True)), dict.fromkeys(sizes, 0.0)
    words = sum(sizes.values())
    while left:
        unit = (words - sum(target[s] for s in sizes if s not in left)) / sum(left.values())
        over = [s for s, w in left.items() if unit * w > most * sizes[s]]
        for s, w in left.items():
            target[s] = min(unit * w, most * sizes[s])
        if not over:
            break
        for s in over:
            del left[s]
    return target


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 40)
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 40)) + "\n", rng.choice(["big"] * 9 + ["b", "a", "ß", None]), 1) for i in range(400)]
    rows += [(400, None, "a", 1), (401, "", "empty", 1), (None, "x y", None, 1), (402, "  \t a", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows)
    count = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    names = sorted({r[2] for r in rows if r[2]}) + [None]
    sizes = {s: sum(count[r[0]] for r in rows if r[2] == s) for s in names}
    want = shares(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))], 3)
    for s in names:
        own = [r for r in out if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(abs(r.target - want[s]) < 1e-6 for r in own)
        assert sum(r.taken for r in own) == round(want[s])
        assert all(r.size == count[r.doc_id] and 0 <= r.taken <= 3 * r.size for r in own)
    again = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in out}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
