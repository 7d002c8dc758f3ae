"""Near-duplicate groups by MinHash against a comparison of all pairs, over small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from posy.llm import minhash as mh


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, percent):
    """{(doc_id, n_shingles, component_id, kept)} from all pairs."""
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_coordinates_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    for shared, apart in ((80, 10), (400, 300), (5, 5)):
        h = rng.integers(0, 2**63, shared + 2 * apart).astype(np.uint64)
        both = np.concatenate((h[: shared + apart], h[:shared], h[shared + apart :]))
        a, b = mh.signatures(both, np.array([0, shared + apart]), 4000)
        assert abs((a == b).mean() - shared / (shared + 2 * apart)) < 0.05


def test_permutations_give_no_number_twice():
    x = np.arange(1 << 20, dtype=np.uint32) * np.uint32(4099)
    for permute in (mh._scatter, mh._order):
        assert len(np.unique(permute(x.copy()))) == len(x)


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_rows_that_share_a_band(size):
    rng = random.Random(size)
    rows = sorted((rng.randrange(40), rng.randrange(1000)) for _ in range(60))
    batches = [pa.RecordBatch.from_pylist([{"band": a, "node": b} for a, b in rows[i : i + size]]) for i in range(0, 60, size)]
    got = [(r["band"], r["node"]) for b in mh._met(iter(batches)) for r in b.to_pylist()]
    held = [a for a, _ in rows]
    assert got == [r for k, r in enumerate(rows) if held.count(r[0]) > 1 or k in (0, 59)]
    assert not list(mh._met(iter([])))


@pytest.mark.parametrize("block", [40, 1 << 18])
def test_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(mh, "BLOCK_SHINGLES", block)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two\n", "é ß", "É ß", "one two three"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 10, 40, 120]))]
        for _ in range(rng.choice([1, 2, 6, 30])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[20:40]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, band string, root int")
    got = mh.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows, 2, 80)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "d e f"), (7, "d e f"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, mh.near_duplicates(docs, shingle_words=2).collect()), key=str)
    assert got == sorted(
        [(None, 2, None, True)] * 2 + [(5, 2, 5, True)] * 3 + [(7, 2, 5, False), (9, 0, 9, True)], key=str
    )
    assert mh.near_duplicates(docs.limit(0)).count() == 0
