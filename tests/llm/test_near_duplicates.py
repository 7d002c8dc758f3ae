"""Near-duplicate groups against a comparison of all pairs, over small made-up texts."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from posy.llm import near_duplicates as nd


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, least):
    sets = {i: shingle_set(t, size) for i, t in rows}
    near = {i: {j for j, b in sets.items() if j != i and a and b and len(a & b) >= least * len(a | b)} for i, a in sets.items()}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(sets[i]), min(seen), len(near[i]))
    return out


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for least in (Fraction(9, 10), Fraction(4, 5)):
        for n in [*range(2, 40), 75, 300, 2000]:
            for _ in range(20):
                a = rng.integers(0, 2**63, n).astype(np.uint64)
                lost = int(rng.integers(0, n))
                b = a[lost:] if rng.random() < 0.5 else np.concatenate((a[lost:], rng.integers(0, 2**63, lost).astype(np.uint64)))
                shared = n - lost
                if shared < least * (n + len(b) - shared) or not lost:
                    lost = int(n - n * least) if len(b) < n else int(n * (1 - least) / (1 + least))
                    b = a[lost:] if len(b) < n else np.concatenate((a[lost:], rng.integers(0, 2**63, lost).astype(np.uint64)))
                if not lost:
                    continue
                h = np.concatenate((a, b))
                row, s = nd.set_signatures(np.repeat([0, 1], [len(a), len(b)]), h, 2, least)
                assert set(s[row == 0]) & set(s[row == 1]), (n, lost)


@pytest.mark.parametrize(("least", "small", "large"), [("0.9", 5000, 5200), ("0.8", 600, 700), ("0.8", 200_000, 230_000)])
def test_similar_sets_share_a_signature_when_signed_apart(least, small, large):
    h = np.random.default_rng(6).integers(0, 2**63, large).astype(np.uint64)
    signed = [set(nd.set_signatures(np.zeros(n, np.int64), h[:n], 1, Fraction(least))[1]) for n in (small, large)]
    assert signed[0] & signed[1]


@pytest.mark.parametrize("least", ["0.5", "0.8", "0.9", "1"])
def test_bands_do_not_depend_on_the_largest_set(least):
    whole = nd.Bands(Fraction(least), 3000)
    for largest in range(1, 3000, 7):
        bands = nd.Bands(Fraction(least), largest)
        n = len(bands.differences)
        assert bands.first.tolist() == whole.first[: n + 1].tolist()
        assert bands.differences.tolist() == whole.differences[:n].tolist()


@pytest.mark.parametrize(("size", "least", "block"), [(3, 0.9, 1 << 12), (5, 0.8, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, least, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(nd, "BLOCK_SKETCHES", 4 * block)
    rng = random.Random(size)
    texts = [None, "", " \n", "a", "A", "a b", "a b ", "x " * 5000]
    for length in (12, 30, 60, 200):
        for _ in range(3):
            family = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(length)]]
            for _ in range(14):  # each changes an earlier one a little
                words = list(rng.choice(family))
                for _ in range(rng.randint(0, max(1, length // 40))):
                    words[rng.randrange(len(words))] = str(rng.randint(0, 99))
                family.append(words[rng.randint(0, 1) :])
            texts += [" ".join(w) for w in family]
    rng.shuffle(texts)
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id long, text string").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicate_groups(docs, shingle_words=size, similarity=least).collect()}
    assert got.pop(None) == (1, None, 0)
    assert got == expected(list(enumerate(texts)), size, Fraction(str(least)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(docs).count() == 0
