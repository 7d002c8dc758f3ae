"""Benchmark matches against a brute-force search over small made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from posy.llm.decontamination import benchmark_matches, hit_words, is_contaminated
from posy.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == w[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    for n in (1, 7, 300):
        text = rng.integers(0, 4, n)
        for size in (1, 2, 5):
            patterns = np.unique(rng.integers(1, 6, (40, size)), axis=0)
            at, which = FMIndex(text).search(patterns)
            want = {(i, p) for p, w in enumerate(patterns) for i in range(n - size + 1) if (text[i : i + size] == w).all()}
            assert set(zip(at.tolist(), which.tolist(), strict=True)) == want


def test_matches_equal_brute_force(spark):
    rng = random.Random(1)
    say = lambda n, k=12: " ".join(rng.choice("abcdefghijklmnopqrst"[:k]) for _ in range(n))
    items = [(i, say(rng.randint(1, 30), 20)) for i in range(20)] + [(None, say(9)), (90, ""), (91, None), (3, "E f-G")]
    docs = [None, "", " ,. ", "a", "É a é"] + [say(rng.randint(1, 60)) for _ in range(40)]
    docs += [f"{say(5)} {t.upper()}. {say(5)}" for _, t in items if t] + [" ".join(["a"] * 3000)]
    d = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("matches", F.lit("same name"))
    b = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items, 5) for i, t in enumerate(docs)}
    for limit in (1 << 20, 200):  # one pass, and several
        out = benchmark_matches(d, b, window=5, benchmark_bytes=limit)
        m = out["matches"]
        rows = out.select("doc_id", m["n_words"], hit_words(m), m["items"]).collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in rows} == want


def test_empty_tables_and_threshold(spark):
    d = spark.createDataFrame([(1, "a b c d " * 5), (2, "x " * 59 + "a b c"), (3, "x " * 57 + "a b c")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    out = benchmark_matches(d, b)
    assert {r[0]: r[1] for r in out.select("doc_id", is_contaminated(out["matches"])).collect()} == {1: True, 2: False, 3: True}
    none = benchmark_matches(d, b.limit(0))
    assert none.filter(hit_words(none["matches"]) > 0).count() == 0
    assert benchmark_matches(d.limit(0), b).count() == 0
