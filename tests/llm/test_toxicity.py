"""Toxicity on held-out labels, and folding and exceptions on made-up texts."""

import os

from pyspark.sql import functions as F

from posy.llm.toxicity import Lexicon, fit_lexicon, fold, toxicity


def test_fold():
    assert fold("Ｍ0R0N, мoron m@r$! Élan") == " moron  moron marsi éian "


def test_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    out = toxicity(docs, fit_lexicon(docs, labels.filter(~held_out))).join(labels.filter(held_out), "doc_id")
    rows = out.groupBy("toxic").agg(F.avg((F.col("score") >= 0.3).cast("int"))).collect()
    found = {r[0]: r[1] for r in rows}
    assert found[1] > 0.9
    assert found[0] < 0.02


def test_lexicon_and_odd_rows(spark):
    lexicon = Lexicon({"bad": 5.0, "badi": 6.0}, frozenset({"badge"}), [-3.0, 2.0, 1.0])
    texts = ["so b4d", "a badge", None, "", "BAD! " * 30_000, "embad"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r.score > 0.5 for r in toxicity(docs, lexicon).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True, 5: False}
    none = fit_lexicon(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert {r.score for r in toxicity(docs, none).collect()} == {0.5}
    assert toxicity(docs.limit(0), lexicon).count() == 0


def test_learned_terms_and_phrases(spark):
    """Rare terms are kept however many others there are, and a phrase is spared where only clean texts have it."""
    toxic = [f"you rotten{'abcdefghij'[k % 10] * 3} zebraic fool w{k}" for k in range(300)]
    clean = [f"a calm day number {k}" for k in range(300)] + ["the zebraic crossing is near"] * 4
    rows = [(i, t, int(i < 300)) for i, t in enumerate(toxic + clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = fit_lexicon(docs, docs)
    folded = [(set(fold(t).split()), y) for _, t, y in rows]
    expected = set()
    for term in {w[:n] for words, _ in folded for w in words for n in range(3, 13) if n <= len(w)}:
        n = [sum(any(w.startswith(term) for w in words) for words, y in folded if y == label) for label in (0, 1)]
        if n[1] >= 3 and (n[1] + 0.5) / 301 >= 20.0855369 * (n[0] + 0.5) / 305:
            expected.add(term)
    assert set(lexicon.weights) == expected and "rottenaaa" in expected
    assert "zebraic crossing" in lexicon.exceptions and "zebraic" not in lexicon.exceptions
