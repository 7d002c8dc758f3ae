"""Duplicate reports and removal over small made-up tables."""

from hashlib import sha256

from pyspark.sql import functions as F

from posy.llm.exact_dedup import drop_duplicates, duplicate_report

ROWS = [(1, "a", "x"), (2, "a", "y"), (3, None, None), (4, "", "z"), (5, "a ", "x"), (6, "b" * 50_000, "x"), (7, "a", "x"), (None, "c", "x"), (8, "É", None)]
SCHEMA = "doc_id long, text string, keep_id string"


def test_report(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for keep, best in (("smallest", min), ("largest", max)):
        groups = {}
        for i, t, _ in ROWS:
            groups.setdefault(t or "", []).append(i)
        want = sorted(
            (str(i), best(g) if g != [None] else None, len(g), i == (best(g) if g != [None] else None), sha256((t or "").encode()).hexdigest())
            for i, t, _ in ROWS
            for g in [groups[t or ""]]
        )
        assert sorted((str(r[0]), *r[1:]) for r in duplicate_report(docs, keep=keep).collect()) == want


def test_texts_whose_hashes_collide_stay_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")
    out = duplicate_report(docs, content_hash=lambda text: F.length(text))
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in out.collect()) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]


def test_drop_keeps_whole_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = drop_duplicates(docs)
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} == {r for r in ROWS if r[0] not in (2, 4, 7)}
    assert drop_duplicates(docs.limit(0)).count() == 0
