"""All stages of the corpus pipeline on a small made-up table with odd rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, epoch string, size string, kept string, taken string"


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    passage, long = text(40), text(3000)
    texts = [text(60) for _ in range(60)]
    near = texts[0].replace(texts[0].split()[30], "other", 1)
    texts += [texts[5], texts[5], near, passage + " " + text(20), None, "", " \n", long, "x"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0, "w", "e", "s", "k", "t") for i, t in enumerate(texts)]
    rows.append((None, text(50), None, None, None, None, None, None, None, None))

    def write(rows):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/{len(rows)}/documents.parquet")
        spark.createDataFrame([(i, 1) for i in range(0, 60, 3)], "doc_id long, quality int").write.parquet(f"{tmp_path}/{len(rows)}/labels.parquet")
        spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/{len(rows)}/benchmark.parquet")
        return f"{tmp_path}/{len(rows)}"

    return texts, write(rows), write([])


def test_stages(spark, tables):
    texts, root, empty = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    without = {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        without[name] = {r.doc_id for r in docs.collect()}
    every = {*range(len(texts)), None}
    assert every - without["exact dedup"] == {60, 61, 65}  # of the empty texts one stays
    assert without["exact dedup"] - without["n-gram Jaccard join"] == {62}
    assert without["n-gram Jaccard join"] - without["benchmark decontamination"] == {63}
    assert {r.size for r in docs.collect()} == {"s", None}

    mix = corpus_pipeline.run(spark, root)
    assert mix.columns == [c for c in columns if c not in ("epoch", "words")] + ["epoch", "words"]
    rows = mix.collect()
    assert rows
    for r in rows:
        assert 1 <= r.words <= len(r.text.split())
        assert (r["size"], r.kept, r.taken) == (("s", "k", "t") if r.doc_id is not None else (None, None, None))
    assert corpus_pipeline.run(spark, empty).count() == 0
