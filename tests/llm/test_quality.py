"""Importance resampling: held-out labels, the exact k-th value, and odd rows."""

import os
import random

from pyspark.sql import functions as F

from posy.llm.quality import kth_largest, resample


def test_kth_largest(spark):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) for _ in range(500)] + [0.25] * 300 + [1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 600, 801):
        assert kth_largest(df, "v", k, bins=10) == sorted(values, reverse=True)[k - 1]


def test_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = resample(docs, labels.filter(~held_out)).join(labels.filter(held_out), "doc_id")
    kept = {r[0]: r[1] for r in out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.05


def test_odd_rows(spark):
    rows = [(1, None, "k"), (2, "", "k"), (None, "a b c", "k"), (3, "a b c " * 4000, None), (3, "a", "k"), (3, "a", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (9, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        out = resample(docs, some)
        assert out.columns == ["doc_id", "text", "kept", "log_weight", "draw"]
        assert [r.log_weight for r in out.filter("text is null or text = ''").collect()] == [0.0, 0.0]
        assert out.count() == len(rows)
    assert resample(docs.limit(0), labels).count() == 0
