"""Stored tables: interrupted and empty writes, many changes; and fits that must converge."""

import time

import numpy as np

from posy.operators.scoring import merged_predictions
from posy.operators.segments import kmeans
from posy.sources.store import COMPACT_AFTER, SHUFFLE_CLEANUP, cut_lineage, merge_stored, read_stored, write_stored


def test_runs(spark, tmp_path):
    path, keys = str(tmp_path / "table"), ["k"]
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string, w long")
    (tmp_path / "table" / "000000000000.whole.k.interrupted").mkdir(parents=True)
    assert read_stored(spark, path) is None
    write_stored(rows(), path, keys)
    assert read_stored(spark, path).count() == 0
    want = {}
    for i in range(COMPACT_AFTER + 4):
        merge_stored(rows((i % 5, None if i % 3 else f"v{i}", i), (100 + i, "x", None)), path, keys)
        want |= {i % 5: (None if i % 3 else f"v{i}", i), 100 + i: ("x", None)}
    # A write that stopped half-way leaves a folder without Spark's mark.
    (tmp_path / "table" / "000000000099.whole.k.interrupted").mkdir()
    assert {r.k: (r.v, r.w) for r in read_stored(spark, path).collect()} == want


def test_kmeans_goes_on_until_it_converges(spark):
    from pyspark.ml.linalg import Vectors

    x = np.random.default_rng(0).random((300, 2))
    df = spark.createDataFrame([(str(i), Vectors.dense(v)) for i, v in enumerate(x.tolist())], ["customer", "features"])
    out, _ = kmeans(df, k=6, max_iter=1)
    group = np.array([r.segment for r in sorted(out.collect(), key=lambda r: int(r.customer))])
    centres = np.stack([x[group == g].mean(axis=0) for g in range(6)])
    assert (((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == group).all()


def test_segments_without_rules_predict_nothing(spark):
    subsets = spark.createDataFrame([("c", "0", ["a", "b"], 2), ("c", "1", ["a"], 1)], "customer string, subset_id string, items array<string>, item_size int")
    rules = spark.createDataFrame([(0, ["a"], ["z"])], "segment int, antecedent array<string>, consequent array<string>")
    segments = spark.createDataFrame([("c", 0), ("d", 1)], "customer string, segment int")
    for some, want in ((rules, {(("z",), "1"), ((), "1")}), (rules.limit(0), {((), "1")})):
        got = merged_predictions(subsets, some, segments).collect()
        assert {(tuple(r.prediction), r.subset_id) for r in got} == want


def test_shuffle_files_go_when_a_step_is_stored(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = manager.getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {name for name in names if name.startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    stored = cut_lineage(spark.range(1000).repartition(3, "id"))
    end = time.monotonic() + 20  # Spark deletes them in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
