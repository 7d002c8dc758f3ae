"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Blocks of rows are compared with blocks of anchors. Each task passes on only
what can still be among the first of the whole table, as pairs keyed by
(anchor, descending score, id). One shuffle sorts the keys, and a single pass
over them meets each anchor's positives and negatives from the best score
down: a positive opens a window, in which the next negatives are its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

POSITIVES = NEGATIVES = 5
#: A negative scores at least this share of its positive.
LEAST_SHARE = 0.8
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Rows and anchors that a task compares, and scores that it holds at a time.
BLOCK_ROWS, BLOCK_ANCHORS, BLOCK_SCORES = 1 << 17, 1 << 13, 1 << 21


def _matrix(vectors: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    return vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact in the smallest type that holds every partial sum."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(a.shape[1], 1)
    if bound < 1 << 53:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return a.astype(kind) @ b.T.astype(kind)
    return np.clip(a.astype(object) @ b.T.astype(object), -(1 << 62), 1 << 62).astype(np.int64)


def _score_blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor numbers, row numbers, scores) of all pairs of vectors of equal length, some anchors at a time."""
    theirs, own = (t["vector"].combine_chunks() for t in (anchors, rows))
    a_size, size = (v.value_lengths().to_numpy(zero_copy_only=False) for v in (theirs, own))
    for length in np.unique(a_size):
        mine, others = np.flatnonzero(a_size == length), np.flatnonzero(size == length)
        if not len(others):
            continue
        table = _matrix(own, others)
        step = max(BLOCK_SCORES // len(others), 1)
        for at in range(0, len(mine), step):
            some = mine[at : at + step]
            yield some, others, _products(_matrix(theirs, some), table)


def _pairs(anchors: pa.Table, rows: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    a, r, s = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3))
    return pa.table({
        "anchor": anchors["id"].take(pa.array(a, pa.int64())), "score": pa.array(s.astype(np.int64)),
        "id": rows["id"].take(pa.array(r, pa.int64())),
    })


def _first_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``count`` other rows of each anchor's label in a block."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        a_label, label, a_id, ids = (t[c].to_numpy() for c in ("label", "id") for t in (anchors, rows))
        for value in np.unique(a_label):
            mine, others = np.flatnonzero(a_label == value), np.flatnonzero(label == value)
            for a, r, scores in _score_blocks(anchors.take(mine), rows.take(others)):
                a, r = mine[a], others[r]
                fits = a_id[a][:, None] != ids[r]
                if len(r) > count:
                    ranked = np.where(fits, scores, -np.inf)
                    fits &= ranked >= np.partition(ranked, -count, axis=1)[:, -count:].min(axis=1)[:, None]
                i, j = np.nonzero(fits)
                order = np.lexsort((j, -scores[i, j], i))
                i, j = i[order], j[order]
                first = np.arange(len(i)) - np.searchsorted(i, i) < count
                found.append((a[i[first]], r[j[first]], scores[i[first], j[first]]))
        return _pairs(anchors, rows, found)

    return find


def _first_negatives(count: int, share: Fraction) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``count`` rows of other labels in a block, for the window of each of an anchor's positives."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        a_label, label, a_id, ids = (t[c].to_numpy() for c in ("label", "id") for t in (anchors, rows))
        windows = [[(-(-p * share.numerator // share.denominator), p) for p in set(own) if p >= 0] for own in anchors["wanted"].to_pylist()]
        for a, r, scores in _score_blocks(anchors, rows):
            low = np.array([min((w[0] for w in windows[k]), default=1) for k in a])
            high = np.array([max((w[1] for w in windows[k]), default=0) for k in a])
            fits = (scores >= low[:, None]) & (scores <= high[:, None]) & (a_label[a][:, None] != label[r]) & (a_id[a][:, None] != ids[r])
            i, j = np.nonzero(fits)
            down = -scores[i, j].astype(np.int64)
            order = np.lexsort((j, down, i))
            i, j, down = i[order], j[order], down[order]
            bounds = np.searchsorted(i, np.arange(len(a) + 1))
            taken = np.zeros(len(i), bool)
            for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                for least, most in windows[a[k]]:
                    first, last = start + np.searchsorted(down[start:end], [-most, 1 - least])
                    taken[first : min(first + count, last)] = True
            found.append((a[i[taken]], r[j[taken]], -down[taken]))
        return _pairs(anchors, rows, found)

    return find


def _windows(count: int, share: Fraction) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    """Stream sorted (anchor, -score, is negative, id) keys and give each positive its next negatives."""

    def stream(keys: Iterator[tuple]) -> Iterator[tuple]:
        anchor, windows = None, []
        for (own, down, is_negative, row), _ in keys:
            if own != anchor:
                anchor, windows = own, []
            if not is_negative:
                windows.append([row, -down, 0])
                continue
            windows = [w for w in windows if w[2] < count and -down * share.denominator >= w[1] * share.numerator]
            for window in windows:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], -down

    return stream


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows with ``is_anchor``.

    A score is the inner product with the anchor of components times 256, each
    rounded down. An anchor's positives are its best ``positives`` other rows of
    the same label. For each of them the best ``negatives`` rows of other labels
    are returned that score no more than it and at least ``least_share`` of it.
    Equal scores go by the smaller id.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Vectors of different length are not compared. A row is
    never its own partner, nor are others with its id; as partners of other rows,
    rows that repeat an id count one by one. An anchor id that repeats is one
    anchor, with the smallest label. A positive with a negative score has no
    negatives.
    """
    spark = vectors.sparkSession
    share = Fraction(str(least_share))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(
        vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable)
        .select(
            F.col(vec_id).alias("id"), F.col(label).alias("label"), whole.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("place"),
        )
    )
    anchors = cut_lineage(
        rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    )
    n_blocks = max(-(-rows.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    n_parts = max(-(-anchors.count() // BLOCK_ANCHORS), 1)
    row_blocks = rows.select(
        "id", "label", "vector", F.pmod("place", F.lit(n_blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part")
    )
    pair = f"anchor {dict(rows.dtypes)['id']}, score long, id {dict(rows.dtypes)['id']}"

    def compare(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        everywhere = anchors.select(
            "*", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
        )
        return everywhere.groupBy("block", "part").cogroup(row_blocks.groupBy("block", "part")).applyInArrow(find, pair)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = cut_lineage(
        compare(anchors, _first_positives(positives)).withColumn("at", F.row_number().over(best)).filter(F.col("at") <= positives).drop("at")
    )
    wanted = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("wanted"))
    far = cut_lineage(compare(anchors.join(wanted, "id"), _first_negatives(negatives, share)))
    keyed = near.withColumn("is_negative", F.lit(False)).unionByName(far.withColumn("is_negative", F.lit(True)))
    streamed = (
        keyed.rdd.map(lambda r: ((r.anchor, -r.score, r.is_negative, r.id), None))
        .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: crc32(str(key[0]).encode()))
        .mapPartitions(_windows(negatives, share))
    )
    kind = dict(rows.dtypes)["id"]
    return spark.createDataFrame(
        streamed, f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long", verifySchema=False
    )
