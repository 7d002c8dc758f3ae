"""Select documents that resemble a labelled target by importance resampling.

After Xie et al., "Data Selection for Language Models via Importance
Resampling" (NeurIPS 2023): two generative models over hashed n-grams, one of
target texts and one of all texts, give each document the weight p/q, and
documents are drawn without replacement in proportion to it. Adding Gumbel
noise to the log weights and keeping the k largest makes that draw.

The n-grams run over the *form* of words (case, digits, length, punctuation,
repetition), not the words themselves: quality is a matter of form here, and
forms are few enough to be estimated from a small target in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.llm.words import FORM, NON_SPACE, mix, text_blocks, word_hashes
from posy.sources.store import cut_lineage

#: Hash buckets of the models, as a power of two.
BUCKET_BITS = 14
#: About so many labelled target documents are used, drawn by a hash of their ids.
TARGET_DOCUMENTS = 20_000
#: Occurrences that a bucket is credited with in the target, over and above those seen.
PRIOR_COUNT = 10.0
#: As many documents are drawn as have at least this log weight.
LEAST_LOG_WEIGHT = -3.0
#: A phrase counts as repeated if it began up to so many words earlier.
REPEAT_DISTANCE = 12


def form_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word form and pair of neighbouring forms."""
    counts, words = word_hashes(texts, NON_SPACE)
    row = np.repeat(np.arange(len(counts)), counts)
    form = word_hashes(texts, NON_SPACE, FORM)[1].copy()
    same_text = [row[k:] == row[: max(len(row) - k, 0)] for k in range(REPEAT_DISTANCE + 1)]
    pair = np.zeros(len(words), np.uint64)
    pair[1:] = mix(words[:-1] * np.uint64(3) + words[1:])
    for k in range(2, REPEAT_DISTANCE + 1):
        form[k:][(pair[k:] == pair[: max(len(pair) - k, 0)]) & same_text[k]] = np.uint64(1)
    form[1:][(words[1:] == words[:-1]) & same_text[1]] = np.uint64(2)
    pairs = mix(mix(form[:-1] * np.uint64(5) + form[1:]))[same_text[1]]
    grams = np.concatenate((mix(form), pairs))
    return np.concatenate((row, row[1:][same_text[1]])), (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket: its n-grams in all rows of the task and in those of the target."""
    every, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        at = 0
        in_target = np.asarray(batch["in_target"].to_numpy(zero_copy_only=False), bool)
        for block in text_blocks(batch["text"]):
            row, gram = form_ngrams(block)
            every += np.bincount(gram, minlength=len(every))
            target += np.bincount(gram[in_target[at : at + len(block)][row]], minlength=len(target))
            at += len(block)
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "every": every[seen], "target": target[seen]})


def _weigher(log_ratio: np.ndarray):
    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [np.empty(0)]
            for block in text_blocks(batch):
                row, gram = form_ngrams(block)
                out.append(np.bincount(row, log_ratio[gram], len(block)))
            yield pa.array(np.concatenate(out), pa.float64())

    return weigh


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The k-th largest value of a column without nulls, found by counting in ever finer bins."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return float("inf")
    v = F.col(column)
    while low < high:
        width = (high - low) / bins
        inside = values.filter((v >= low) & (v <= high))
        number = F.least(F.floor((v - F.lit(low)) / F.lit(width)), F.lit(bins - 1)) if width else F.lit(0)
        rows = inside.groupBy(number.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"))
        for r in sorted(rows.collect(), key=lambda r: -r["bin"]):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
        else:
            return low
    return low


def resample(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    target_documents: int = TARGET_DOCUMENTS,
    least_log_weight: float = LEAST_LOG_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with log_weight, draw (log weight plus noise) and kept.

    The target are the documents whose ``label`` is 1 in ``labels``
    (``doc_id``, ``label``); up to about ``target_documents`` of them, drawn
    by id, fit its model. The model of all texts counts every document. The
    number drawn is the number of documents whose log weight is at least
    ``least_log_weight``.

    A text without words has log weight 0. Documents that share an id share
    the noise; without target documents all weights are equal and all
    documents are kept. Columns named like the added ones are replaced.
    """
    good = labels.filter((F.col(label) == 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"))
    share = target_documents / max(good.count(), 1)
    place = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1_000_000))
    target = good.filter(place < share * 1_000_000).distinct().withColumn("in_target", F.lit(True))
    counts = (
        documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
        .join(F.broadcast(target), "_id", "left")  # bounded by target_documents
        .select("text", F.coalesce("in_target", F.lit(False)).alias("in_target"))
        .mapInArrow(_count_ngrams, "bucket long, every long, target long")
        .groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect()  # one row for each bucket
    )
    every, in_target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for bucket, n, t in counts:
        every[bucket], in_target[bucket] = n, t
    expected = every * (in_target.sum() / max(every.sum(), 1))
    log_ratio = np.log((in_target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    log_weight = _weigher(log_ratio)(F.col(text))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), F.col(doc_id)), 12) + 0.5) / float(1 << 52)
    noise = -F.log(-F.log(uniform))
    drawn = cut_lineage(documents.select(log_weight.alias("log_weight"), noise.alias("noise")))
    drawn = drawn.select("log_weight", (F.col("log_weight") + F.col("noise")).alias("draw"))
    k = drawn.filter(F.col("log_weight") >= least_log_weight).count()
    least = kth_largest(drawn, "draw", k)
    return (
        documents.withColumn("log_weight", log_weight)
        .withColumn("draw", F.col("log_weight") + noise)
        .withColumn("kept", F.col("draw") >= F.lit(least))
    )
