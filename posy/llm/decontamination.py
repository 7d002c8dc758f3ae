"""Find benchmark passages in training documents.

Each task indexes its documents shard by shard with an FM-index over words
and searches it backwards for every window of the benchmark items, so
documents are never shuffled. Words that no item holds cannot be part of a
match; the index skips them, and with them every run of benchmark words that
is shorter than the shortest window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posy.llm.fm_index import FMIndex
from posy.llm.words import ALPHANUMERIC, text_blocks, word_hashes

WINDOW = 13
#: Words in one index.
SHARD_WORDS = 1 << 18
#: Benchmark text held by a task at a time; a larger benchmark is searched in several passes.
BENCHMARK_BYTES = 32 << 20

MATCHES = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class Phrases:
    """The distinct windows of some benchmark items."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        counts, words = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids = ids
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        symbols += 1
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, end in enumerate(np.cumsum(counts)):
            own = symbols[end - counts[item] : end]
            if len(own):
                size = min(window, len(own))
                by_length.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(own, size), item))
        #: Per window length: the windows, and the items of window w at items[start[w]:start[w + 1]].
        self.windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for _, parts in sorted(by_length.items()):
            item = np.concatenate([np.full(len(w), i) for w, i in parts])
            distinct, which = np.unique(np.concatenate([w for w, _ in parts]), axis=0, return_inverse=True)
            pairs = np.unique(np.stack((which.ravel(), item), 1), axis=0)
            self.windows.append((distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
        self.shortest, self.longest = min(by_length, default=0), max(by_length, default=0)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """1 and up for words of the vocabulary, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def find(self, symbols: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, int]]:
        """(word positions, window length, windows, group) of all occurrences; none spans two texts."""
        known = symbols > 0
        joined = np.concatenate(([False], known[:-1] & (text[1:] == text[:-1]))) if len(text) else known
        begins = known & ~joined
        run = np.cumsum(begins)
        keep = np.flatnonzero(known & (np.bincount(run[known], minlength=len(text) + 1)[run] >= self.shortest))
        for at in range(0, len(keep), SHARD_WORDS):  # shards overlap, so no occurrence is cut
            part = keep[at : at + SHARD_WORDS + self.longest - 1]
            place = np.arange(len(part)) + np.cumsum(begins[part])  # a 0 stands before each run
            shard = np.zeros(place[-1] + 1, np.int64)
            shard[place] = symbols[part]
            origin = np.zeros(len(shard), np.int64)
            origin[place] = part
            index = FMIndex(shard)
            for group, (windows, _, _) in enumerate(self.windows):
                position, which = index.search(windows)
                if len(position):
                    yield origin[position], windows.shape[1], which, group

    def match(self, texts: pa.Array) -> pa.Array:
        """Per text: number of words, merged spans of matched words, and ids of the items found."""
        counts, words = word_hashes(texts, ALPHANUMERIC)
        text = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        edge = np.zeros(len(words) + 1, np.int64)
        items: list[set[int]] = [set() for _ in counts]
        for position, size, which, group in self.find(self.symbols(words), text):
            np.add.at(edge, position, 1)
            np.add.at(edge, position + size, -1)
            _, start, item = self.windows[group]
            for t, w in np.unique(np.stack((text[position], which), 1), axis=0):
                items[t].update(item[start[w] : start[w + 1]].tolist())
        hit = np.cumsum(edge[:-1]) > 0
        joined = np.concatenate(([False], hit[:-1] & (text[1:] == text[:-1]))) if len(text) else hit
        begin = np.flatnonzero(hit & ~joined)
        end = np.flatnonzero(hit & ~np.concatenate((joined[1:] & hit[1:], [False]))) + 1 if len(text) else begin
        spans: list[list[dict[str, int]]] = [[] for _ in counts]
        for b, e, t in zip(begin.tolist(), end.tolist(), text[begin].tolist(), strict=True):
            spans[t].append({"start": b - int(first[t]), "end": e - int(first[t])})
        found = [sorted({self.ids[i] for i in own if self.ids[i] is not None}) for own in items]
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                pa.array(found, pa.list_(pa.string())),
            ],
            ["n_words", "spans", "items"],
        )


def _matcher(ids: list[str | None], texts: list[str | None], window: int):
    @F.arrow_udf(MATCHES)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = Phrases(ids, texts, window)
        for batch in batches:
            yield pa.concat_arrays([phrases.match(block) for block in text_blocks(batch)] or [phrases.match(batch)])

    return match


def _merge_spans(spans: Column) -> Column:
    """Spans in order, overlapping and touching ones joined."""
    span = "struct<start:bigint,end:bigint>"

    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (s["start"] <= last["end"])
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(s))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{span}>"), add)


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    into: str = "matches",
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """``documents`` with a column ``into``: what each holds of the benchmark.

    A word is a run of ASCII letters and digits (A-Z as a-z) and non-ASCII
    characters. A document matches an item where ``window`` consecutive words
    of the item occur; an item of fewer words must occur whole. ``into`` is a
    struct of n_words, spans (merged ranges of word numbers, from 0, end
    excluded) and items (ids as text, sorted).

    A null or empty text has no words and no match; neither has an empty
    benchmark. An item without words matches nothing; an item without an id
    marks words but is not listed. Repeated items count once per id. Other
    columns pass through; one named like ``into`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = int(size // benchmark_bytes) + 1
    found = []
    for k in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64(F.col(item_text)), F.lit(passes)) == k)
        rows = part.select(F.col(item_id).cast("string"), item_text).collect()
        found.append(_matcher([r[0] for r in rows], [r[1] for r in rows], window)(F.col(text)))
    if passes == 1:
        return documents.withColumn(into, found[0])
    parts = documents.withColumn(into, F.array(*found))
    every = parts[into]
    return parts.withColumn(
        into,
        F.struct(
            every[0]["n_words"].alias("n_words"),
            _merge_spans(F.flatten(every["spans"])).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(every["items"]))).alias("items"),
        ),
    )


def hit_words(matches: Column) -> Column:
    """Number of words inside the matched spans."""
    return F.aggregate(matches["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(matches: Column, least_share: float = 0.05) -> Column:
    """Whether matched words make up at least ``least_share`` of the text."""
    hit = hit_words(matches)
    return (hit > 0) & (hit >= F.lit(least_share) * matches["n_words"])
