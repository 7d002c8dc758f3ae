"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik,
"Efficient Exact Set-Similarity Joins", VLDB 2006). Sets of similar size that
reach the similarity differ in at most k shingles. The shingle domain is cut
into parts, so some part holds few of the differences, and that part into
smaller ones, some of which hold none: for some choice of the smaller parts
both sets have the same content, and with it the same signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.llm.words import NON_SPACE, mix, shingles, text_blocks, word_hashes
from posy.operators.catalog import connected_components
from posy.sources.store import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles and documents that are compared with each other in one task.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 18, 1 << 12
#: Documents whose sketches are compared with each other in one task.
BLOCK_SKETCHES = 1 << 15
#: Up to so many rows of (id, group) are sent to the documents; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

SKETCH = "n_shingles long, set_a long, set_b long, parity binary"


class Bands:
    """Ranges of set sizes, and for each the cut of the domain that its signatures use.

    The smaller set of a similar pair lies in the band of the larger one or
    in the one below.
    """

    def __init__(self, similarity: Fraction, largest: int) -> None:
        end = lambda at: max(at, int(at / similarity**2)) + 1
        self.first = [1]
        while self.first[-1] <= largest:
            self.first.append(end(self.first[-1]))
        self.first = np.array([*self.first, end(self.first[-1])])
        limit = [int(2 * (1 - similarity) / (1 + similarity) * (b - 1)) for b in self.first[1:]]
        self.differences = np.array(limit)
        self.joins_next = np.array([-(-b * similarity.numerator // similarity.denominator) for b in self.first[1:].tolist()])

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, sizes, side="right") - 1


@cache
def _cut(differences: int) -> tuple[int, int, int]:
    """(parts, smaller parts in each, how many of those may differ) for sets with that many differences."""
    if differences <= 2:
        return 1, 2 * differences + 1, differences
    return differences // 2 + 1 + differences // 8, 3, 1


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each text, in order of row and hash."""
    row, h = shingles(*word_hashes(texts, NON_SPACE), size)
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    if len(row):
        new = np.concatenate(([True], (row[1:] != row[:-1]) | (h[1:] != h[:-1])))
        row, h = row[new], h[new]
    return row, h


def _signatures(row: np.ndarray, h: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of sets; ``band`` gives the band that each row's signatures are made for, or -1."""
    rows, values = [], []
    for differences in np.unique(bands.differences[band[band >= 0]]).tolist():
        if not differences:
            continue  # only equal sets are similar
        parts, smaller, may_differ = _cut(differences)
        own = (band >= 0) & (bands.differences[band] == differences)
        number = np.cumsum(own) - 1
        mine = own[row]
        element = mix(h[mine] + np.uint64(0x5851F42D4C957F2D))
        part = (element >> np.uint64(40)).astype(np.int64) * parts >> 24
        piece = (element & np.uint64(0xFFFFFF)).astype(np.int64) * smaller >> 24
        cell = (number[row[mine]] * parts + part) * smaller + piece
        n = int(own.sum()) * parts * smaller
        low, high = element & np.uint64(0xFFFFFFFF), element >> np.uint64(32)
        low, high = (np.bincount(cell, x.astype(float), n).astype(np.uint64).reshape(-1, parts, smaller) for x in (low, high))
        held = np.bincount(cell, minlength=n).reshape(-1, parts, smaller)
        chosen = [list(c) for c in combinations(range(smaller), smaller - may_differ)]
        held = np.stack([held[:, :, c].sum(axis=2) for c in chosen], axis=2)
        salt = np.arange(parts * len(chosen), dtype=np.uint64).reshape(parts, -1) + np.uint64(differences << 32)
        value = np.stack([mix(low[:, :, c].sum(axis=2) + mix(high[:, :, c].sum(axis=2))) for c in chosen], axis=2)
        value = mix(value + mix(salt))
        # Signatures of few shingles match by accident. Of similar sets, at least ``sure`` parts match, so each
        # set can leave out what is thinner than a limit that all but ``sure - 1`` of its parts reach throughout.
        sure = parts - differences // (may_differ + 1)
        there = held >= np.sort(held.min(axis=2), axis=1)[:, sure - 1, None, None]
        rows.append(np.broadcast_to(np.flatnonzero(own)[:, None, None], value.shape)[there])
        values.append(value[there])
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(rows), np.concatenate(values)


def set_signatures(row: np.ndarray, h: np.ndarray, n: int, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) for all of n sets, in order of row."""
    sizes = np.bincount(row, minlength=n)
    bands = Bands(similarity, int(sizes.max(initial=1)))
    band = np.where(sizes > 0, bands.of(sizes), -1)
    above = np.where((band >= 0) & (sizes >= bands.joins_next[band]), band + 1, -1)
    above[above >= len(bands.differences)] = -1
    parts = [_signatures(row, h, b, bands) for b in (band, above)]
    rows, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]


def _set_hashes(row: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set."""
    first = np.searchsorted(row, np.arange(n))
    total = [np.concatenate(([np.uint64(0)], np.cumsum(mix(h + np.uint64(salt)), dtype=np.uint64))) for salt in (1, 2)]
    last = np.append(first[1:], len(row))
    return tuple(mix(t[last] - t[first]).view(np.int64) for t in total)


def _parities(row: np.ndarray, h: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Per set a field of bits, at least as many as shingles, that each shingle flips one of.

    Sets that differ in k shingles differ in at most k bits. A field is folded to half its size by xor of its halves.
    """
    bits = 1 << np.ceil(np.log2(np.maximum(counts, 64))).astype(np.int64)
    start = np.concatenate(([0], np.cumsum(bits)))
    at = start[row] + (mix(h) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    field = np.packbits(np.bincount(at, minlength=start[-1]).astype(np.uint8) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(field)])


def _sketcher(size: int):
    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for block in text_blocks(batch):
                row, h = distinct_shingles(block, size)
                counts = np.bincount(row, minlength=len(block))
                a, b = _set_hashes(row, h, len(block))
                out.append(pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(a, mask=counts == 0), pa.array(b, mask=counts == 0), _parities(row, h, counts)],
                    ["n_shingles", "set_a", "set_b", "parity"],
                ))
            yield pa.concat_arrays(out) if out else pa.array([], _ARROW_SKETCH)

    return sketch


_ARROW_SKETCH = pa.struct({"n_shingles": pa.int64(), "set_a": pa.int64(), "set_b": pa.int64(), "parity": pa.binary()})
_ARROW_SIGNED = pa.struct({"set_a": pa.int64(), "signatures": pa.list_(pa.int64())})


def _signer(size: int, similarity: Fraction):
    @F.arrow_udf("set_a long, signatures array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for block in text_blocks(batch):
                row, h = distinct_shingles(block, size)
                rows, values = set_signatures(row, h, len(block), similarity)
                bounds = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
                out.append(pa.StructArray.from_arrays(
                    [pa.array(_set_hashes(row, h, len(block))[0]), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))],
                    ["set_a", "signatures"],
                ))
            yield pa.concat_arrays(out) if out else pa.array([], _ARROW_SIGNED)

    return sign


def _join(root: np.ndarray, members: np.ndarray) -> None:
    """Give the clusters of all members the smallest of their roots."""
    found = np.unique(root[members])
    if len(found) > 1:
        root[np.isin(root, found)] = found[0]


def _refiner(similarity: Fraction):
    """Join sets of a family whose sizes and parities do not rule out that they are similar."""
    share = (1 - similarity) / (1 + similarity)

    def refine(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        n, root = table["n"].to_numpy(), np.arange(table.num_rows)
        parities = [np.frombuffer(p, np.uint64) for p in table["parity"].to_pylist()]
        width = np.array([len(p) for p in parities])
        fields = {int(w): np.stack([parities[i] for i in np.flatnonzero(width == w)]) for w in np.unique(width)}
        first = {w: int(np.searchsorted(width, w)) for w in fields}  # sizes rise, and widths with them
        for w, field in fields.items():
            for wider in (w, 2 * w):
                if wider not in fields:
                    continue
                others = fields[wider] if wider == w else fields[wider][:, :w] ^ fields[wider][:, w:]
                sizes = n[first[wider] : first[wider] + len(others)]
                top = np.searchsorted(sizes, (n[first[w] : first[w] + len(field)] * similarity.denominator) // similarity.numerator, side="right")
                for k, own in enumerate(field):
                    low, i = (k + 1 if wider == w else 0), first[w] + k
                    apart = low + np.flatnonzero(root[first[wider] + low : first[wider] + top[k]] != root[i])
                    if len(apart):
                        differ = np.bitwise_count(others[apart] ^ own).sum(axis=1, dtype=np.int64)
                        near = apart[differ * share.denominator <= share.numerator * (sizes[apart] + n[i])]
                        _join(root, np.append(near + first[wider], i))
        return pa.table({"src": table["node"].take(pa.array(root)), "dst": table["node"]})

    return refine


def _linker(size: int, similarity: Fraction):
    """Compare all documents of a group: per document its links and a linked document that the whole cluster shares."""

    def link(table: pa.Table) -> pa.Table:
        texts = pa.chunked_array(table["text"]).combine_chunks() if table.num_rows else pa.array([], pa.string())
        n = table.num_rows
        row, h = distinct_shingles(texts, size)
        sizes = np.bincount(row, minlength=n)
        element = np.unique(h, return_inverse=True)[1]
        order = np.argsort(element, kind="stable")
        holders, start = row[order], np.searchsorted(element[order], np.arange(len(h) + 1))
        bound = np.searchsorted(row, np.arange(n + 1))
        copies = table["n_docs"].to_numpy()
        block = table["block"].to_numpy()
        one_block = table["block_a"][0].as_py() == table["block_b"][0].as_py()
        links, root = np.zeros(n, np.int64), np.arange(n)
        for i in range(n):
            own = element[bound[i] : bound[i + 1]]
            lengths = start[own + 1] - start[own]
            at = np.repeat(start[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[at], minlength=n)
            near = similarity.denominator * shared >= similarity.numerator * (sizes + sizes[i] - shared)
            near[i] = False
            if not one_block:
                near &= block != block[i]
            links[i] = copies[near].sum()
            _join(root, np.append(np.flatnonzero(near), i))
        return pa.table({"node": table["node"], "root": table["node"].take(pa.array(root)), "links": pa.array(links)})

    return link


def _star_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, head, set_a): the first set of each signature with each other set, in a task's sorted rows.

    The task's first and last signature may go on in other tasks. Their rows name the signature, all others have null.
    """
    opening = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, sets = batch["signature"].to_numpy(), batch["set_a"].to_numpy()
        begins = np.append(True, signature[1:] != signature[:-1])
        head = sets[np.maximum.accumulate(np.where(begins, np.arange(len(sets)), 0))]
        if last is None:
            opening = signature[0]
        elif last[0] == signature[0]:
            head[signature == last[0]] = last[1]
        last = signature[-1], head[-1]
        is_open = signature == opening
        told = is_open | (head != sets)
        yield pa.RecordBatch.from_pydict(
            {"signature": pa.array(signature[told], mask=~is_open[told]), "head": head[told], "set_a": sets[told]}
        )
    if last is not None:
        yield pa.RecordBatch.from_pydict({"signature": [last[0]], "head": [last[1]], "set_a": [last[1]]})


def _candidate_groups(documents: DataFrame, text: str, size: int, similarity: Fraction) -> DataFrame:
    """(family, set_a): for each signature, its smallest set names a family that holds all sets of the signature.

    A set can be in several families. Sets that share a signature have one in
    common. Signatures are dealt out by range of signature and set, so one
    that very many sets share is spread over several tasks.
    """
    signed = cut_lineage(documents.select(_signer(size, similarity)(F.col(text)).alias("s")).select("s.*").filter(F.size("signatures") > 0))
    members = signed.select(F.explode("signatures").alias("signature"), "set_a")
    stars = cut_lineage(
        members.repartitionByRange("signature", "set_a").sortWithinPartitions("signature", "set_a")
        .mapInArrow(_star_sorted, "signature long, head long, set_a long")
    )
    parts = stars.filter(F.col("signature").isNotNull())
    across = parts.join(parts.groupBy("signature").agg(F.min("head").alias("family")), "signature").select("family", "set_a")
    within = stars.filter(F.col("signature").isNull()).select(F.col("head").alias("family"), "set_a")
    linked = within.unionByName(across).filter(F.col("family") != F.col("set_a")).distinct()
    linked = cut_lineage(linked)
    return linked.unionByName(linked.select("family", F.col("family").alias("set_a")).distinct())


def _in_blocks(families: DataFrame, blocks) -> DataFrame:
    """``families`` with each row once for every pair of its family's blocks that holds its own block."""
    counted = families.groupBy("family").agg(blocks.alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        families.join(counted, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", other)
        .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")}).drop("other", "blocks")
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``documents``.

    Words are runs of characters other than ASCII white space, A-Z as a-z. A
    text of fewer words than a shingle is one shingle. Documents are linked
    when the Jaccard similarity of their shingle sets is ``similarity`` or
    more; ``n_links`` counts a document's links, ``component_id`` is the
    smallest id reachable over links, its own included.

    Copies (equal sets) are merged first and count as links. Sets that share
    signatures form families. Thin signatures also match by accident, so small
    sketches split the families first, never parting similar sets. Within what
    is left all sets are compared, in blocks of bounded size: a family of many
    blocks is compared one pair of blocks a task. No pair is emitted.

    A text without words has no links. A row without an id has a null
    component and no links, and links nobody. Rows that repeat an id count as
    copies.
    """
    limit = Fraction(str(similarity))
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = docs.filter(F.col("doc_id").isNotNull())
    sketched = cut_lineage(docs.select("doc_id", _sketcher(shingle_words)(F.col("text")).alias("s")).select("doc_id", "s.*"))
    sets = cut_lineage(
        sketched.filter(F.col("doc_id").isNotNull() & F.col("set_a").isNotNull())
        .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_docs"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))
    )
    node = dict(sets.dtypes)["node"]
    loose = sets.join(_candidate_groups(known, "text", shingle_words, limit), "set_a").select("node", "n", "parity", "family")
    edges = (
        _in_blocks(cut_lineage(loose), F.ceil(F.count(F.lit(1)) / BLOCK_SKETCHES))
        .groupBy("family", "block_a", "block_b").applyInArrow(_refiner(limit), f"src {node}, dst {node}")
    )
    refined = connected_components(edges).select("node", F.col("component").alias("family"))
    families = cut_lineage(sets.select("node", "n_docs", "n").join(refined, "node"))
    placed = _in_blocks(
        families, F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS))
    ).drop("n")
    if families.count() <= BROADCAST_ROWS:
        placed = F.broadcast(placed)
    compared = (
        known.withColumnRenamed("doc_id", "node").join(placed, "node")
        .groupBy("family", "block_a", "block_b")
        .applyInArrow(_linker(shingle_words, limit), f"node {node}, root {node}, links long")
    )
    compared = cut_lineage(compared)
    clusters = connected_components(compared.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    of_set = sets.join(links, "node", "left").join(clusters, "node", "left").select(
        "set_a", "set_b",
        F.coalesce("component", "node").alias("component"),
        (F.col("n_docs") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    has_id = F.col("doc_id").isNotNull()
    return sketched.join(of_set, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(has_id, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(has_id, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``documents`` without those that reach a smaller id over links of :func:`near_duplicate_groups`.

    Rows without an id or without words stay. Rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(documents, doc_id=doc_id, text=text, shingle_words=shingle_words, similarity=similarity)
    dropped = cut_lineage(groups.filter(F.col("component_id") < F.col("doc_id")).select(F.col("doc_id").alias(doc_id)).distinct())
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return documents.join(dropped, doc_id, "left_anti").select(*documents.columns)
