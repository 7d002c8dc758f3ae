"""Near-duplicate documents from circulant MinHash signatures, confirmed on whole shingle sets.

A signature needs only two permutations of the shingle domain (Li and Li,
"C-MinHash: Rigorously Reducing K Permutations to Two", ICML 2022). One
scatters a set's shingles, the other, shifted by one more place each time,
gives every further coordinate its own order. Sets that agree on a band of
coordinates are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.llm.words import NON_SPACE, mix, shingles, text_blocks, word_hashes
from posy.operators.catalog import connected_components
from posy.sources.store import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Of two sets with similarity 0.8, all bands differ with a chance of 5e-9.
BANDS, BAND_COORDINATES = 48, 5
#: Bytes of text whose signatures are computed at a time, small enough for a processor's cache.
SIGNED_BYTES = 1 << 18
#: Shingles that are compared with each other in one task.
BLOCK_SHINGLES = 1 << 18

_SKETCH = pa.struct({"n": pa.int64(), "set_a": pa.int64(), "set_b": pa.int64(), "bands": pa.list_(pa.int64())})


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def _scatter(x: np.ndarray) -> np.ndarray:
    return _permute(x, 0x21F0AAAD, 0x735A2D97)


def _order(x: np.ndarray) -> np.ndarray:
    return _permute(x, 0x7FEB352D, 0x846CA68B)


def signatures(shingle_hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of MinHash coordinates for each set; a set's hashes begin at its start and end at the next one."""
    scattered = _scatter((shingle_hashes >> np.uint64(32)).astype(np.uint32))
    out = np.empty((len(starts), coordinates), np.uint32)
    for shift in range(coordinates):
        out[:, shift] = np.minimum.reduceat(_order(scattered - np.uint32(shift)), starts)
    return out


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of each signature; equal values in different bands have different hashes."""
    parts = signature.reshape(len(signature), BANDS, BAND_COORDINATES).astype(np.uint64)
    h = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), parts.shape[:2]).copy()
    for k in range(BAND_COORDINATES):
        h = mix(h ^ parts[:, :, k])
    return h.view(np.int64)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles of each text, row by row."""
    row, h = shingles(*word_hashes(texts, NON_SPACE), size)
    order = np.argsort(h)
    order = order[np.argsort(row[order], kind="stable")]
    row, h = row[order], h[order]
    new = np.append(True, (row[1:] != row[:-1]) | (h[1:] != h[:-1]))[: len(row)]
    return row[new], h[new]


def _sketch_block(texts: pa.Array, size: int) -> pa.StructArray:
    row, h = _sets(texts, size)
    counts = np.bincount(row, minlength=len(texts))
    held = np.flatnonzero(counts)
    bands = np.empty(0, np.int64)
    whole = np.zeros((2, len(texts)), np.int64)
    if len(held):
        starts = np.searchsorted(row, held)
        bands = _band_hashes(signatures(h, starts, BANDS * BAND_COORDINATES)).ravel()
        for k in range(2):
            whole[k, held] = mix(np.add.reduceat(mix(h + np.uint64(k + 1)), starts)).view(np.int64)
    bounds = np.append(0, np.cumsum(np.where(counts, BANDS, 0))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), *(pa.array(w, mask=counts == 0) for w in whole), pa.ListArray.from_arrays(bounds, bands)],
        fields=list(_SKETCH),
    )


def _sketcher(size: int):
    @F.arrow_udf("n long, set_a long, set_b long, bands array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [_sketch_block(block, size) for block in text_blocks(batch, SIGNED_BYTES)]
            yield pa.concat_arrays(done) if done else pa.array([], _SKETCH)

    return sketch


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's sorted (band, node) rows, those with a neighbour of the same band, and the first and last row."""
    held, known = None, True
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        if not table.num_rows:
            continue
        band = table["band"].to_numpy()
        same = band[1:] == band[:-1]
        before = np.append(known, same)
        yield from table.slice(0, len(band) - 1).filter(pa.array(before[:-1] | same)).to_batches()
        held, known = table.slice(len(band) - 1).combine_chunks().to_batches()[0], bool(before[-1])
    if held is not None:
        yield held


def _linker(size: int, similarity: Fraction):
    def link(table: pa.Table) -> pa.Table:
        """Compare the rows that ask with the others of their family, unless links found already join the two.

        Shingles count as equal only within a family, so one call serves many small families.
        """
        n = table.num_rows
        texts = table["text"].combine_chunks() if n else pa.array([], pa.string())
        row, h = _sets(texts, size)
        sizes = np.bincount(row, minlength=n)
        family = np.unique(table["family"].to_numpy(), return_inverse=True)[1]
        element = np.unique(h ^ mix(family[row].astype(np.uint64) + np.uint64(1)), return_inverse=True)[1]
        order = np.argsort(element, kind="stable")
        holders, start = row[order], np.searchsorted(element[order], np.arange(len(h) + 1))
        bound = np.searchsorted(row, np.arange(n + 1))
        node = table["node"].to_numpy()
        root = np.unique(table["root"].to_numpy(), return_inverse=True)[1]
        asked = table["asked"].to_numpy(zero_copy_only=False)
        links = []
        for i in np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False)):
            own = element[bound[i] : bound[i + 1]]
            lengths = start[own + 1] - start[own]
            at = np.repeat(start[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            others, shared = np.unique(holders[at], return_counts=True)
            near = similarity.denominator * shared >= similarity.numerator * (sizes[others] + sizes[i] - shared)
            others = others[near & asked[others] & (root[others] != root[i])]
            if len(others):
                roots, first = np.unique(root[others], return_index=True)
                links += [(node[i], node[k]) for k in others[first]]
                root[np.isin(root, roots)] = root[i]
        kind = table["node"].type
        return pa.table({"src": pa.array([a for a, _ in links], kind), "dst": pa.array([b for _, b in links], kind)})

    return link


def _links(families: DataFrame, bodies: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Links (src, dst) that join the similar documents of each family.

    ``families`` has (family, node, root, n, asks): documents with the same root
    are joined already, and of the others only pairs with one that asks are
    compared. Small families share a task. A large one is cut into blocks, and
    each task compares a block of those that ask with one other block.
    """
    cut = lambda rows: F.ceil(F.sum(F.when(rows, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)
    counted = families.groupBy("family").agg(
        F.sum("n").alias("all"), cut(~F.col("asks")).alias("quiet"), F.greatest(cut(F.col("asks")), F.lit(1)).alias("asking")
    )
    bundles = F.lit((families.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    small = F.col("all") <= BLOCK_SHINGLES
    spread = F.xxhash64("node", F.lit(1))
    block = F.when(small, 0).when(F.col("asks"), F.col("quiet") + F.pmod(spread, "asking")).otherwise(F.pmod(spread, F.greatest("quiet", F.lit(1))))
    first = F.when(F.col("asks"), 0).otherwise(F.col("quiet"))
    others = F.when(small, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(first.cast("long"), (F.col("quiet") + F.col("asking") - 1).cast("long")))
    dealt = (
        families.join(counted, "family").withColumn("block", block).withColumn("other", F.explode(others))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select(
            "family", "node", "root", (F.col("asks") & (F.col("block") == F.col("high"))).alias("asks"), (F.col("block") == F.col("low")).alias("asked"),
            F.when(small, F.pmod(F.xxhash64("family"), bundles)).otherwise(-1 - F.col("low")).alias("task"),
            F.when(~small, F.col("family")).alias("large"), "high",
        )
    )
    node = dict(families.dtypes)["node"]
    return cut_lineage(
        bodies.join(dealt, "node").groupBy("task", "large", "high").applyInArrow(_linker(size, similarity), f"src {node}, dst {node}")
    )


def near_duplicates(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Words are runs of characters other than ASCII white space, A-Z as a-z. A
    text of fewer words than a shingle is one shingle. Documents are linked when
    the Jaccard similarity of their shingle sets is ``similarity`` or more;
    ``component_id`` is the smallest id reachable over links, and the document
    with that id is ``kept``.

    Documents with equal sets are merged first. Of the sets that share a band,
    the one with the smallest id is compared with all others. That joins most
    groups of copies, however large. Where several groups still share a band,
    the members of all but the largest are compared with everything else in it.

    Below a similarity of 0.8 links may be missed: at 0.7 one of 5,000. A text
    without words has no links. A row without an id is kept, has no component
    and links nobody. Rows that repeat an id are one document.
    """
    limit = Fraction(str(similarity))
    docs = documents.select(F.col(doc_id).alias("node"), F.col(text).alias("text"))
    sketched = cut_lineage(docs.select("node", _sketcher(shingle_words)(F.col("text")).alias("s")).select("node", "s.*"))
    sets = cut_lineage(
        sketched.filter(F.col("node").isNotNull() & F.col("set_a").isNotNull())
        .groupBy("set_a", "set_b").agg(F.min("node").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    kind = dict(sets.dtypes)["node"]
    met = cut_lineage(
        sets.select(F.explode("bands").alias("band"), "node").repartitionByRange("band", "node").sortWithinPartitions("band", "node")
        .mapInArrow(_met, f"band long, node {kind}")
    )
    # Bands with the same members tell nothing new; they have the same number, head and hash of members.
    sizes = sets.groupBy("node").agg(F.max("n").alias("n"))
    members = met.join(sizes, "node")
    bands = (
        members.groupBy("band")
        .agg(F.min(F.struct("node", "n")).alias("head"), F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .filter(F.col("members") > 1).groupBy("head", "members", "who").agg(F.min("band").alias("band"))
    )
    members = cut_lineage(members.join(bands.select("band", "head"), "band"))
    nodes = cut_lineage(members.select("node").distinct())  # stored, so that its size decides how texts are joined
    bodies = cut_lineage(docs.join(nodes, "node", "left_semi").dropDuplicates())

    alike = F.least("n", "head.n") * limit.denominator >= F.greatest("n", "head.n") * limit.numerator
    stars = members.filter(alike).select(F.col("head.node").alias("family"), "node", "n").distinct()
    stars = stars.select(F.xxhash64("family").alias("family"), "node", F.col("node").alias("root"), "n", (F.col("node") == F.col("family")).alias("asks"))
    links = _links(cut_lineage(stars), bodies, shingle_words, limit)

    joined = connected_components(links).select("node", F.col("component").alias("root"))
    held = joined.groupBy("root").agg(F.count(F.lit(1)).alias("held"))
    rooted = members.select("band", "node", "n").join(joined.join(held, "root"), "node", "left").select(
        F.col("band").alias("family"), "node", "n", F.coalesce("root", "node").alias("root"), F.coalesce("held", F.lit(1)).alias("held")
    )
    rooted = cut_lineage(rooted)
    largest = F.max(F.struct("held", "root"))["root"].alias("main")
    mixed = rooted.groupBy("family").agg(largest, F.min("root").alias("a"), F.max("root").alias("b")).filter("a != b").select("family", "main")
    apart = rooted.join(mixed, "family").select("family", "node", "root", "n", (F.col("root") != F.col("main")).alias("asks"))
    links = links.unionByName(_links(cut_lineage(apart), bodies, shingle_words, limit))

    clusters = connected_components(links)
    of_set = sets.select("set_a", "set_b", "node").join(clusters, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    found = sketched.select("node", "n", "set_a", "set_b").join(of_set, ["set_a", "set_b"], "left")
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return found.select(
        F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )
