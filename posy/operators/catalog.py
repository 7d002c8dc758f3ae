"""Catalogue lookups: labels back to varieties, substitute pairs and substitute groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posy.functions.labels import sorted_set
from posy.operators.lines import labelled_varieties
from posy.sources.store import cut_lineage

# Keys that want the same label are dealt to so many parts, each with its own copy of the label's offers.
KEY_PARTS = 16
# A label's varieties are kept in up to so many arrays.
OFFER_PARTS = 16
# So many keys at a time meet so many varieties at a time.
RUN = 64


def labels_to_varieties(varieties: DataFrame, labels: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys, label, variety_id) for every variety whose label equals a given label exactly.

    The whole label is matched, so a group holding a space is not cut at its
    first word.
    """
    wanted = labels.select(*keys, "label").distinct()
    return wanted.join(labelled_varieties(varieties), "label").select(*keys, "label", "variety_id")


def substitute_edges(replacement: DataFrame) -> DataFrame:
    """Directed (variety_id, substitute) edges, both directions of every usable pair.

    Rows with a null end or the same key at both ends give nothing.
    """
    ok = replacement.filter(
        F.col("variety").isNotNull() & F.col("replace").isNotNull() & (F.col("variety") != F.col("replace"))
    )
    fwd = ok.select(F.col("variety").alias("variety_id"), F.col("replace").alias("substitute"))
    back = ok.select(F.col("replace").alias("variety_id"), F.col("variety").alias("substitute"))
    return fwd.unionByName(back).distinct()


def replacements(replacement: DataFrame, members: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One-hop substitutes of each set: keys paired with a member and outside the set.

    ``members`` has ``keys`` and ``variety_id``; output ``keys`` and ``substitute``.
    """
    m = members.select(*keys, "variety_id").distinct()
    hop = m.join(substitute_edges(replacement), "variety_id").select(*keys, "substitute")
    outside = hop.join(
        m.select(*keys, F.col("variety_id").alias("substitute")), [*keys, "substitute"], "left_anti"
    )
    return outside.distinct()


def suggestions_with_substitutes(varieties: DataFrame, replacement: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """(key, variety_id, kind): varieties bearing the suggested labels, then their one-hop substitutes.

    ``labels`` holds (key, label). A key is never both suggested and a
    substitute for the same ``key`` value.

    The result has up to keys times varieties rows, so it is neither stored
    nor shuffled here. What a label offers is gathered once from the
    catalogue; each key then meets the offers of its labels and takes those
    that its other labels don't rule out. Short runs of keys meet short runs
    of varieties, so both columns repeat themselves at short distance and a
    file of the result stays small, however many rows it has.
    """
    parts = F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))
    offers = label_offers(varieties, replacement).withColumn("part", F.explode(parts))
    wanted = (
        labels.groupBy(key).agg(sorted_set("label").alias("wanted"))
        .select(key, "wanted", F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int").alias("part"), F.explode("wanted").alias("label"))
        # Few rows here give very many, so they are spread by number and not by size.
        .repartition(4 * labels.sparkSession.sparkContext.defaultParallelism, "label", "part")
    )
    place = F.row_number().over(Window.partitionBy("label", "part").orderBy(key))
    runs = (
        wanted.withColumn("run", F.floor(place / RUN)).groupBy("label", "part", "run")
        .agg(F.collect_list(F.struct(key, "wanted")).alias("keys"))
    )
    inside = F.coalesce(F.array_contains("wanted", F.col("own_label")), F.lit(False))
    # A substitute for varieties of several wanted labels comes with the first of them only.
    first = F.array_intersect("wanted", "replaces")[0]
    return (
        runs.join(offers.hint("merge"), ["label", "part"])
        .select("label", F.inline("keys"), "kind", "own_label", "replaces", "variety_ids")
        .filter(~inside & (first == F.col("label")))
        .select(key, F.explode("variety_ids").alias("variety_id"), "kind")
    )


def label_offers(varieties: DataFrame, replacement: DataFrame) -> DataFrame:
    """What each label brings: its varieties (``suggested``) and their one-hop substitutes.

    Substitutes that bear the same label (``own_label``, null without one) and
    replace varieties of the same labels (``replaces``) share rows, as their
    ``variety_ids``, up to RUN in a row. A label's varieties have no ``own_label`` here.
    """
    catalogue = labelled_varieties(varieties)
    own = catalogue.select(F.col("variety_id").alias("substitute"), F.col("label").alias("own_label"))
    near = (
        substitute_edges(replacement).join(catalogue, "variety_id")
        .groupBy("substitute").agg(sorted_set("label").alias("replaces"))
        .join(own, "substitute", "left")
        .select(
            F.explode("replaces").alias("label"), F.lit("substitute").alias("kind"), "own_label", "replaces",
            F.col("substitute").alias("variety_id"),
        )
    )
    suggested = catalogue.select(
        "label", F.lit("suggested").alias("kind"), F.lit(None).cast("string").alias("own_label"),
        F.array("label").alias("replaces"), "variety_id",
    )
    ids = F.col("variety_ids")
    runs = F.transform(F.sequence(F.lit(1), F.size(ids), F.lit(RUN)), lambda i: F.slice(ids, i, RUN))
    return (
        suggested.unionByName(near)
        .groupBy("label", "kind", "own_label", "replaces", F.pmod(F.xxhash64("variety_id"), F.lit(OFFER_PARTS)).alias("slice"))
        .agg(F.collect_list("variety_id").alias("variety_ids"))
        .select("label", "kind", "own_label", "replaces", F.explode(runs).alias("variety_ids"))
    )


def replacement_pairs(replacement: DataFrame, varieties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, quarantine) from raw replacement rows.

    pairs: one row per undirected pair with ``variety_a < variety_b``, the
    number of rows giving it, and whether each end is a catalogue key.
    quarantine: rows with a null ``replace`` or a self pair, with a reason.
    """
    reason = (
        F.when(F.col("replace").isNull(), "null_replace")
        .when(F.col("variety") == F.col("replace"), "self_pair")
    )
    tagged = replacement.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(
        "replacement_id", "variety", "replace", "reason"
    )
    ids = varieties.select("variety_id")
    pairs = (
        tagged.filter(F.col("reason").isNull() & F.col("variety").isNotNull())
        .select(
            F.least("variety", "replace").alias("variety_a"),
            F.greatest("variety", "replace").alias("variety_b"),
        )
        .groupBy("variety_a", "variety_b").agg(F.count(F.lit(1)).alias("records"))
        .join(ids.select(F.col("variety_id").alias("variety_a"), F.lit(True).alias("known_a")), "variety_a", "left")
        .join(ids.select(F.col("variety_id").alias("variety_b"), F.lit(True).alias("known_b")), "variety_b", "left")
        .select(
            "variety_a", "variety_b", "records",
            F.coalesce("known_a", F.lit(False)).alias("known_a"),
            F.coalesce("known_b", F.lit(False)).alias("known_b"),
        )
    )
    return pairs, quarantine


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need
    O(log n) rounds. Each step is a min-aggregate and a join on the node, so
    a node with very many neighbours is combined map-side and never
    collected into one task. Every round's edges go to the checkpoint
    folder, keeping lineage one round deep. Rounds end when the edges stay
    the same, told by their number and two sums of their hashes.
    """
    e = (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    e = cut_lineage(e)
    before, now = None, _fingerprint(e)
    while now != before:
        e = cut_lineage(_small_star(_large_star(e)))
        before, now = now, _fingerprint(e)
    # Converged edges form stars: every node points at its component's minimum.
    return (
        e.select(F.col("v").alias("node"), F.col("u").alias("component"))
        .unionByName(e.select(F.col("u").alias("node"), F.col("u").alias("component")))
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def _fingerprint(e: DataFrame) -> tuple:
    return tuple(
        e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    # For each node u: m = min(u and its neighbours); link every larger neighbour to m.
    both = _both_ways(e)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.filter(F.col("v") > F.col("u")).join(m, "u")
        .select(F.least("v", "m").alias("u"), F.greatest("v", "m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # For each node u: m = min(u and its smaller neighbours); link u and those neighbours to m.
    smaller = _both_ways(e).filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = smaller.join(m, "u").select(F.col("v").alias("x"), "m").unionByName(
        m.select(F.col("u").alias("x"), "m")
    )
    return (
        linked.select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def substitute_groups(replacement: DataFrame) -> DataFrame:
    """Per variety key in a usable pair: the smallest key of its substitute group and the group's size."""
    ok = replacement.filter(
        F.col("variety").isNotNull() & F.col("replace").isNotNull() & (F.col("variety") != F.col("replace"))
    ).select(F.col("variety").alias("src"), F.col("replace").alias("dst"))
    comp = connected_components(ok)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("variety_id"), F.col("component").alias("group_id"), "group_size"
    )
