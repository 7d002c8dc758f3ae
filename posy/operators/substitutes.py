"""Substitutes ranked by a random walk with restart on the graph of substitute pairs."""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.operators.catalog import connected_components
from posy.sources.store import cut_lineage

RESTART = 0.15
MIN_SCORE = 0.01
TOLERANCE = 1e-9
#: Numbers that a task works on at a time: its walks times the pairs of their group.
BLOCK_NUMBERS = 1 << 22


def _walker(min_score: float, restart: float):
    rounds = ceil(log(TOLERANCE) / log(1 - restart))

    def walk(pairs: pd.DataFrame) -> pd.DataFrame:
        """Scores of the walks of one block: those from every ``blocks``-th variety of the group."""
        pairs = pairs.sort_values("b")
        keys, first, degree = np.unique(pairs["b"].to_numpy(object), return_index=True, return_counts=True)
        come_from = np.searchsorted(keys, pairs["a"].to_numpy(object))
        starts = np.arange(pairs["block"].iloc[0], len(keys), pairs["blocks"].iloc[0])
        jump = np.zeros((len(keys), len(starts)))
        jump[starts, np.arange(len(starts))] = restart
        score = jump
        for _ in range(rounds):
            leaving = (1 - restart) * score / degree[:, None]
            score = jump + np.add.reduceat(leaving[come_from], first)
        score[starts, np.arange(len(starts))] = -1  # a variety is no substitute for itself
        to, of = np.nonzero(score >= min_score)
        return pd.DataFrame({"variety_id": keys[starts[of]], "substitute": keys[to], "score": score[to, of]})

    return walk


def ranked_substitutes(replacement: DataFrame, min_score: float = MIN_SCORE, restart: float = RESTART) -> DataFrame:
    """(variety_id, substitute, score, direct) for each two varieties whose score is at least ``min_score``.

    A walk starts at ``variety_id`` and jumps back there with probability
    ``restart`` at every step; else it moves to any neighbour. ``score`` is the
    share of steps that end at ``substitute``; ``direct`` tells whether the two
    are a pair themselves. Records without two different keys are left out.

    A walk never leaves its group of connected varieties. The walks of a group
    are dealt to as many tasks as keep each one's numbers below a bound; each
    of them gets the group's pairs, which the catalogue bounds.
    """
    ends = replacement.select(F.col("variety").alias("a"), F.col("replace").alias("b")).filter(F.col("a") != F.col("b"))
    edges = cut_lineage(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = connected_components(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    grouped = cut_lineage(edges.join(groups.withColumnRenamed("node", "a"), "a"))
    blocks = F.ceil(F.countDistinct("a") * F.count(F.lit(1)) / BLOCK_NUMBERS)
    dealt = grouped.join(grouped.groupBy("component").agg(blocks.alias("blocks")), "component")
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    scores = dealt.groupBy("component", "block").applyInPandas(
        _walker(min_score, restart), "variety_id string, substitute string, score double"
    )
    pairs = edges.select(F.col("a").alias("variety_id"), F.col("b").alias("substitute"), F.lit(True).alias("direct"))
    return scores.join(pairs, ["variety_id", "substitute"], "left").fillna(False, ["direct"])
