"""Turn raw documents into a training mix: filter, remove duplicates, decontaminate, mix.

``run(spark, root)`` reads ``<root>/documents.parquet`` (with ``labels`` and
``benchmark`` beside it) and applies the stages in order. Each stage's result
is written as Parquet under ``spark.checkpoint.dir`` and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.llm.decontamination import benchmark_matches, is_contaminated
from posy.llm.exact_dedup import drop_duplicates
from posy.llm.mixing import mix_sources
from posy.llm.near_duplicates import drop_near_duplicates
from posy.llm.quality import resample
from posy.sources.store import cut_lineage


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all columns as ``document``, out of reach of names that a stage adds."""
    return docs.select(*needed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not resemble those labelled as good.

    Texts without words are neither better nor worse than others and mostly stay.
    """
    weighed = resample(_packed(docs, "doc_id", "text"), spark.read.parquet(f"{root}/labels.parquet"))
    return weighed.filter("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest id of each distinct text; a null text is an empty one."""
    return drop_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates (five-word shingles, similarity 0.8).

    Documents without words or without an id stay.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% or more. Documents without words stay."""
    found = benchmark_matches(_packed(docs, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.filter(~is_contaminated(found["matches"])).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row for each time that the mix reads a document: ``epoch`` from 1, ``words`` read from its start.

    Documents without words are not read. Columns named ``epoch`` or ``words`` are replaced.
    """
    mixed = mix_sources(_packed(docs, "doc_id", "text", "source"))
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    return (
        mixed.filter(F.col("taken") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
        .withColumn("words", words)
        .select(*(F.col(f"document.`{c}`") for c in docs.columns if c not in ("epoch", "words")), "epoch", "words")
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
