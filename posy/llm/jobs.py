"""One function per job over a folder of text tables: ``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``.

Each takes (spark, root) and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.llm import (
    chat_format, decontamination, exact_dedup, html_text, minhash, mixing, near_duplicates, quality, toxicity, url_filter,
)

#: Hosts and paths to allow or block.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy with the largest id, how many copies there are, and whether it is the one to keep."""
    return exact_dedup.duplicate_report(_table(spark, root, "documents"), keep="largest")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources takes, at weights 5, 2, 1 and 3 epochs at most."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words and benchmark items found in windows of 13 words, contaminated from 5% of its words."""
    found = decontamination.benchmark_matches(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    )
    matches = found["matches"]
    return found.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        decontamination.hit_words(matches).alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(matches["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(matches).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of documents that share 90% of their three-word shingles, directly or over others."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(documents, shingle_words=3, similarity=0.9)


def minhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of documents that share 80% of their two-word shingles, directly or over others."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return minhash.near_duplicates(documents, shingle_words=2, similarity=0.8)


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much its form resembles that of documents labelled as good, and whether it is drawn."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return quality.resample(documents, _table(spark, root, "labels")).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: whether its URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and the number of its characters."""
    pages = html_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per turn of each conversation: its role after repair and its piece of the training text."""
    return chat_format.format_conversations(_table(spark, root, "conversations"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: probability of being toxic. A quarter of the ids is held out from learning."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    lexicon = toxicity.fit_lexicon(documents, _table(spark, root, "labels").filter(~held_out))
    return toxicity.toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
