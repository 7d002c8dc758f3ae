"""Exact duplicates by content hash, with the texts themselves compared inside each hash group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def duplicate_report(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest", content_hash=F.md5
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents``.

    Texts are grouped by a 128-bit hash (``content_hash``) and, within it, by
    their own bytes, so texts whose hashes collide stay apart. Copies are
    merged before the shuffle: a text that makes up much of the table moves
    once per task. SHA-256 leads each row back to its group.

    ``keep`` is ``smallest`` or ``largest`` id. A null text counts as empty. A
    null id stays only where all ids of its group are null. Rows that repeat
    both id and text are one document, reported once per row.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(F.col(doc_id).alias("doc_id"), _content(text).alias("text"))
    rows = rows.withColumn("content_hash", content_hash("text"))
    groups = (
        rows.groupBy("content_hash", "text")
        .agg(F.count(F.lit(1)).alias("group_size"), best("doc_id").alias("keep_id"))
        .select("content_hash", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id")
    )
    return (
        rows.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["content_hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``documents`` with one row for each distinct text: the one with the smallest (or largest) id.

    Nulls are treated as in :func:`duplicate_report`; the kept row is returned
    unchanged, and of rows that repeat an id any one.
    """
    order = F.col(doc_id)
    first = {"smallest": F.min_by, "largest": F.max_by}[keep]
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text], F.col(text).isNull().alias("_no_text"))
    kept = (
        documents.select(_content(text).alias("_content"), order.alias("_order"), rest.alias("_rest"))
        .groupBy(F.md5("_content").alias("_hash"), "_content")
        .agg(F.coalesce(first("_rest", "_order"), F.any_value("_rest")).alias("_rest"))
    )
    own_text = F.when(~F.col("_rest._no_text"), F.col("_content"))
    return kept.select(*[(own_text if c == text else F.col(f"_rest.`{c}`")).alias(c) for c in documents.columns])
