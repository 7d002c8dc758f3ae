"""Current box state from the box export and its change log.

Each change carries the full new value of the four state columns. The
latest change of a box (greatest ``updated_at``, then greatest
``received_at``) wins, whatever order the log arrives in. Picking it is a
``max_by`` aggregate per box with partial aggregation, so replaying a log
twice, or in another order, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage, merge_stored, read_stored, write_stored

STATE = ["purchase", "charge_date", "total_items", "current_percentage"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row per box: its winning change's state, ``last_change`` and ``last_received``.

    Redelivered copies are equal rows and cannot change the winner.
    """
    order = F.struct("updated_at", "received_at")
    return updates.groupBy("box_id").agg(
        F.max_by(F.struct(*STATE, F.col("updated_at").alias("last_change"),
                          F.col("received_at").alias("last_received")), order).alias("w")
    ).select("box_id", *[F.col(f"w.{c}").alias(c) for c in [*STATE, "last_change", "last_received"]])


def box_snapshot(boxes: DataFrame, updates: DataFrame) -> DataFrame:
    """Every box with the state of its latest change applied (its own values when it has none)."""
    latest = latest_changes(updates)
    b = boxes.select("box_id", "customer", "variety", "created_at", *[F.col(c).alias(f"_{c}") for c in STATE])
    j = b.join(latest, "box_id", "left")
    changed = F.col("last_change").isNotNull()
    return j.select(
        "box_id", "customer",
        *[F.when(changed, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in STATE[:2]],
        "variety",
        *[F.when(changed, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in STATE[2:]],
        "created_at", "last_change", "last_received",
    )


def unknown_box_changes(boxes: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes whose box is not in the box table; they are reported, not applied."""
    return updates.join(boxes.select("box_id"), "box_id", "left_anti").distinct()


def build_box_table(boxes: DataFrame, path: str) -> None:
    """Store the boxes as the starting state (no change applied)."""
    initial = boxes.select(
        "box_id", "customer", "purchase", "charge_date", "variety", "total_items",
        "current_percentage", "created_at",
        F.lit(None).cast("timestamp").alias("last_change"),
        F.lit(None).cast("timestamp").alias("last_received"),
    )
    write_stored(initial, path, ["box_id"])


def merge_box_changes(updates: DataFrame, path: str) -> DataFrame:
    """Apply a batch of changes to the stored box table; return the changes for unknown boxes.

    Only boxes named by the batch are rewritten. A change older than the
    stored one loses, so applying the same batch again changes nothing.
    """
    spark = updates.sparkSession
    stored = read_stored(spark, path)
    if stored is None:
        raise RuntimeError(f"no stored box table at {path}; build it first")
    # Materialized now: the merge below rewrites the files this plan reads.
    unknown = cut_lineage(unknown_box_changes(stored, updates))
    touched = stored.join(updates.select("box_id").distinct(), "box_id", "left_semi")
    as_changes = touched.select(
        "box_id", *STATE,
        F.coalesce("last_change", F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("updated_at"),
        F.coalesce("last_received", F.lit("0001-01-01 00:00:00").cast("timestamp")).alias("received_at"),
    )
    known = updates.join(stored.select("box_id"), "box_id", "left_semi").select(
        "box_id", *STATE, "updated_at", "received_at"
    )
    latest = latest_changes(as_changes.unionByName(known))
    new_rows = (
        touched.select("box_id", "customer", "variety", "created_at", "last_change")
        .withColumnRenamed("last_change", "_stored_change")
        .join(latest, "box_id")
        .select(
            "box_id", "customer", "purchase", "charge_date", "variety", "total_items",
            "current_percentage", "created_at",
            F.when(F.col("_stored_change").isNull() & (F.year("last_change") == 1), None)
            .otherwise(F.col("last_change")).alias("last_change"),
            F.when(F.col("_stored_change").isNull() & (F.year("last_change") == 1), None)
            .otherwise(F.col("last_received")).alias("last_received"),
        )
    )
    merge_stored(new_rows, path, ["box_id"])
    return unknown
