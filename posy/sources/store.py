"""Stored Parquet tables that are updated by key.

A table is a folder of runs. Each write adds a run of its own, either a whole
table or changed rows, and touches nothing else; Spark marks a run as complete
when its last task is done. Reading takes the newest whole run and the changes
after it, the latest value of each key. An interrupted write is an incomplete
run, which readers pass over, so the table stays as it was and the write can
be repeated. After COMPACT_AFTER changes the next write is a whole table.
Older runs are kept; remove them when no reader needs them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_AFTER = 10
WHOLE, CHANGES = "whole", "changes"
# Makes Spark delete a query's shuffle files at its end, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared storage the
    cluster names for reliable intermediate data; it must be set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
    return f"{base.rstrip('/')}/posy-{name}-{uuid.uuid4().hex}"


def _runs(spark: SparkSession, path: str) -> list[tuple[int, str, list[str], str]]:
    """(number, kind, keys, folder) of the complete runs that make up the table, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    runs = []
    for status in files.listStatus(folder):
        at = status.getPath()
        parts = at.getName().split(".")
        if len(parts) == 4 and files.exists(spark._jvm.org.apache.hadoop.fs.Path(at, "_SUCCESS")):
            runs.append((int(parts[0]), parts[1], parts[2].split("+"), at.toString()))
    runs.sort()
    whole = [k for k, run in enumerate(runs) if run[1] == WHOLE]
    return runs[whole[-1] :] if whole else runs


def _add_run(df: DataFrame, path: str, kind: str, keys: list[str], number: int) -> None:
    df.write.parquet(f"{path}/{number:012d}.{kind}.{'+'.join(keys)}.{uuid.uuid4().hex}")


def _latest(spark: SparkSession, runs: list[tuple[int, str, list[str], str]], updates: DataFrame | None = None) -> DataFrame:
    tables = [spark.read.parquet(run[3]) for run in runs] + ([] if updates is None else [updates])
    if len(tables) == 1:
        return tables[0]
    keys, columns = runs[0][2], tables[0].columns
    rows = reduce(DataFrame.unionByName, [t.withColumn("_run", F.lit(k)) for k, t in enumerate(tables)])
    rest = F.struct(*[c for c in columns if c not in keys])
    newest = rows.groupBy(*keys).agg(F.max_by(rest, "_run").alias("_rest"))
    return newest.select(*[F.col(c if c in keys else f"_rest.{c}").alias(c) for c in columns])


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been completely written yet."""
    runs = _runs(spark, path)
    return _latest(spark, runs) if runs else None


def write_stored(df: DataFrame, path: str, keys: list[str]) -> None:
    """Create or fully replace the stored table at ``path``; ``df`` has one row for each key."""
    runs = _runs(df.sparkSession, path)
    _add_run(df, path, WHOLE, keys, runs[-1][0] + 1 if runs else 0)


def merge_stored(updates: DataFrame, path: str, keys: list[str]) -> None:
    """Replace or add the rows whose ``keys`` appear in ``updates``; every other row stays.

    ``updates`` must already hold the final value of each key it names. It is
    evaluated once. Merging the same rows again changes nothing.
    """
    spark = updates.sparkSession
    runs = _runs(spark, path)
    number = runs[-1][0] + 1 if runs else 0
    if len(runs) > COMPACT_AFTER:
        _add_run(_latest(spark, runs, updates), path, WHOLE, keys, number)
    else:
        _add_run(updates, path, CHANGES, keys, number)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    The plan runs once; the result no longer carries its lineage, survives
    the loss of any executor (the files are on shared storage), and is read
    back in file-sized splits, so adaptive execution's coalescing of small
    shuffle partitions carries over. Caching would instead freeze the
    plan's shuffle partitioning, and an eager ``checkpoint()`` without a
    cache computes the plan twice.

    What the plan shuffled is deleted by Spark as soon as the table is
    written, so a job of many steps needs disk for one of them at a time.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
