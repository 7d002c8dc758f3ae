"""Stored-table merges, the JSON export and the streaming jobs: idempotence and restart safety."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from posy.operators import snapshot as N
from posy.sources.store import read_stored
from posy.sources.tables import CART_BOX, CART_BOX_UPDATE, STREAM_MESSAGES

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def test_box_changes_latest_wins_in_any_order(spark):
    boxes = spark.createDataFrame([("b1", "c", None, 1, "k", 5, 1.0, T), ("b2", "c", "p", 2, "k", 6, 2.0, T)], CART_BOX)
    changes = [("b1", "p1", 10, 7, 3.0, at(5), at(6)), ("b1", "p9", 11, 8, 4.0, at(3), at(9)),
               ("b1", None, None, None, None, at(5), at(4)), ("zz", "p", 1, 1, 1.0, at(1), at(1))]
    upd = spark.createDataFrame(changes, CART_BOX_UPDATE)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/boxes"
    N.build_box_table(boxes, path)
    unknown = N.merge_box_changes(upd, path)
    assert [r["box_id"] for r in unknown.collect()] == ["zz"]
    first = sorted(read_stored(spark, path).drop("last_received").collect())
    N.merge_box_changes(upd.orderBy(F.rand(3)), path)
    assert sorted(read_stored(spark, path).drop("last_received").collect()) == first
    got = {r["box_id"]: r for r in first}
    assert (got["b1"]["purchase"], got["b1"]["charge_date"]) == ("p1", 10)
    assert got["b1"]["last_change"] == at(5).replace(tzinfo=None)
    assert got["b2"]["purchase"] == "p" and got["b2"]["last_change"] is None
    direct = {r["box_id"]: r["purchase"] for r in N.box_snapshot(boxes, upd).collect()}
    assert direct == {"b1": "p1", "b2": "p"}


@pytest.mark.parametrize("split", ["2023-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "2030-01-01T00:00:00Z"])
def test_incremental_baskets_equal_rebuild(spark, data_dir, split):
    from posy.operators import baskets as B
    from posy.operators import lines as Ln
    from posy.plans import jobs
    from posy.sources.tables import Tables

    root = f"{data_dir}/sf0.001"
    got = jobs.incremental_baskets(spark, root, split)
    t = Tables(spark, root)
    want = B.baskets(Ln.purchased_lines(t.lines(), t.box_records(), t.variety()), -1)
    cols = ["purchase", "items", "n_items"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    # A second merge of the same late lines changes nothing.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/b"
    late = F.col("created_at") >= F.lit(split).cast("timestamp")
    jobs.build_basket_table(t.lines().filter(~late), t, path)
    jobs.merge_basket_lines(t.lines().filter(late), t, path)
    once = sorted(read_stored(spark, path).select(cols).collect())
    jobs.merge_basket_lines(t.lines().filter(late), t, path)
    assert sorted(read_stored(spark, path).select(cols).collect()) == once == sorted(want.select(cols).collect())


def _write_messages(spark, folder, rows, name):
    spark.createDataFrame(rows, STREAM_MESSAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
