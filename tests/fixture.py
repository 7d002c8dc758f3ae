"""A hand-sized shop: seven varieties, six boxes, fourteen lines, four substitute pairs.

Made up for the tests. Labels: R = 'rose red', W = 'rose white', L = 'lily white',
G = 'fern green'. Variety v7 has no colour and v9 is not in the catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from posy.sources.tables import CART_BOX, CART_BOX_ITEM, REPLACEMENT, VARIETY

T0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)

VARIETIES = [
    ("v1", "rose", "red"), ("v2", "rose", "white"), ("v3", "lily", "white"), ("v4", "fern", "green"),
    ("v5", "rose", "white"), ("v6", "lily", "pink"), ("v7", "rose", None),
]
BOXES = [
    ("b1", "c1", "p1", 20180110, "special", 10, 50.0),
    ("b2", "c1", "p1", 20180110, "special", 20, 70.0),
    ("b3", "c2", "p2", 20180215, "special", 30, 80.0),
    ("b4", "c3", "p3", 20180101, "special", 45, 40.0),
    ("b5", "c2", "p4", 20171201, "plain", 5, 10.0),
    ("b6", "c3", None, 20180301, "special", 99, 99.0),
]
LINES = [
    ("i01", "b1", "v1", "rose"), ("i02", "b1", "v2", "rose"), ("i03", "b2", "v3", "lily"),
    ("i04", "b2", "v5", "rose"), ("i05", "b3", "v1", "rose"), ("i06", "b3", "v2", "rose"),
    ("i07", "b4", "v1", "rose"), ("i08", "b4", "v3", "lily"), ("i09", "b5", "v1", "rose"),
    ("i10", "b5", "v2", "rose"), ("i11", "b5", "v4", "fern"), ("i12", "b6", "v4", "fern"),
    ("i13", "b3", "v7", "rose"), ("i14", "b3", "v9", "rose"),
]
PAIRS = [("v2", "v6"), ("v4", "v1"), ("v2", "v5"), ("v6", "v3")]

R, W, L, G = "rose red", "rose white", "lily white", "fern green"


def tables(spark: SparkSession) -> dict:
    """The fixture as DataFrames with the declared schemas."""
    return {
        "variety": spark.createDataFrame(
            [(k, f"name {k}", g, c, 50, T0) for k, g, c in VARIETIES], VARIETY),
        "cart_box": spark.createDataFrame(
            [(*b, T0) for b in BOXES], CART_BOX),
        "cart_box_item": spark.createDataFrame(
            [(*ln, 1, T0) for ln in LINES], CART_BOX_ITEM),
        "replacement": spark.createDataFrame(
            [(f"r{i}", a, b, T0) for i, (a, b) in enumerate(PAIRS)], REPLACEMENT),
    }
