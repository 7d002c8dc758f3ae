"""Declared schemas and readers for the shop's record tables.

Every table is read with an explicit schema (no inference), so a scan only
touches the columns a job selects and filters reach the Parquet reader.
Raw exports repeat records when export pages overlap. ``Tables.boxes``
drops those copies with one hash aggregate; where records are joined first,
the copies are dropped once after the join, reusing its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VARIETY = T.StructType([
    T.StructField("variety_id", T.StringType(), False),
    T.StructField("variety_name", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("stem_cm", T.IntegerType()),
    T.StructField("created_at", T.TimestampType(), False),
])

REPLACEMENT = T.StructType([
    T.StructField("replacement_id", T.StringType(), False),
    T.StructField("variety", T.StringType(), False),
    T.StructField("replace", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
])

CART_BOX = T.StructType([
    T.StructField("box_id", T.StringType(), False),
    T.StructField("customer", T.StringType()),
    T.StructField("purchase", T.StringType()),
    T.StructField("charge_date", T.LongType()),
    T.StructField("variety", T.StringType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("current_percentage", T.DoubleType()),
    T.StructField("created_at", T.TimestampType(), False),
])

CART_BOX_ITEM = T.StructType([
    T.StructField("item_id", T.StringType(), False),
    T.StructField("cart_box", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("created_at", T.TimestampType(), False),
])

CART_BOX_UPDATE = T.StructType([
    T.StructField("box_id", T.StringType(), False),
    T.StructField("purchase", T.StringType()),
    T.StructField("charge_date", T.LongType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("current_percentage", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

STREAM_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType(), False),
])

BOX_EXPORT_JSON = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

SCHEMAS: dict[str, T.StructType] = {
    "variety": VARIETY,
    "replacement": REPLACEMENT,
    "cart_box": CART_BOX,
    "cart_box_item": CART_BOX_ITEM,
    "cart_box_update": CART_BOX_UPDATE,
    "stream_messages": STREAM_MESSAGES,
    "box_export_json": BOX_EXPORT_JSON,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The record tables of one store snapshot, read lazily from ``root``.

    Readers return plans, not data: nothing is scanned until a job runs, and
    each job's projection and filters are pushed into its own scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def variety(self) -> DataFrame:
        return self.raw("variety")

    def replacement(self) -> DataFrame:
        return self.raw("replacement")

    def boxes(self, *columns: str) -> DataFrame:
        """Boxes, one row per box_id; with ``columns``, only these and the box_id are read.

        Copies from overlapping export pages are equal in every column, so a
        hash distinct drops them. Jobs that join boxes to lines use
        :meth:`box_records` instead and drop copies once, after the join.
        """
        boxes = self.raw("cart_box")
        return (boxes.select("box_id", *columns) if columns else boxes).distinct()

    def box_records(self) -> DataFrame:
        """Boxes as exported, exact copies included."""
        return self.raw("cart_box")

    def lines(self) -> DataFrame:
        """Box lines as exported, copies included; callers dedup where counts matter."""
        return self.raw("cart_box_item")

    def updates(self) -> DataFrame:
        return self.raw("cart_box_update")

    def messages(self) -> DataFrame:
        return self.raw("stream_messages")

    def box_export(self) -> DataFrame:
        return self.raw("box_export_json")
