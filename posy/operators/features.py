"""Customer features for segmentation.

Purchase incidence records which products (product groups, or group plus
variety key) a customer bought after a cutoff. The vocabulary of products is
the only thing that reaches the driver: it is bounded by the catalogue, is
fixed before customers are filtered, and is sorted so vector positions do
not depend on arrival order. Vectors are built by MLlib's
``CountVectorizerModel`` in the JVM, sparse until a caller asks for arrays.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Activity threshold: a customer is clustered with more than this many distinct products.
ACTIVE_LIMIT = 3


def recent_bought_lines(lines: DataFrame, boxes: DataFrame, cutoff: int) -> DataFrame:
    """Distinct lines of bought boxes with a customer, charged strictly after ``cutoff``."""
    b = boxes.filter(
        F.col("purchase").isNotNull() & F.col("customer").isNotNull() & (F.col("charge_date") > F.lit(cutoff))
    ).select("box_id", "customer", "charge_date")
    return (
        lines.select("item_id", "cart_box", "variety", "product_group")
        .join(b, F.col("cart_box") == F.col("box_id"))
        .distinct()
    )


def purchase_incidence(lines: DataFrame, boxes: DataFrame, cutoff: int, by_variety: bool = False) -> DataFrame:
    """Distinct (customer, product) bought after ``cutoff``; product = group, or group + ' ' + variety key."""
    return product_incidence(recent_bought_lines(lines, boxes, cutoff), by_variety)


def product_incidence(bought: DataFrame, by_variety: bool = False) -> DataFrame:
    """Distinct (customer, product) of bought lines with a customer."""
    product = (
        F.concat(F.col("product_group"), F.lit(" "), F.col("variety")) if by_variety else F.col("product_group")
    )
    return bought.select("customer", product.alias("product")).filter(F.col("product").isNotNull()).distinct()


def vocabulary(incidence: DataFrame) -> list[str]:
    """Sorted distinct products; bounded by the catalogue, so it may live on the driver."""
    rows = incidence.select("product").distinct().orderBy("product").collect()
    return [r["product"] for r in rows]


def purchase_vectors(incidence: DataFrame, limit: int = ACTIVE_LIMIT, vocab: list[str] | None = None) -> DataFrame:
    """Active customers (more than ``limit`` products) with a binary ``features`` vector.

    Output: customer, features (MLlib vector over the sorted vocabulary),
    n_products. Positions absent for every kept customer stay in the vector.
    """
    vocab = vocabulary(incidence) if vocab is None else vocab
    per_customer = (
        incidence.groupBy("customer").agg(F.collect_set("product").alias("products"))
        .withColumn("n_products", F.size("products"))
        .filter(F.col("n_products") > limit)
    )
    if not vocab:
        return per_customer.select(
            "customer", F.lit(None).cast("array<double>").alias("features"), "n_products"
        ).filter(F.lit(False))
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="products", outputCol="features", binary=True)
    return cv.transform(per_customer).select("customer", "features", "n_products")


def as_dense_array(vectors: DataFrame) -> DataFrame:
    """``features`` as ARRAY<DOUBLE>."""
    return vectors.withColumn("features", vector_to_array("features"))


def as_positions(vectors: DataFrame, size: int) -> DataFrame:
    """(customer, positions, size): 0-based positions of the ones, ascending."""
    return vectors.select(
        "customer",
        F.filter(
            F.transform(vector_to_array("features"), lambda x, i: F.when(x > 0, i)),
            lambda i: i.isNotNull(),
        ).alias("positions"),
        F.lit(size).alias("size"),
    )


def box_kind_profile(boxes: DataFrame, kinds: DataFrame | None = None) -> DataFrame:
    """Per (box_kind, customer): mean stems, mean fill and number of bought boxes of that kind.

    ``kinds`` (column ``box_kind``) restricts the kinds; by default every kind.
    """
    b = boxes.filter(
        F.col("purchase").isNotNull() & F.col("customer").isNotNull() & F.col("variety").isNotNull()
    ).select(F.col("variety").alias("box_kind"), "customer", "total_items", "current_percentage")
    if kinds is not None:
        b = b.join(kinds.select("box_kind").distinct(), "box_kind", "left_semi")
    return b.groupBy("box_kind", "customer").agg(
        F.avg("total_items").alias("total_items"),
        F.avg("current_percentage").alias("current_percentage"),
        F.count(F.lit(1)).alias("count"),
    )


def special_box_profile(boxes: DataFrame, special: str) -> DataFrame:
    """Per customer: mean stems, mean fill and number of bought boxes of kind ``special``.

    The filter on the kind reaches the Parquet scan.
    """
    matching = boxes.filter(
        F.col("purchase").isNotNull() & F.col("customer").isNotNull() & (F.col("variety") == F.lit(special))
    )
    return (
        matching
        .groupBy("customer")
        .agg(
            F.avg("total_items").alias("total_items"),
            F.avg("current_percentage").alias("current_percentage"),
            F.count(F.lit(1)).alias("count"),
        )
    )


def profile_moments(profile: DataFrame) -> DataFrame:
    """One row: mean and sample standard deviation of each profile measure over customers."""
    return profile.agg(
        F.avg("current_percentage").alias("cumean"),
        F.stddev_samp("current_percentage").alias("custd"),
        F.avg("count").alias("comean"),
        F.stddev_samp("count").alias("costd"),
        F.avg("total_items").alias("tmean"),
        F.stddev_samp("total_items").alias("tstd"),
    )


def _z(x: str, mean: str, std: str) -> F.Column:
    # A zero or undefined deviation gives z = 0 for every customer with the measure.
    dev = F.col(std)
    return (
        F.when(F.col(x).isNull(), F.lit(None).cast("double"))
        .when(dev.isNull() | (dev == 0), F.lit(0.0))
        .otherwise((F.col(x) - F.col(mean)) / dev)
    )


def profile_zscores(profile: DataFrame) -> DataFrame:
    """Standardized profile and its feature array [percentage, count, items].

    The one-row moments are joined as a broadcast side; their size is fixed.
    """
    moments = profile_moments(profile).withColumn("_one", F.lit(1))
    z = (
        profile.withColumn("_one", F.lit(1))
        .join(F.broadcast(moments), "_one")
        .select(
            "customer",
            _z("current_percentage", "cumean", "custd").alias("acurrent_percentage"),
            _z("count", "comean", "costd").alias("acount"),
            _z("total_items", "tmean", "tstd").alias("atotal_items"),
        )
    )
    parts = ["acurrent_percentage", "acount", "atotal_items"]
    any_null = F.col(parts[0]).isNull() | F.col(parts[1]).isNull() | F.col(parts[2]).isNull()
    return z.withColumn(
        "features", F.when(any_null, F.lit(None)).otherwise(F.array(*[F.col(p) for p in parts]))
    )


def customer_recency(boxes: DataFrame) -> DataFrame:
    """Per customer with a bought, dated box: recency in days, bought boxes and stems.

    Recency counts days from the customer's last charge date to the latest
    charge date of any bought box, the snapshot's end; it is obtained as a
    scalar subquery, so the plan stays one aggregate by customer.
    """
    bought = boxes.filter(
        F.col("purchase").isNotNull() & F.col("customer").isNotNull() & F.col("charge_date").isNotNull()
    ).withColumn("day", F.to_date(F.col("charge_date").cast("string"), "yyyyMMdd"))
    end = bought.select(F.max("day")).scalar()
    return bought.groupBy("customer").agg(
        F.datediff(end, F.max("day")).alias("recency_days"),
        F.count(F.lit(1)).alias("bought_boxes"),
        F.sum("total_items").alias("stems"),
    )
