"""Learned suggestions: each customer's taste, factored from who bought what."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

TOP = 10
RANK, REGULARIZATION, CONFIDENCE, ROUNDS = 8, 0.5, 1.0, 4


def numbered(keys: DataFrame, into: str) -> DataFrame:
    """``keys`` with consecutive numbers from 0, without bringing the rows together."""
    stored = cut_lineage(keys.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    # One row for each partition of the input.
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return stored.withColumn("_part", part).join(starts, "_part").select(*keys.columns, number.cast("int").alias(into))


def fit_taste(bought: DataFrame, path: str, seed: int = 1) -> None:
    """Learn from ``bought`` (customer, label, each pair once) and store the model and its inputs under ``path``."""
    customers = numbered(bought.select("customer").distinct(), "customer_no")
    # The more customers a label has, the smaller its rank; ties by label. One row for each label of the catalogue.
    order = Window.orderBy(F.col("customers").desc(), "label")
    labels = bought.groupBy("label").agg(F.count(F.lit(1)).alias("customers")).withColumn("label_no", F.row_number().over(order))
    customers.write.parquet(f"{path}/customers")
    labels.write.parquet(f"{path}/labels")
    spark = bought.sparkSession
    customers, labels = (spark.read.parquet(f"{path}/{name}") for name in ("customers", "labels"))
    bought.join(customers, "customer").join(labels, "label").select("customer_no", "label_no").write.parquet(f"{path}/bought")
    pairs = spark.read.parquet(f"{path}/bought").withColumn("rating", F.lit(1.0))
    if not pairs.isEmpty():
        als = ALS(
            userCol="customer_no", itemCol="label_no", rank=RANK, regParam=REGULARIZATION, alpha=CONFIDENCE,
            maxIter=ROUNDS, implicitPrefs=True, nonnegative=True, seed=seed,
        )
        als.fit(pairs).write().save(f"{path}/model")


def suggest_by_taste(spark: SparkSession, path: str, top: int = TOP) -> DataFrame:
    """(customer, position, label, score): the ``top`` labels that suit each customer best among those it never bought.

    Customers are asked for in groups that bought about as many labels. For
    each, the model gives so many labels that ``top`` are left without those.
    """
    bought = spark.read.parquet(f"{path}/bought")
    if bought.isEmpty():
        return spark.createDataFrame([], "customer string, position int, label string, score double")
    model = ALSModel.load(f"{path}/model")
    held = bought.groupBy("customer_no").agg(F.count(F.lit(1)).alias("n"), F.collect_set("label_no").alias("own"))
    held = cut_lineage(held.withColumn("digits", F.length(F.bin("n"))))
    best = None
    for (digits,) in held.select("digits").distinct().orderBy("digits").collect():  # at most one for each doubling
        group = held.filter(F.col("digits") == digits)
        found = model.recommendForUserSubset(group, top + (1 << digits) - 1).join(group, "customer_no")
        new = F.filter("recommendations", lambda r: ~F.array_contains("own", r["label_no"]))
        found = found.select("customer_no", F.posexplode(F.slice(new, 1, top)).alias("at", "r"))
        best = found if best is None else best.unionByName(found)
    customers, labels = (spark.read.parquet(f"{path}/{name}") for name in ("customers", "labels"))
    return (
        best.select("customer_no", (F.col("at") + 1).alias("position"), "r.label_no", F.col("r.rating").cast("double").alias("score"))
        .join(customers, "customer_no").join(labels, "label_no").select("customer", "position", "label", "score")
    )


def taste_quality(suggestions: DataFrame, later: DataFrame, path: str, top: int = TOP) -> DataFrame:
    """One row: how many first-time purchases in ``later`` were suggested, and how many a list of popular labels names.

    ``later`` has (customer, label). Counted are pairs of a known customer and
    a known label that it had not bought. The popular list of a customer holds
    the ``top`` labels with the most customers among those that it had not bought.
    """
    spark = later.sparkSession
    customers, labels, bought = (spark.read.parquet(f"{path}/{name}") for name in ("customers", "labels", "bought"))
    pairs = later.select("customer", "label").distinct().join(customers, "customer").join(labels, "label")
    first = pairs.join(bought, ["customer_no", "label_no"], "left_anti")
    own = bought.groupBy("customer_no").agg(F.collect_set("label_no").alias("own"))
    more_popular = F.size(F.filter("own", lambda n: n < F.col("label_no")))
    return (
        first.join(own, "customer_no").join(suggestions.select("customer", "label", F.lit(1).alias("named")), ["customer", "label"], "left")
        .agg(F.count(F.lit(1)).alias("first_purchases"), F.count("named").alias("suggested"),
             F.count_if(F.col("label_no") - more_popular <= top).alias("popular"))
    )
