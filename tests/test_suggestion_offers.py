"""Suggestions and substitutes of many customers, on made-up varieties and labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from posy.operators import catalog as C


def test_suggestions_are_not_stored_on_the_way(spark, monkeypatch):
    def stored(df):
        raise AssertionError("a table of keys times varieties was stored")

    monkeypatch.setattr(C, "cut_lineage", stored)
    rnd = random.Random(5)
    colour = {f"v{i:02d}": rnd.choice(["red", "white", "pink", "blue", None]) for i in range(40)}
    varieties = spark.createDataFrame([(v, "rose", c) for v, c in colour.items()], "variety_id string, product_group string, color string")
    keys = [*colour, "unlisted"]
    pairs = [(rnd.choice(keys), rnd.choice([*keys, None])) for _ in range(60)]
    wanted = {f"c{i}": set(rnd.sample(["rose red", "rose white", "rose pink", "rose gold"], rnd.randint(1, 3))) for i in range(12)}
    labels = spark.createDataFrame([(c, x) for c, own in wanted.items() for x in own], "customer string, label string")
    got = C.suggestions_with_substitutes(varieties, spark.createDataFrame(pairs, "variety string, replace string"), labels, "customer")
    want = []
    for customer, own in wanted.items():
        inside = {v for v, c in colour.items() if f"rose {c}" in own}
        near = {b for a, b in pairs if a in inside} | {a for a, b in pairs if b in inside}
        want += [(customer, v, "suggested") for v in inside] + [(customer, v, "substitute") for v in near - inside - {None}]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_many_suggestions_take_little_room_in_a_file(spark, tmp_path):
    named = lambda kind, n: spark.range(n).select(F.sha2(F.concat(F.lit(kind), "id"), 256).alias(kind))
    varieties = named("variety_id", 20_000).withColumns({"product_group": F.lit("rose"), "color": F.lit("red")})
    labels = named("customer", 320).withColumn("label", F.lit("rose red"))
    none = spark.createDataFrame([], "variety string, replace string")
    C.suggestions_with_substitutes(varieties, none, labels, "customer").write.parquet(f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6_400_000
    assert sum(f.stat().st_size for f in (tmp_path / "out").glob("*.parquet")) < 64_000_000
