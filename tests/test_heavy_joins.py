"""Joins on a value that holds most rows: the same result, and no task takes them all."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from leadlens.operators.util import join_heavy


def test_a_dominant_value_is_split_and_nothing_changes(spark):
    many = spark.range(3000).select(
        F.when(F.col("id") % 3 < 2, "").when(F.col("id") % 50 > 0, F.col("id").cast("string")).alias("value"),
        F.lit("phone").alias("kind"), "id")
    few = spark.createDataFrame([("phone", v, n) for n, v in enumerate(["", "", "2", "5", "7", None])], "kind string, value string, n int")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(saved, ("false", "-1"), strict=True):
            spark.conf.set(k, v)
        got = join_heavy(many, few, ["kind", "value"], heavy_rows=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    plain = many.join(few, ["kind", "value"]).select("value", "id", "n").collect()
    assert Counter((g.value, g.id, g.n) for g in got) == Counter(map(tuple, plain)) and len(got) > 4000
    assert max(Counter(g.task for g in got).values()) < len(got) / 2
