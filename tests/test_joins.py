"""The hot-key split join equals the plain join."""

from pyspark.sql import functions as F

from clickworth.operators.joins import skew_split_join


def test_skew_split_join_equals_plain_join(spark):
    left = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"), F.col("id"))
    counts = left.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("w"))
    right = counts.select("k", "w", (F.length("k") * 10).alias("v")).where(F.col("k") != "k3")
    got = skew_split_join(left, right, "k", "w", "left", share=0.1)
    want = left.join(right.drop("w"), "k", "left")
    assert sorted(map(tuple, got.select("k", "id", "v").collect()), key=repr) == \
        sorted(map(tuple, want.select("k", "id", "v").collect()), key=repr)
    inner = skew_split_join(left, right, "k", "w", "inner", share=0.1)
    assert inner.count() == left.join(right, "k").count()
    weights = dict(right.select("k", "w").collect())
    assert [k for k, w in weights.items() if w >= 0.1 * sum(weights.values())] == ["hot"]  # one key is split off
