"""Bucketed ordered operators equal plain windows, including a group that holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickworth.operators.ordered import (
    contiguous_fold, global_positions, hour_bucket, lag_within_groups, rank_within_groups, with_id_bucket,
)


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randrange(40)}"
        key = "".join(rng.choice("0123456789abcdef") for _ in range(6))
        ts = None if rng.random() < 0.05 else f"2025-06-{rng.randrange(1, 29):02d} {rng.randrange(24):02d}:00:00"
        out.append((g, key, ts, float(i)))
    return out


def test_lag_by_id_equals_window_and_spreads_a_hot_group(spark):
    """The ids differ only after a long common start."""
    rows = spark.createDataFrame(_rows(), "g string, k string, t string, v double").withColumn("k", F.concat(F.lit("session:0000"), "k"))
    df = rows.dropDuplicates(["g", "k"])
    parted = with_id_bucket(df, "g", "k", "b", rows, points=100)
    hot = parted.where("g = 'hot'").groupBy("b").count().agg(F.count("*").alias("parts"), F.max("count").alias("largest")).first()
    assert hot["parts"] > 30 and hot["largest"] < 300
    got = lag_within_groups(parted, ["g"], [F.col("k").asc()], F.struct("k"), ["v", "k"], F.col("b"))
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", F.lag("v").over(w).alias("prev_v"), F.lag("k").over(w).alias("prev_k"))
    a = sorted(tuple(r) for r in got.select("g", "k", "prev_v", "prev_k").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_lag_by_time_nulls_last_equals_window(spark):
    df = spark.createDataFrame(_rows(), "g string, k string, t string, v double") \
        .dropDuplicates(["g", "k"]).withColumn("ts", F.to_timestamp_ntz("t"))
    order = [F.col("ts").asc_nulls_last(), F.col("k").asc()]
    got = lag_within_groups(df, ["g"], order, F.struct(F.col("ts").isNull(), "ts", "k"), ["k"], hour_bucket("ts"))
    want = df.select("g", "k", F.lag("k").over(Window.partitionBy("g").orderBy(*order)).alias("prev_k"))
    assert sorted(tuple(r) for r in got.select("g", "k", "prev_k").collect()) == sorted(tuple(r) for r in want.collect())


def test_rank_with_ties_equals_window(spark):
    df = spark.createDataFrame(_rows(), "g string, k string, t string, v double").withColumn("ts", F.to_timestamp_ntz("t"))
    got = rank_within_groups(df, ["g"], [F.col("ts").asc_nulls_last()], hour_bucket("ts"), "r")
    want = df.select("g", "v", F.rank().over(Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last())).alias("r"))
    assert sorted(tuple(r) for r in got.select("g", "v", "r").collect()) == sorted(tuple(r) for r in want.collect())


def test_global_positions_are_a_permutation_in_order(spark):
    df = spark.createDataFrame(_rows(), "g string, k string, t string, v double").repartition(7)
    got = global_positions(df, [F.col("k").asc(), F.col("v").asc()], "p").select("k", "v", "p").collect()
    by_pos = [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["p"])]
    assert [r["p"] for r in sorted(got, key=lambda r: r["p"])] == list(range(len(got)))
    assert by_pos == sorted(by_pos)


def test_contiguous_fold_block_sizes(spark):
    for n in (5, 7, 12, 13, 101):
        df = spark.range(n)
        sizes = df.groupBy(contiguous_fold(F.col("id"), F.lit(n), 5).alias("f")).count().orderBy("f").collect()
        q, r = divmod(n, 5)
        assert [s["count"] for s in sizes] == [q + 1] * r + [q] * (5 - r)
