"""Lags, sequences, gaps, histories and folds against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from clickworth.operators.ordered import contiguous_fold, global_positions


def test_contiguous_fold_sizes(spark):
    df = spark.range(12).select(F.col("id").cast("string").alias("k"))
    pos = global_positions(df.repartition(3), [F.col("k")], "p")
    sizes = pos.groupBy(contiguous_fold(F.col("p"), F.lit(12), 5).alias("f")).count().orderBy("f").collect()
    assert [r["count"] for r in sizes] == [3, 3, 2, 2, 2]


def test_hashed_fold_example(spark):
    from clickworth.functions.measures import hashed_fold
    row = spark.createDataFrame([("abc",)], "k string").select(hashed_fold(F.col("k"))).first()
    assert row[0] == 0
