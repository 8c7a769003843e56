"""Reproducible shuffle of a corpus into shards of equal row count.

Every row gets its global row number (rows ordered by id), and a keyed permutation of
``0..n-1`` turns that number into a place in the shuffled corpus.  Shard and slot are
arithmetic on the place, so they can be computed for any row number without a table and
come out the same on every cluster.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.tables import documents
from clickworth.operators.ordered import global_positions

ROUNDS = 4


def _feistel(value: Column, rows: int, columns: int, seed: int) -> Column:
    """Keyed bijection of ``0..rows*columns-1``: a Feistel network on (value div columns, value mod columns)."""
    right = value % columns
    left = ((value - right) / columns).cast("bigint")
    for r in range(ROUNDS):
        if r % 2 == 0:
            left = (left + F.pmod(F.xxhash64(right, F.lit(seed + r)), F.lit(rows))) % rows
        else:
            right = (right + F.pmod(F.xxhash64(left, F.lit(seed + r)), F.lit(columns))) % columns
    return left * columns + right


def permuted(position: Column, total: int, seed: int) -> Column:
    """Place of row number ``position`` in a seeded permutation of ``0..total-1``.

    The Feistel network permutes the smallest near-square grid that holds ``total`` values.
    A value that lands in the grid's surplus is permuted again until it falls inside; a
    cycle can cross the surplus at most once per surplus value, which bounds the walk.
    """
    rows = max(1, math.isqrt(max(total - 1, 0)) + 1)
    columns = max(1, -(-total // rows))
    surplus = rows * columns - total
    first = _feistel(position, rows, columns, seed)
    if surplus == 0:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(surplus)), first,
                         lambda at, _: F.when(at < total, at).otherwise(_feistel(at, rows, columns, seed)))
    return F.when(first < total, first).otherwise(walked)


def shard_documents(docs: DataFrame, num_shards: int = 16, seed: int = 17) -> DataFrame:
    """Shard and slot of every row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Row counts of shards differ by at most one, and slots of a shard run from 0 without
    gaps.  ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its unsigned
    checksum; a null text counts as empty.  Rows are numbered by doc_id (null first), ties
    by text; rows equal in both are interchangeable.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    numbered = global_positions(keys, [F.col("doc_id").asc_nulls_first(), "text_hash", "size"], "row_number")
    total = numbered.count()
    place = numbered.withColumn("place", permuted(F.col("row_number"), total, seed))
    shard = F.col("place") % num_shards
    return place.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.cast("int").alias("shard"),
                        ((F.col("place") - shard) / num_shards).cast("bigint").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shuffled shards of equal row count."""
    return shard_documents(documents(spark, folder))
