"""Padded training batches: length buckets that minimise padding, filled to a token budget.

The model reads bytes, so a sequence's length is its UTF-8 bytes plus an end mark.  The
histogram of lengths has at most ``max_length`` entries whatever the corpus holds, so
the best bucket boundaries are found exactly on the driver; everything per document is
DataFrame expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.tables import documents
from clickworth.operators.ordered import global_positions


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least total padding.

    Dynamic programming over the sorted distinct ``lengths``: the best cut of the first j
    lengths into b buckets extends the best cut of a shorter run into b - 1 buckets.
    """
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths.astype(np.float64))])
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    choices = []
    for _ in range(min(buckets, n)):
        step, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        step[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            choice[j] = cost.argmin()
            step[j] = cost[choice[j]]
        choices.append(choice)
        best = step
    bounds, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = int(choice[j])
    return bounds[::-1]


def pack_documents(docs: DataFrame, max_length: int = 8192, buckets: int = 16,
                   tokens_per_batch: int = 65536, seed: int = 29) -> DataFrame:
    """Batch and slot of every piece of every row of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    A document longer than ``max_length`` becomes several pieces, so nothing is cut off:
    piece ``part`` covers ``length`` tokens from ``start``.  A batch holds pieces of one
    bucket, padded to ``padded_length``, and at most ``tokens_per_batch`` padded tokens
    (always at least one piece).  Pieces are shuffled reproducibly before batches form.  A
    null or empty text is a piece with only the end mark; repeated rows are packed
    separately; an empty table gives an empty result.
    """
    total = (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1).cast("bigint")
    pieces = (docs.select("doc_id", total.alias("total"))
              .select("doc_id", "total", F.explode(F.sequence(
                  F.lit(0), F.floor((F.col("total") - 1) / max_length).cast("int"))).alias("part"))
              .withColumn("start", F.col("part").cast("bigint") * max_length)
              .withColumn("length", F.least(F.lit(max_length), F.col("total") - F.col("start")).cast("int"))
              .drop("total"))
    histogram = sorted(tuple(r) for r in pieces.groupBy("length").count().collect())  # at most max_length rows
    lengths = np.array([r[0] for r in histogram], dtype=np.int64)
    counts = np.array([r[1] for r in histogram], dtype=np.int64)
    bounds = best_boundaries(lengths, counts, buckets) or [max_length]

    upto = np.searchsorted(lengths, bounds, side="right")
    ends = np.concatenate([[0], np.cumsum(counts)])[upto]
    rows_before = [0, *ends[:-1].tolist()]
    per_batch = [max(1, tokens_per_batch // b) for b in bounds]
    in_bucket = [int(e - s) for s, e in zip(rows_before, ends, strict=True)]
    batches = [-(-n // p) for n, p in zip(in_bucket, per_batch, strict=True)]
    batches_before = np.concatenate([[0], np.cumsum(batches)])[:-1].tolist()

    bucket = sum(((F.col("length") > b).cast("int") for b in bounds[:-1]), F.lit(0))
    numbered = global_positions(
        pieces.withColumn("bucket", bucket).withColumn("mix", F.xxhash64("doc_id", "part", F.lit(seed))),
        ["bucket", "mix", "doc_id", "part"])

    def of_bucket(values: list[int]):
        return F.array(*[F.lit(int(v)).cast("bigint") for v in values])[F.col("bucket")]

    rank = F.col("position") - of_bucket(rows_before)
    slot = rank % of_bucket(per_batch)
    return numbered.select(
        "doc_id", "part", "start", "length", "bucket", of_bucket(bounds).cast("int").alias("padded_length"),
        (of_bucket(batches_before) + ((rank - slot) / of_bucket(per_batch)).cast("bigint")).alias("batch_id"),
        slot.cast("int").alias("slot"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into padded batches of at most 65,536 tokens."""
    return pack_documents(documents(spark, folder))
