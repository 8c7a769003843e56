"""Exact top-k search by inner product with a uniform threshold in three phases.

1. Every block of candidates lists its best for each query by the first quarter of the dimensions.
   The whole scores of what is listed give a cutoff that the k-th best score cannot lie below.
2. The cutoffs go to all blocks with the queries.  A block adds up three quarters of the dimensions; the
   rest can add no more than the product of both vectors' lengths there.
3. The rest is computed only for the entries that can still reach the cutoff, and the best k remain.

Queries are copied to the blocks of candidates, so there are more tasks the more candidates there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickworth.runtime import reliable_checkpoint

LISTED = 8  # entries of a local list for each one wanted
SCORES = "query_id bigint, vec_id bigint, score bigint"
EXACT = 2.0**53


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers of one width, in the smallest type that holds them; a shorter vector ends in zeros."""
    lists = vectors.combine_chunks()
    lengths, values = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
    kind = np.promote_types(np.min_scalar_type(values.min(initial=0)), np.min_scalar_type(-values.max(initial=0) - 1))
    out = np.zeros((len(lists), lengths.max(initial=0)), kind)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def comparable(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in one width, as floating point where that holds every sum of products exactly."""
    width = min(queries.shape[1], vectors.shape[1])
    largest = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if largest < EXACT else np.int64
    return queries[:, :width].astype(kind), vectors[:, :width].astype(kind)


def local_list(queries: np.ndarray, vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and whole score of the ``size`` vectors that score best on a quarter of the dimensions."""
    quarter, n = -(-queries.shape[1] // 4), min(size, len(vectors))
    first = queries[:, :quarter] @ vectors[:, :quarter].T
    v = np.argpartition(-first, n - 1, axis=1)[:, :n]
    scores = np.einsum("qd,qvd->qv", queries, vectors[v])
    return np.repeat(np.arange(len(queries)), n), v.ravel(), scores.ravel()


def rest_of_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors @ query


def sufficient(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of all pairs that reach the query's cutoff."""
    seen = 3 * queries.shape[1] // 4
    scores = queries[:, :seen] @ vectors[:, :seen].T
    others = np.ascontiguousarray(vectors[:, seen:])
    lengths = np.linalg.norm(others.astype(float), axis=1) * (1 + 1e-9)  # above any rounding
    found = []
    for i, (query, cutoff) in enumerate(zip(queries[:, seen:], cutoffs, strict=True)):
        v = np.flatnonzero(scores[i] + np.linalg.norm(query.astype(float)) * lengths >= cutoff)
        score = scores[i, v] + rest_of_scores(query, others[v])
        enough = score >= cutoff
        found.append((np.full(enough.sum(), i), v[enough], score[enough]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def best_of_each(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each query, equal scores by id."""
    order = np.lexsort((ids, -scores, q))
    q = q[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}_vectors"], row[f"{side}_kind"]).reshape(len(ids), -1)


def _search(k: int, listing: bool):
    """Each block's ``k`` best for every query: of the local lists or, without ``listing``, of all that reach the cutoffs."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                (ids, queries), (others, vectors) = _unpacked(row, "query"), _unpacked(row, "vec")
                queries, vectors = comparable(queries, vectors)
                # one more than wanted: the query itself may be among them
                q, v, score = (local_list(queries, vectors, LISTED * (k + 1)) if listing else
                               sufficient(queries, vectors, np.frombuffer(row["query_cutoffs"], np.int64)))
                keep = np.flatnonzero(ids[q] != others[v])
                keep = keep[best_of_each(q[keep], others[v[keep]], score[keep], k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[q[keep]], pa.int64()), pa.array(others[v[keep]], pa.int64()),
                     pa.array(score[keep].astype(np.int64))], names=["query_id", "vec_id", "score"])
    return search


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(vectors: DataFrame, count: int, side: str) -> DataFrame:
    """``count`` blocks of about equal size, dealt by a hash of the id, each one row of packed numbers."""
    def pack(rows: pa.Table) -> pa.Table:
        matrix = _matrix(rows["v"])
        ids, cutoffs = (rows[n].to_numpy().astype(np.int64).tobytes() for n in ("vec_id", "cutoff"))
        return pa.table({"block": rows["block"][:1], f"{side}_ids": [ids], f"{side}_vectors": [matrix.tobytes()],
                         f"{side}_kind": [matrix.dtype.str], f"{side}_cutoffs": [cutoffs]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return vectors.withColumn("block", block).groupBy("block").applyInArrow(
        pack, f"block int, {side}_ids binary, {side}_vectors binary, {side}_kind string, {side}_cutoffs binary")


def top_k(vectors: DataFrame, every: int = 50, k: int = 5, query_block: int = 1024, block: int = 4096) -> DataFrame:
    """The ``k`` best other rows for each query of ``vectors`` (``vec_id``, ``embedding``): query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``.  Components count as
    ``floor(256 * x)`` and scores are integer inner products; equal scores go to the smaller
    vec_id.  Rows with a null id, a null vector, or a null or non-finite component take no part.
    Rows that share a vec_id count as one, the greatest vector; where widths differ, missing
    components are zero.  Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    table = reliable_checkpoint(vectors.where(F.coalesce(usable, F.lit(False)))
                                .select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v"))
                                .groupBy("vec_id").agg(F.max("v").alias("v")))
    lowest = F.lit(-(2**62))  # a query with fewer than k known scores has no cutoff
    table = table.withColumn("cutoff", lowest)
    asked = table.where(F.col("vec_id") % every == 0)
    count, query_count = (max(1, -(-rows.count() // size)) for rows, size in ((table, block), (asked, query_block)))
    candidates = reliable_checkpoint(_blocks(table, count, "vec").drop("vec_cutoffs"))

    def searched(queries: DataFrame, listing: bool) -> DataFrame:
        """Every block of queries meets every block of candidates, where the candidates are."""
        copies = _blocks(queries, query_count, "query").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        # the copies are far larger than what they are made of: a join chosen by that size would broadcast them
        return candidates.hint("merge").join(copies, "block").mapInArrow(_search(k, listing), SCORES)

    cutoffs = _best(searched(asked, True), k).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    known = asked.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "v", F.when(F.col("n") >= k, F.col("least")).otherwise(lowest).alias("cutoff"))
    return _best(searched(known, False), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"))
