"""Readers of the corpus tables and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def chunks(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges that cut a batch into runs of about ``limit`` units; an item is never cut."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
