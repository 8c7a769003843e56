"""Exact copies, found by splitting the corpus on successive bytes of the texts.

All texts start in one group.  Each step reads the next bytes of the texts that are still in
company and splits every group by them, until a text is alone or has ended.  What ended
together is equal byte by byte, so no digest decides.  Most texts are alone after the first 64
bytes; later steps read wider pieces, and only of texts that are still open.
"""

from __future__ import annotations

from itertools import chain, repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickworth.llm.tables import documents
from clickworth.operators.joins import skew_split_join
from clickworth.runtime import written

# Bytes read by the first steps; the last width is kept from then on.  At most 1,000 pieces are broadcast at once.
WIDTHS = (64, 1024, 16384, 65536)


@F.arrow_udf(StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and everything else as it is."""
    return pc.ascii_lower(texts)


def _split(texts: DataFrame) -> DataFrame:
    """``texts`` (row, doc_id, text, text_sha256) with ``size`` and ``top`` of each row's group of equal texts.

    ``top`` is the greatest (doc_id, row) of the group.  Rows of a large group are not gathered: they
    are counted before the shuffle and told their group by a join that spreads them.
    """
    done: list[DataFrame] = []
    still, start = None, 0
    for width in chain(WIDTHS, repeat(WIDTHS[-1])):
        piece = F.substring("text", start + 1, width)
        if still is None:
            ready = texts.select("row", "doc_id", "text_sha256", F.lit(0).alias("node"), piece.alias("piece"))
        else:
            ready = still.join(texts.where(F.length("text") >= start).select("row", piece.alias("piece")), "row")
        keyed = ready.select("row", "doc_id", "text_sha256", (F.length("piece") < width).alias("ended"),
                             F.concat_ws(":", F.col("node").cast("string"), F.col("piece").cast("string")).alias("key"))
        groups = keyed.groupBy("key").agg(F.count("*").alias("n"), F.count("*").alias("size"),
                                          F.max(F.struct("doc_id", "row")).alias("top"))
        named = written(skew_split_join(keyed, groups, "key", "n", "inner").drop("key"), "exact_copies")
        done.append(named.where("ended or size = 1"))
        still = named.where("not ended and size > 1").select("row", "doc_id", "text_sha256", F.col("top.row").alias("node"))
        if still.isEmpty():
            break
        start += width
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _groups(rows: DataFrame) -> DataFrame:
    text = lower_ascii(F.coalesce("text", F.lit("")))
    texts = rows.select("row", "doc_id", text.alias("text"))
    return _split(written(texts.select("row", "doc_id", F.col("text").cast("binary").alias("text"),
                                       F.sha2("text", 256).alias("text_sha256")), "exact_copies"))


def equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256 (of the text compared).

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty.  Of
    equal texts the row with the greatest doc_id is kept, ``keep_id``; of repeated rows, one; a null
    doc_id comes last.  Other columns are ignored, and an empty table gives an empty one.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return _groups(rows).select("doc_id", F.col("top.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                                (F.col("row") == F.col("top.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`equal_texts` keeps, with all their columns."""
    rows = written(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")),
                   "exact_copies")
    stay = _groups(rows.select("doc.doc_id", "doc.text", "row")).where(F.col("row") == F.col("top.row"))
    return rows.join(stay.select("row"), "row", "left_semi").select("doc.*")


def equal_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with equal texts and name the one that stays."""
    return equal_texts(documents(spark, folder))
