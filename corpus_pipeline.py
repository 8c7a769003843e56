"""From raw documents to training batches: filter, deduplicate, clean and pack.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor kept; ``run``
writes what a step returns to the shared folder and reads it back for the next, so a lost
executor costs at most the step at hand.

In every stage a null text counts as empty, repeated rows and rows without a doc_id are rows like any other,
further columns pass through unchanged whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.packing import pack_documents
from clickworth.llm.passages import remove_repeats
from clickworth.llm.quality import fit_quality_rules, judged
from clickworth.llm.secrets import new_ledger, redact, scan_column
from clickworth.llm.simhash import simhash_components
from clickworth.llm.tables import documents
from clickworth.runtime import new_folder, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels in ``sf_dir``; without a text none does."""
    rules = fit_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged(docs.select(F.struct("*").alias("doc"), "text"), rules, "quality").where("quality.kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near-duplicates.  Documents without a word are one group."""
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near_duplicates")
    groups = simhash_components(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus; what is nothing but such passages goes."""
    return remove_repeats(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret in the text replaced by its kind, and ``n_chars`` to match."""
    scanned = scan_column(docs.select(F.struct("*").alias("doc")), new_ledger(spark), "doc.text", "secrets")
    text = redact(F.col("doc.text"), F.col("secrets"))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}

    def column(name: str) -> Column:
        value = F.col("doc")[name]
        return (F.when(F.size("secrets") > 0, changed[name]).otherwise(value) if name in changed else value).alias(name)

    return scanned.select(*[column(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the padded training batches."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the batches.

    What stage n returned is kept as ``stage_n`` under ``folder`` (by default a new one in the shared folder),
    so the cleaned texts that the batches refer to are in ``stage_4``.
    """
    folder = folder or new_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs
