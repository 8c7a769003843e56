"""Secret scanning with a ledger of scanned contents.

A corpus keeps many versions and copies of the same text.  Each distinct content (a blob,
named by its SHA-256) is scanned once per version of each rule; the ledger remembers what
was scanned and what was found, and findings are joined back to every row that holds the
blob.  A later delivery, or a changed rule, costs only the pairs not seen before.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.tables import documents
from clickworth.runtime import shared_root, table_exists


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    version: int
    pattern: str
    flags: int
    group: int
    min_length: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.IGNORECASE | re.ASCII, 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 0, 32),
)

FINDING = "struct<start:int,kind_no:int,kind:string,end:int,rule:string>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<{FINDING}>"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str, int]]:
    """(start, rule number, kind, end) of each secret, in order; positions are code points, ends exclusive."""
    found = [(m.start(), i, r.kind, m.end()) for i, r in enumerate(rules)
             for m in re.finditer(r.pattern, text, r.flags) if m.end(r.group) - m.start(r.group) >= r.min_length]
    return sorted(found)


def _scanner(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    finding = pa.list_(pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("kind", pa.string()),
                                  ("end", pa.int32()), ("rule", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = batch.column("pending").to_pylist()
            found = []
            for text, keys in zip(batch.column("content"), pending, strict=True):
                found.append([{"start": start, "kind_no": i, "kind": kind, "end": end, "rule": rules[i].key}
                              for start, i, kind, end in find_secrets(text.as_py(), rules) if rules[i].key in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob").cast(pa.binary()), pa.array(pending, pa.list_(pa.string())),
                 pa.array(found, finding)], names=["blob", "rules", "findings"])

    return scan


def _blob(content: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


class BlobLedger:
    """Scanned (blob, rule version) pairs and their findings, kept as Parquet under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        if table_exists(self.spark, self.folder):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def scan(self, contents: DataFrame, content: str, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan every pair of a distinct content and a rule version that the ledger lacks, and record it.

        Copies are dropped inside each task before the shuffle, so a text held by a third of
        all rows reaches the scan as one row.
        """
        wanted = F.array(*[F.lit(r.key) for r in rules])
        blobs = (contents.select(_blob(F.col(content)).alias("blob"),
                                 F.coalesce(F.col(content), F.lit("")).alias("content"))
                 .dropDuplicates(["blob"]))
        if table_exists(self.spark, self.folder):
            seen = self.read().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
            blobs = blobs.join(seen, "blob", "left")
            pending = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        else:
            pending = wanted
        unseen = blobs.select("blob", "content", pending.alias("pending")).where(F.size("pending") > 0)
        unseen.mapInArrow(_scanner(rules), LEDGER_SCHEMA).write.mode("append").parquet(self.folder)

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """(blob, findings) of the blobs with a secret under the given rule versions, in text order."""
        current = [r.key for r in rules]
        return (self.read().select("blob", F.filter("findings", lambda f: f["rule"].isin(current)).alias("findings"))
                .where(F.size("findings") > 0)
                .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_set("findings"))).alias("findings")))


def scan_column(docs: DataFrame, ledger: BlobLedger, text: str = "text", found: str = "findings",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column of the secrets in ``text``; a null text has none.

    ``found`` replaces a column of that name.  Every row is returned, repeated rows too.
    """
    ledger.scan(docs, text, rules)
    hits = ledger.findings(rules).withColumnRenamed("findings", "_findings")
    kept = [c for c in docs.columns if c != found]
    keyed = docs.select(*kept, _blob(F.col(text)).alias("_blob"))
    return (keyed.join(hits, keyed["_blob"] == hits["blob"], "left")
            .select(*[keyed[c] for c in kept],
                    F.coalesce("_findings", F.array().cast(f"array<{FINDING}>")).alias(found)))


def new_ledger(spark: SparkSession) -> BlobLedger:
    """An empty ledger in a folder of its own under the shared root."""
    return BlobLedger(spark, f"{shared_root(spark)}/secret-ledger/{uuid.uuid4().hex}")


def redact(text: Column, findings: Column) -> Column:
    """``text`` with every found span replaced by ``[kind]``; a span inside an earlier one goes with it."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(acc: Column, f: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(f["start"] - acc["at"], F.lit(0)))
        mark = F.when(f["start"] >= acc["at"], F.concat(F.lit("["), f["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(acc["done"], gap, mark).alias("done"), F.greatest(acc["at"], f["end"]).alias("at"))

    rest = F.aggregate(findings, start, step, lambda acc: F.concat(
        acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, rest).otherwise(text)


def document_secrets(docs: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Secrets of every document: counts per kind, the spans as ``kind:start:end`` text, and its SHA-256."""
    scanned = scan_column(docs.select("doc_id", "text"), ledger)

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")

    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return scanned.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                          count("hex").alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find passwords, access keys and long hex strings in all documents."""
    return document_secrets(documents(spark, folder), new_ledger(spark))
