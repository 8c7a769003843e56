"""Declared-schema readers for the click logs and the held-out labels.

An event log has one row per logged event.  Every column is text except the
optional label ``session_value``; times stay as the raw text and are parsed
by :mod:`clickworth.functions.times`, so no row is lost to a bad value.
Nothing is inferred: columns are selected and cast by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickworth.runtime import path_exists

EVENT_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "user_id", "user_session")
LABEL = "session_value"

TEST_EVENT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EVENT_COLUMNS])
TRAIN_EVENT_SCHEMA = StructType(TEST_EVENT_SCHEMA.fields + [StructField(LABEL, DoubleType(), True)])
LABEL_SCHEMA = StructType([
    StructField("user_session", StringType(), True),
    StructField(LABEL, DoubleType(), True),
])


def _project(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_event_log(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Read a Parquet event log with the declared schema (label column only when ``labelled``)."""
    schema = TRAIN_EVENT_SCHEMA if labelled else TEST_EVENT_SCHEMA
    return _project(spark.read.schema(schema).parquet(path), schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV: every field as text, then cast by column name.

    Empty fields become null; all other text is kept exactly (no trimming).  Column order
    in the file does not matter.  Quoted fields may hold commas, line ends and doubled quotes.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"').option("multiLine", True).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.when(F.col(f.name) != "", F.col(f.name)).try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def read_event_csv(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Read a CSV event log with the declared schema (label column only when ``labelled``)."""
    return read_csv(spark, path, TRAIN_EVENT_SCHEMA if labelled else TEST_EVENT_SCHEMA)


def read_event_stream(spark: SparkSession, path: str, labelled: bool,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Structured Streaming read of Parquet event files with the declared schema.

    ``path`` is a folder that receives files, or a single file (read through a one-file
    glob, since the file source watches folders).
    """
    schema = TRAIN_EVENT_SCHEMA if labelled else TEST_EVENT_SCHEMA
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _project(reader.parquet(path), schema)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read held-out session values (``user_session``, ``session_value``) from Parquet."""
    return _project(spark.read.schema(LABEL_SCHEMA).parquet(path), LABEL_SCHEMA)


@dataclass(frozen=True)
class EventTables:
    """The three tables of one delivery, found by name under a folder.

    A table is ``<name>.parquet``, or ``<name>.csv`` (a headered file or a folder of them) where
    there is no Parquet form.
    """

    folder: str

    def path(self, spark: SparkSession, name: str) -> str:
        base = f"{self.folder.rstrip('/')}/{name}"
        return f"{base}.csv" if not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv") \
            else f"{base}.parquet"

    def _read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        path = self.path(spark, name)
        if path.endswith(".csv"):
            return read_csv(spark, path, schema)
        return _project(spark.read.schema(schema).parquet(path), schema)

    def train(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "train_events", TRAIN_EVENT_SCHEMA)

    def test(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "test_events", TEST_EVENT_SCHEMA)

    def labels(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "test_labels", LABEL_SCHEMA)
