"""Spark session and shared-storage helpers.

Jobs that must survive lost executors or restarts write their intermediate
tables under the shared folder named by ``spark.checkpoint.dir``.  The
setting is read from the running session; a private folder is created only
for local sessions where it is unset (tests, laptops).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "clickworth", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE with skew joins, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Root folder for tables that must outlive a task, a job or the application.

    It is ``spark.checkpoint.dir`` when the cluster sets it.  Local sessions
    without the setting get a folder under the machine's temp directory;
    anything else is an error, because a machine-local folder is not shared
    between executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = os.path.join(tempfile.gettempdir(), "clickworth-shared")
    os.makedirs(root, exist_ok=True)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root unless the context already has a folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows as earlier ones
    (for example positions assigned after a sampled range sort), so a retried
    task can never observe a different partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def code_fingerprint() -> str:
    """Digest of the library's source files, so state written by other code is never reused."""
    package = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode() + fh.read())
    return digest.hexdigest()[:12]


def run_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """Stable folder for one job's persisted state, keyed by its inputs, settings and the code."""
    digest = hashlib.sha1("|".join(str(p) for p in (*key_parts, code_fingerprint())).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/clickworth/{job}/{digest}"


def new_folder(spark: SparkSession, job: str) -> str:
    """Path of a folder for one run of ``job`` that no other run uses."""
    return f"{shared_root(spark)}/clickworth/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of ``job`` in the shared folder, and read back from there.

    ``inputFiles()`` of the result names the written files.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path`` in whatever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished Spark write (one with a ``_SUCCESS`` marker) exists at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def finished_attempt(spark: SparkSession, path: str, last: str = "") -> str | None:
    """The finished one among the attempts at writing ``path``, each of which has its own folder.

    An attempt is finished when its subfolder ``last``, the last one written, has a ``_SUCCESS`` marker.
    """
    for name in list_children(spark, path):
        if path_exists(spark, f"{path}/{name}/{last}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> str:
    """Folder of the table kept under ``path``; built and written only when no attempt is finished.

    Unfinished attempts of earlier runs are neither read nor touched.
    """
    found = finished_attempt(spark, path)
    if found is None:
        found = f"{path}/{uuid.uuid4().hex}"
        build().write.partitionBy(*partition_by).parquet(found)
    return found


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_signature(spark: SparkSession, *paths: str) -> str:
    """Size and modification time of each input, so persisted state is never reused for changed data."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        parts.append(f"{fs.makeQualified(hp).toString()}:{fs.getContentSummary(hp).getLength()}:"
                     f"{status.getModificationTime()}")
    return "|".join(parts)
