"""Spark session defaults and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "carelake", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    ``master`` is only set when given, so cluster submissions keep their own.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # State of streams lies on disk, so it may outgrow the memory of the executors.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpoint files of a job are removed once their DataFrames are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; a cluster
    session must name a shared folder itself.
    """
    d = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_CONF} to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="carelake-")
        spark.conf.set(WORK_DIR_CONF, d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder for one job's written tables."""
    base = work_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "carelake", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` stored as Parquet in the shared working folder and read back: later steps don't redo its work."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared working folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
