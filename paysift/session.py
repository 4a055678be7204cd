"""Spark session and shared work-folder helpers.

Jobs never create machine-local scratch space on a cluster: intermediate tables and
checkpoints go under the folder named by ``spark.checkpoint.dir``. Only when that
setting is absent (a laptop or a unit test) is a private temporary folder created.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


#: Folder of each table written by ``cut_lineage`` in this run.
_written: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def build_session(app: str = "paysift", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir``; when unset, a private temporary folder is made
    and registered. That only works in local mode, so a cluster without the setting is
    refused: its executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="paysift-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work root (not created yet)."""
    root = checkpoint_root(spark)
    return f"{root}/paysift-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared work folder and read it back.

    Used where a plan is consumed more than once and must see identical rows (for
    example, partition-wise offsets after a global sort), and to keep iterative lineages
    short. Unlike an RDD checkpoint of an uncached plan, the plan is computed once, and
    the stored form is columnar.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _written[stored] = path
    return stored


def release(stored: DataFrame) -> None:
    """Delete the files of a table that ``cut_lineage`` returned, once nothing reads them any more."""
    path = _written.pop(stored, None)
    if path:
        hpath, fs = _fs(stored.sparkSession, path)
        fs.delete(hpath, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``: a note that what precedes it in a job is complete."""
    hpath, fs = _fs(spark, path)
    fs.create(hpath, True).close()
