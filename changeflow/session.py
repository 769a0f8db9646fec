"""Spark session and shared working folders.

Every job in this package runs on a plain SparkSession.  Two settings matter
for correct results and are applied by :func:`get_session`:

* ``spark.sql.session.timeZone=UTC`` - log times are UTC instants and days are
  UTC dates; a local zone would shift day boundaries.
* adaptive execution with skew-join handling, so a hot key on the large side
  of a join is split at run time instead of landing in one task.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage;
:func:`work_dir` only invents a local folder when nothing is configured (for
example in tests on one machine).
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(app: str = "changeflow", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster configures it.

    Reads ``spark.checkpoint.dir``.  When it is unset, a run in one local
    process gets a fresh local folder; on a cluster that is an error, as
    executors would not see each other's files.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="changeflow-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _file(spark: SparkSession, path: str):
    """A path with its Hadoop file system, so that shared storage of any kind works."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, in place of an earlier one."""
    system, file = _file(spark, path)
    out = system.create(file, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    system, file = _file(spark, path)
    source = system.open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, hidden files left out; none if there is no such folder."""
    system, file = _file(spark, path)
    names = [status.getPath().getName() for status in system.listStatus(file)] if system.exists(file) else []
    return [name for name in names if not name.startswith((".", "_"))]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in a folder."""
    system, file = _file(spark, path)
    return system.getContentSummary(file).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this process has written."""
    system, file = _file(spark, path)
    system.delete(file, True)


_temporary = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`materialize` writes inside the block when the block ends."""
    outer, _temporary.paths = getattr(_temporary, "paths", None), []
    try:
        yield
    finally:
        paths, _temporary.paths = _temporary.paths, outer
        for path in paths:
            remove(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds two branches of a plan that
    Spark cannot share (for example a table joined with an aggregate of
    itself): the input is computed once instead of twice, each branch reads
    only its columns, and a lost executor does not force the whole input to be
    recomputed.
    """
    path = work_dir(df.sparkSession, "stored")
    if getattr(_temporary, "paths", None) is not None:
        _temporary.paths.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
