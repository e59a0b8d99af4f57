"""Where jobs write their tables.

Outputs and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that deletes the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
#: Writes under way per session, and the session's own setting.
_writing: dict[SparkSession, tuple[int, str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="sessionrec-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sessionrec/{name}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that start in here give up their shuffle files when they end. Several threads may be in here at once.

    Otherwise the files of all stages of a job stay on disk until the driver happens to collect garbage.
    """
    with _lock:
        count, before = _writing.get(spark, (0, spark.conf.get(SHUFFLE_CLEANUP, "false")))
        _writing[spark] = count + 1, before
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            count, before = _writing.pop(spark)
            if count > 1:
                _writing[spark] = count - 1, before
            else:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return it read back, which also cuts its lineage, so its shuffle files go at once.

    It is read with its own schema, since a partitioned table without rows leaves no file to take one from.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    with shuffles_dropped(df.sparkSession):
        w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Used where a result feeds several later stages or a long lineage would be
    recomputed after an executor loss.
    """
    return write_table(df, job_dir(spark, name))


def write_bucketed(df: DataFrame, path: str, table: str, key: str, order, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in ``buckets`` files by hash of ``key``, each in the given order, and register it as ``table``.

    Aggregates, windows and joins by ``key`` over the table need no shuffle. An existing table of that name is an error.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)
