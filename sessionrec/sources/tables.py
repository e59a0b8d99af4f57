"""Readers for the input tables.

Every reader selects only the columns it needs, so Parquet column pruning
reaches the scan, and takes the folder as an argument.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.functions.columns import EVENT_COLUMNS

#: Events that one task sorts, de-duplicates or pairs within their sessions, about.
TASK_EVENTS = 350_000
#: Items of sessions whose neighbours one task adds up and orders, about. Each has up to some hundred.
TASK_ITEMS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def in_parts(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Hash-partition ``df`` by ``key`` in ``parts`` parts. Few parts are left to Spark, which then keeps all cores busy."""
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(parts, key)


def by_session(events: DataFrame) -> DataFrame:
    """Hash-partition events by session, in parts that fit a task's memory however long the log is.

    Events shrink to a few bytes in a shuffle, so parts merged by their shuffled size hold many millions of them. A long
    log therefore gets parts of ``TASK_EVENTS`` by the rows of the files it comes from, which their footers tell: a task
    needs the same memory for any log.
    """
    spark = events.sparkSession
    files = [unquote(f) for f in events.inputFiles() if f.endswith(".parquet")]
    parts = -(-spark.read.parquet(*files).count() // TASK_EVENTS) if files else 0
    return in_parts(events, "session", parts)


def unique_events(events: DataFrame) -> DataFrame:
    """Drop exact repeated events.

    The log is hash-partitioned by session first: that one shuffle serves the
    de-duplication and every later window or aggregate keyed by session, which
    Spark then plans without another exchange.
    """
    return by_session(events.select(*EVENT_COLUMNS)).dropDuplicates()


def train_events(spark: SparkSession, data_dir: str, unique: bool = True) -> DataFrame:
    ev = read_table(spark, data_dir, "train_events", EVENT_COLUMNS).select(
        F.col("session").cast("long"),
        F.col("aid").cast("long"),
        F.col("ts").cast("long"),
        F.col("type").cast("int"),
    )
    return unique_events(ev) if unique else ev


def test_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_sessions", ["session", "events"])


def test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_labels", ["session", "type", "ground_truth"])


def submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_rows", ["source", "session_type", "labels"])


def ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranker_scores")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_vectors", ["aid", "vector"])


def session_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_factors", ["session", "vector"])
