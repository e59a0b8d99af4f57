"""Structured Streaming jobs.

The jobs keep their progress and state in a checkpoint folder and write each
micro-batch to a folder named by its batch id with ``overwrite``. A batch that
is replayed after a failure rewrites exactly its own folder, so restarts never
lose or repeat rows. Exactly-repeated input rows are dropped by a streaming
``dropDuplicates`` whose keys live in the state store. New streams keep their
state in RocksDB, on disk, so that it may outgrow the memory; a stream that is
started again keeps the store that it began with.

A batch takes files up to a total size, not a number of files: every batch opens
all partitions of the state, which for many small files takes longer than the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import EVENT_COLUMNS, top_k_per_group
from sessionrec.operators.recommend import RULES, rule_recommend
from sessionrec.sources.ingest import RAW_SESSION_SCHEMA, parse_session_lines, split_events, tag_events

TRAIN_EVENT_SCHEMA = "session bigint, aid bigint, ts bigint, type int"
LINE_SCHEMA = "line_id bigint, line string"

#: Size of the input files that make up a batch, about; a larger file is a batch of its own.
BATCH_BYTES = 256 * 1024 * 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_writer(path: str, partition_by=None, result=None):
    def write(df: DataFrame, batch_id: int) -> None:
        w = (result(df) if result else df).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(spark: SparkSession, writer):
    """Start the query with its state in RocksDB. The query keeps its own copy of the settings; the session's stay as they were."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(stream: DataFrame, sink: str, checkpoint: str, partition_by=None, mode: str = "append",
         once: bool = True, result=None):
    """Start the query and wait until it has processed what is available now; without ``once`` it then goes on running.

    What is written of a batch is ``result`` of it, or the batch itself.
    """
    q = (
        stream.writeStream.foreachBatch(_batch_writer(sink, partition_by, result))
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="10 seconds")
    running = _start(stream.sparkSession, q)
    if once:
        running.awaitTermination()
    else:
        running.processAllAvailable()
    return running


def ingest_sessions_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           batch_bytes: int = BATCH_BYTES, once: bool = True) -> DataFrame:
    """Continuously flatten raw session lines from ``source`` into ``sink``.

    Returns the kept events written so far (all of them once the available
    input is processed). Quarantined events sit in the same table under
    ``status=quarantined``.
    """
    raw = (
        spark.readStream.schema(RAW_SESSION_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )
    _run(split_events(raw), sink, checkpoint, partition_by="status", once=once)
    return read_ingested(spark, sink)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(f"{TRAIN_EVENT_SCHEMA}, status string").parquet(sink).filter(F.col("status") == "kept").select(*EVENT_COLUMNS)


def daily_counts_stream(events: DataFrame) -> DataFrame:
    """Running event counts per UTC day, scope and item over distinct events; late rows
    count in their own day however late they come."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int"))
    name = F.when(F.col("type") == 0, "clicks").when(F.col("type") == 1, "carts").otherwise("orders")
    return (
        events.dropDuplicates(EVENT_COLUMNS)
        .select(day.alias("day"), "aid", F.explode(F.array(name, F.lit("all"))).alias("scope"))
        .groupBy("day", "scope", "aid")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def popular_items_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, k: int = 20,
                         batch_bytes: int = BATCH_BYTES, once: bool = True) -> DataFrame:
    """Daily top-k items per scope from the event log read as a stream.

    The stream keeps running counts per ``(day, scope, aid)`` in its state and
    writes the updated counts of every batch; the current top-k is the largest
    count seen for each key, ranked per day and scope (ties smaller aid).
    """
    ev = (
        spark.readStream.schema(TRAIN_EVENT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )
    _run(daily_counts_stream(ev), sink, checkpoint, mode="update", once=once)
    return current_top_items(spark, sink, k)


def current_top_items(spark: SparkSession, sink: str, k: int = 20) -> DataFrame:
    counts = spark.read.parquet(sink).groupBy("day", "scope", "aid").agg(F.max("n_events").alias("n_events"))
    top = top_k_per_group(counts, ["day", "scope"], [F.col("n_events").desc(), F.col("aid")], k)
    return top.select("day", "scope", F.col("rank").cast("int"), "aid", "n_events")


def unusable_input(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be read, with ``line_id``, and events that cannot be mapped, with their session; both with a reason."""
    events = tag_events(parsed.filter("reason is null")).filter("reason is not null").drop("type")
    return parsed.filter("reason is not null").select("line_id", "reason").unionByName(events, allowMissingColumns=True)


def live_recommendations(spark: SparkSession, source: str, neighbors: DataFrame, popular: DataFrame, sink: str,
                         checkpoint: str, k: int = 20, batch_bytes: int = BATCH_BYTES, once: bool = True) -> DataFrame:
    """Lists of ``k`` items per session and action type, kept up to date while session lines arrive in ``source``.

    A session's events may be spread over lines and batches in any order; repeated ones change nothing. The state holds each
    session's distinct events, and a batch makes new lists only for the sessions it touches, by the rules of
    :func:`rule_recommend` with the given ``neighbors`` and ``popular`` items. Lists go to ``<sink>/lists``, lines and events that
    cannot be used to ``<sink>/quarantine``. Returns the current lists, as :func:`current_lists` reads them.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    parsed = parse_session_lines(lines)
    _run(unusable_input(parsed), f"{sink}/quarantine", f"{checkpoint}/quarantine", once=once)
    sessions = tag_events(parsed.filter("reason is null")).filter("reason is null").groupBy("session").agg(
        F.collect_set(F.struct("aid", "ts", "type")).alias("events"))
    _run(sessions, f"{sink}/lists", f"{checkpoint}/lists", mode="update", once=once, result=lambda touched: rule_recommend(
        touched.select("session", F.inline("events")), neighbors, popular, RULES, k))
    return current_lists(spark, f"{sink}/lists")


def current_lists(spark: SparkSession, lists: str) -> DataFrame:
    """``session, type, rank, aid``: what the last batch that touched a session recommends for it."""
    rows = spark.read.schema("list string, session bigint, aid bigint, rank int, batch_id bigint").parquet(lists)
    last = F.max("batch_id").over(Window.partitionBy("session"))
    return rows.withColumn("_last", last).filter("batch_id = _last").select("session", F.col("list").alias("type"), "rank", "aid")
