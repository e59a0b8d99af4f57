"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table


def shard_by_bytes(documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document.

    Documents keep the order of doc_id, and the order is cut where the running size passes equal parts of the total, so
    two shards differ by about one document. ``size`` is the text's UTF-8 bytes plus 1. ``slot`` counts from 0 in each
    shard. ``grown_shard`` is null: with one more shard, every cut moves.

    The running size comes from sums inside range partitions and the totals of the partitions before, so no task
    sees all rows. Null and empty texts have size 1, rows without doc_id come first, repeated rows each get a
    slot. Other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    sizes = materialize(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), spark, "sizes")
    ranged = materialize(sizes.repartitionByRange("doc_id", "text_crc32").withColumn(
        "part", F.spark_partition_id()), spark, "ranged_sizes")

    # One row per partition, so these windows stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))

    order = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = materialize(ranged.join(F.broadcast(parts), "part").select(
        "doc_id", "size", "text_crc32", F.floor(middle * shards / F.col("total")).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("place")), spark, "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"))
