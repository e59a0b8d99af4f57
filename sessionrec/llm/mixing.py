"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

MOST_EPOCHS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes by weight. A target
    stops at three times its source's size; what is left over goes to the others by weight until none is above.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))).withColumn(
        "cap", F.col("source_size") * MOST_EPOCHS).withColumn("total", F.sum("source_size").over(everything))
    # In order of cap per weight, the sources up to some place stop at their cap and the others share the rest.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    share = (F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    shared = weighed.withColumn("share", share).withColumn(
        "share", F.when(F.col("cap") / F.col("weight") > F.col("share"), F.col("share")))
    common = F.first("share", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return shared.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(common * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def _placed(documents: DataFrame, row: Column, seed: int) -> DataFrame:
    """Each document's ``row``, its words, and its random place: a ``key``, in a ``slice`` of all keys of its ``origin``."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return documents.select(
        row.alias("row"), F.struct("source").alias("origin"), key.alias("key"), F.shiftright(key, 54).alias("slice"),
        F.xxhash64("text").alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))


def _taken(placed: DataFrame) -> DataFrame:
    """Add ``source_size, target, taken, copies`` to the rows of :func:`_placed`."""
    spark = placed.sparkSession
    slices = materialize(placed.groupBy("origin", "slice").agg(F.sum("size").alias("words")), spark, "slice_words")
    targets = source_targets(slices.groupBy("origin.source").agg(F.sum("words").alias("source_size")))
    passed = F.sum("words").over(Window.partitionBy("origin").orderBy("slice"))
    before = slices.withColumn("slice_before", passed - F.col("words")).join(
        targets.select(F.struct("source").alias("origin"), "source_size", "target"), "origin").drop("words")

    order = Window.partitionBy("origin", "slice").orderBy("key", "size", "mark").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        placed.withColumn("running", F.sum("size").over(order))
        .join(before, ["origin", "slice"])
        .withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")
                    - F.col("slice_before") - F.col("running") + F.col("size"))
        .select("row", "size", "source_size", "target",
                (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "rest"))).cast("long").alias("taken"),
                (F.col("epochs") + (F.col("rest") > F.col("size") / 2).cast("int")).cast("int").alias("copies")))


def mix_sources(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every document.

    ``size`` is the number of words. Each source's documents stand in random order, by a hash of doc_id and
    ``seed``; the mix takes whole passes over them and then the first ones up to the source's target, to the word.
    ``taken`` counts the words taken, repeats included; ``copies`` is the same in whole documents, the last one
    counting when at least half of it is taken.

    Words are summed per source and slice of the hash range first, so a source of any size spreads over many tasks.
    Null and empty texts have no words: nothing is taken of them, and they are copied when their place is. Rows
    without doc_id share one place; a repeated row counts each time. Other columns are ignored.
    """
    placed = _placed(documents, F.col("doc_id").cast("long"), seed)
    return _taken(materialize(placed, documents.sparkSession, "word_counts")).withColumnRenamed("row", "doc_id")


def mixed_copies(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The documents themselves, each as often as :func:`mix_sources` copies it, with all their columns and no others.

    Every row is counted by itself, whatever its doc_id: null, unique or on several texts.
    """
    every = _taken(_placed(documents, F.struct("*"), seed)).where("copies > 0")
    return every.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))
