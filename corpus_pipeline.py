"""From raw documents to packed training sequences.

Each stage works on the documents that the one before kept and returns documents with the same columns; the last one
returns where each piece of each document stands in the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.exact_duplicates import exact_duplicates
from sessionrec.llm.mixing import mixed_copies
from sessionrec.llm.near_duplicates import near_duplicates
from sessionrec.llm.packing import pack_documents
from sessionrec.llm.toxicity import drop_toxic, train
from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table


def _one_of_each(documents: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``groups`` marks as kept, and those without doc_id.

    ``groups`` tells documents apart by doc_id. Where a doc_id repeats, rows are numbered in its order and the numbers
    stand in for it, so that each row is judged by itself.
    """
    key, rows, named = "doc_id", documents, documents
    if not documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key = "_row"
        rows = materialize(documents.sort("doc_id", F.monotonically_increasing_id()).withColumn(
            key, F.monotonically_increasing_id()), documents.sparkSession, "numbered_rows")
        named = rows.withColumn("doc_id", F.when(F.col("doc_id").isNotNull(), F.col(key)))
    dropped = groups(named).where("not kept").select(F.col("doc_id").alias(key))
    return rows.join(dropped.hint("shuffle_hash"), key, "left_anti").select(documents.columns)


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels does not call toxic. Without labels to learn from, all stay."""
    return drop_toxic(documents, train(documents, read_table(spark, data_dir, "labels")))


def remove_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts. Empty texts are such a group; rows without doc_id stay."""
    return _one_of_each(documents, exact_duplicates)


def remove_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles that agree by 80 per cent or more."""
    return _one_of_each(documents, partial(near_duplicates, percent=80, width=5))


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that each source comes near its target share of the words.

    Null sources are one source. Null and empty texts add no words and go or stay with their place in the random order.
    Each row counts by itself, also one without doc_id or with that of another.
    """
    return mixed_copies(documents)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024. Null and empty texts are an end mark alone; every row is packed."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared folder."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, data_dir), spark, name.replace(" ", "_"))
    return documents
