"""Exact duplicates by deterministic naming of text blocks.

Texts are cut into blocks of fixed length. Distinct blocks are sorted and numbered; then each pair of neighbouring
numbers is numbered in the same way, until a document is down to one number. Two documents have the same number
exactly when their texts are equal: numbers stand for compared content, not for a hash of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.sources.storage import materialize
from sessionrec.sources.tables import read_table

BLOCK = 16_384
_ROW = ["doc_id", "mark"]


def _number(values: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by ``name``: a number for each distinct content, counted along sorted partitions."""
    spark = values.sparkSession
    names = materialize(values.select(columns).distinct().sortWithinPartitions(*columns).withColumn(
        "name", F.monotonically_increasing_id()), spark, "names")
    names = names.select("name", *[F.col(c).alias(f"of_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in columns]
    named = values.join(names, same)
    return materialize(named.select(*_ROW, "place", "name"), spark, "named")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are so without white space (space and 0x09-0x0D). Of equal texts, the one with the most
    characters stays, then the smallest doc_id. ``text_sha256`` is the digest of the text without white space.

    A block whose hash occurs once proves its document unique, so only texts whose blocks all recur are moved and
    numbered. Null texts count as empty, and empty texts equal each other. Rows without doc_id are left out; of rows
    that repeat a doc_id each is a document of its own, and of equal ones among them only one is kept. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    docs = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.length("text").alias("chars"),
                       F.translate("text", " \t\n\x0b\f\r", "").alias("plain"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("plain"), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.substring("plain", at, F.lit(BLOCK)))
    known = materialize(docs.select(
        *_ROW, "chars", F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"),
        F.transform(blocks, lambda b: F.xxhash64(b)).alias("hashes")), spark, "block_hashes")

    hashes = known.select(*_ROW, F.explode("hashes").alias("hash"))
    once = hashes.groupBy("hash").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in _ROW]).where("n = 1")
    copied = materialize(known.join(once, _ROW, "left_anti").select(_ROW).distinct(), spark, "copied")
    values = materialize(docs.join(copied.hint("shuffle_hash"), _ROW).select(
        *_ROW, F.posexplode(blocks).alias("place", "block")), spark, "copied_blocks")
    named = _number(values, ["block"])
    while (named.agg(F.max("place")).first()[0] or 0) > 0:
        half = F.floor(F.col("place") / 2).cast("int").alias("place")
        pairs = named.groupBy(*_ROW, half).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
        named = _number(pairs, ["left", "right"])

    named = materialize(known.drop("hashes").join(named.select(*_ROW, "name").distinct(), _ROW, "left"), spark, "identities")
    best = F.struct("chars", (-F.col("doc_id")).alias("first"))
    copies = named.where("name is not null")
    groups = materialize(copies.groupBy("name").agg(
        (-F.max(best)["first"]).alias("keep_id"), F.count("*").alias("group_size")), spark, "groups")
    same = Window.partitionBy("name", "doc_id").orderBy(F.desc("chars"), "mark")
    copies = copies.withColumn("number", F.row_number().over(same)).join(groups, "name").select(
        "doc_id", "keep_id", "group_size", ((F.col("doc_id") == F.col("keep_id")) & (F.col("number") == 1)).alias("kept"),
        "text_sha256")
    return copies.union(named.where("name is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
