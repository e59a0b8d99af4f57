"""Submission files: ``session_type`` (``<session>_<type>``) and space-joined ``labels``.

Parsing turns them into one row per recommended item; formatting turns ranked
items back into rows and writes gzip CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import TYPE_NAMES, clean_name

_KEY = r"^(.*)_([^_]*)$"


def _raw_tokens(labels):
    return F.filter(F.split(F.trim(F.coalesce(labels, F.lit(""))), r"\s+"), lambda x: x != "")


def parse_rows(rows: DataFrame, max_items: int | None = None) -> DataFrame:
    """Normalise submission rows to ``source, session, type, items, bad_tokens, valid``.

    ``session_type`` is trimmed and lower-cased and split at its last ``_``;
    ``items`` are the integer tokens in order (cut to ``max_items`` if given).
    Exact repeated rows count once.
    """
    st = clean_name("session_type")
    toks = _raw_tokens(F.col("labels"))
    items = F.transform(
        F.filter(toks, lambda x: x.try_cast("bigint").isNotNull()), lambda x: x.try_cast("bigint")
    )
    if max_items is not None:
        items = F.slice(items, 1, max_items)
    session = F.regexp_extract(st, _KEY, 1).try_cast("bigint")
    typ = F.regexp_extract(st, _KEY, 2)
    cols = [c for c in ("source",) if c in rows.columns]
    return (
        rows.dropDuplicates()
        .select(
            *cols,
            F.col("session_type").alias("session_type_raw"),
            session.alias("session"),
            F.when(typ.isin(*TYPE_NAMES), typ).alias("type"),
            items.alias("items"),
            F.filter(toks, lambda x: x.try_cast("bigint").isNull()).alias("bad_tokens"),
        )
        .withColumn("valid", F.col("session").isNotNull() & F.col("type").isNotNull())
    )


def valid_lists(rows: DataFrame, max_items: int | None = None) -> DataFrame:
    """``source, session, type, items`` of the well-formed rows, one row per distinct list."""
    p = parse_rows(rows, max_items).filter("valid")
    cols = [c for c in ("source",) if c in rows.columns]
    return p.select(*cols, "session", "type", "items").dropDuplicates()


def explode_lists(lists: DataFrame) -> DataFrame:
    """One row per item with its 1-based position among the kept tokens."""
    cols = [c for c in ("source",) if c in lists.columns]
    return lists.select(
        *cols, "session", "type", F.posexplode("items").alias("pos0", "aid")
    ).select(*cols, "session", "type", (F.col("pos0") + 1).cast("int").alias("pos"), "aid")


def read_submission(rows: DataFrame) -> DataFrame:
    """``source, session, type, pos, aid``: one row per kept token of every valid row."""
    return explode_lists(valid_lists(rows))


def rejected(rows: DataFrame) -> DataFrame:
    """Rows whose key cannot be parsed, and tokens that are not integers."""
    p = parse_rows(rows)
    cols = [c for c in ("source",) if c in rows.columns]
    bad_rows = p.filter(~F.col("valid")).select(
        *cols, F.col("session_type_raw").alias("session_type"),
        F.lit(None).cast("string").alias("token"), F.lit("bad session_type").alias("reason"),
    )
    bad_tokens = p.filter("valid").select(
        *cols, F.col("session_type_raw").alias("session_type"),
        F.explode("bad_tokens").alias("token"),
    ).withColumn("reason", F.lit("not an integer"))
    return bad_rows.unionByName(bad_tokens)


def ranked_to_rows(ranked: DataFrame, k: int = 20, type_col: str = "type") -> DataFrame:
    """Format ``(session, type, rank, aid)`` as ``session_type, labels`` with the first k items.

    Each list is at most k items, so collecting it per key is bounded.
    """
    r = ranked.filter(F.col("rank") <= k)
    return r.groupBy("session", type_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("aid")))).alias("l")
    ).select(
        F.concat_ws("_", F.col("session").cast("string"), F.col(type_col)).alias("session_type"),
        F.array_join(F.transform("l", lambda x: x["aid"].cast("string")), " ").alias("labels"),
    )


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Write ``session_type, labels`` as gzip CSV with a header."""
    (
        df.select("session_type", "labels")
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .csv(path)
    )


def read_csv(spark, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .schema("session_type string, labels string")
        .csv(path)
        .withColumn("labels", F.coalesce(F.col("labels"), F.lit("")))
    )


_FIELD = r'\s*(?:"([^"]*+(?:""[^"]*+)*+)"\s*|([^",]*+))'
_LINE = f"^{_FIELD},{_FIELD}$"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """``source, line_id, line, session, type, labels`` from CSV text lines of several sources.

    Header lines, wherever files were joined, and empty lines drop. ``type`` is null where a line has not exactly two
    fields or its first is no ``<session>_<type>``.
    """
    def field(i: int) -> F.Column:
        quoted = F.regexp_replace(F.regexp_extract("line", _LINE, i), '""', '"')
        return F.concat(quoted, F.regexp_extract("line", _LINE, i + 1))

    split = lines.filter(F.col("line").rlike(r"\S")).select(
        "source", "line_id", "line", F.lower(F.regexp_replace(field(1), r"^\s+|\s+$", "")).alias("key"),
        field(3).alias("labels")).filter(F.col("key") != "session_type")
    pattern = rf"^([+-]?[0-9]+)_({'|'.join(TYPE_NAMES)})$"
    session = F.regexp_extract("key", pattern, 1).try_cast("bigint")
    return split.select("source", "line_id", "line", session.alias("session"),
                        F.when(session.isNotNull(), F.regexp_extract("key", pattern, 2)).alias("type"), "labels")


def first_lists(parsed: DataFrame) -> DataFrame:
    """``source, session, type, items, bad_tokens``: the first valid line of each source, session and type."""
    first = parsed.filter(F.col("type").isNotNull()).groupBy("source", "session", "type").agg(
        F.min(F.struct("line_id", "labels"))["labels"].alias("labels"))
    tokens = F.filter(F.split("labels", r"\s+"), lambda x: x != "")
    return first.select("source", "session", "type", tokens.alias("t")).select(
        "source", "session", "type",
        F.filter(F.transform("t", lambda x: x.try_cast("bigint")), lambda x: x.isNotNull()).alias("items"),
        F.filter("t", lambda x: x.try_cast("bigint").isNull()).alias("bad_tokens"))


def rejected_text(parsed: DataFrame, lists: DataFrame) -> DataFrame:
    """Lines that cannot be read and tokens that are not integers: ``source, text, reason``."""
    lines = parsed.filter(F.col("type").isNull()).select("source", F.col("line").alias("text"), F.lit("bad line").alias("reason"))
    return lines.unionByName(lists.select("source", F.explode("bad_tokens").alias("text"), F.lit("not an integer").alias("reason")))
