"""Ingest raw test sessions: one line per session with a list of events.

Events are flattened to ``(session, aid, ts, type)`` with the type name mapped
to its code. Events that cannot be mapped are kept aside in a quarantine with
their session and a reason instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.functions.columns import type_code

RAW_SESSION_SCHEMA = "session bigint, events array<struct<aid: bigint, ts: bigint, type: string>>"


def tag_events(raw: DataFrame) -> DataFrame:
    """One row per event of every list, with its code or the reason it cannot be mapped.

    Null and empty lists explode to nothing.
    """
    ev = raw.select(F.col("session").cast("long").alias("session"), F.explode("events").alias("e"))
    code = type_code(F.col("e.type"))
    reason = (
        F.when(F.col("e").isNull(), F.lit("null event"))
        .when(F.col("e.aid").isNull(), F.lit("null aid"))
        .when(F.col("e.ts").isNull(), F.lit("null ts"))
        .when(F.col("e.type").isNull(), F.lit("null type"))
        .when(code.isNull(), F.concat(F.lit("unknown type: "), F.col("e.type")))
    )
    return ev.select(
        "session",
        F.col("e.aid").cast("long").alias("aid"),
        F.col("e.ts").cast("long").alias("ts"),
        code.alias("type"),
        F.col("e.type").alias("type_name"),
        reason.alias("reason"),
    )


def flatten_sessions(raw: DataFrame) -> DataFrame:
    """Clean events of the raw session lines, one row per distinct event."""
    return (
        tag_events(raw)
        .filter(F.col("reason").isNull())
        .select("session", "aid", "ts", "type")
        .dropDuplicates()
    )


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Events that cannot be mapped, once each, with session and reason."""
    return (
        tag_events(raw)
        .filter(F.col("reason").isNotNull())
        .select("session", "aid", "ts", "type_name", "reason")
        .dropDuplicates()
    )


def split_events(raw: DataFrame) -> DataFrame:
    """Kept and quarantined events in one pass, told apart by ``status``.

    Written with ``partitionBy('status')`` this produces both tables from a
    single scan and a single shuffle of the raw lines.
    """
    t = tag_events(raw)
    kept = F.col("reason").isNull()
    return t.select(
        F.when(kept, F.lit("kept")).otherwise(F.lit("quarantined")).alias("status"),
        "session",
        "aid",
        "ts",
        "type",
        F.when(kept, F.lit(None).cast("string")).otherwise(F.col("type_name")).alias("type_name"),
        "reason",
    ).dropDuplicates()


def read_counts(raw: DataFrame) -> DataFrame:
    """Lines and events read, in one aggregate."""
    return raw.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.sum(F.coalesce(F.size("events"), F.lit(0)).cast("long")).alias("events_read"),
    ).select(
        "lines_read",
        F.coalesce(F.col("events_read"), F.lit(0)).cast("long").alias("events_read"),
    )


_TEXT_SCHEMA = "session string, events array<struct<aid: string, ts: string, type: string>>"


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """``line_id, session, events, reason`` of a log in text form, one JSON object per line.

    ``reason`` says why a line cannot be read; such a line keeps no events, not even those before a cut. Empty
    lines drop. Numbers are read as text first, so one that does not fit costs only its own event.
    """
    text = F.trim(F.regexp_replace("line", r"^\s+|\s+$", ""))
    # A one-element array around the line is valid only if the line is one complete value.
    whole = text.rlike(r"(?s)^\{.*\}$") & F.coalesce(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    parsed = lines.filter(text != "").select("line_id", whole.alias("whole"), F.from_json(text, _TEXT_SCHEMA).alias("s"))
    session = F.col("s.session").try_cast("bigint")
    events = F.transform("s.events", lambda e: F.when(e.isNotNull(), F.struct(
        e["aid"].try_cast("bigint").alias("aid"), e["ts"].try_cast("bigint").alias("ts"), e["type"].alias("type"))))
    reason = F.when(~F.col("whole"), "not one JSON object").when(session.isNull(), "no session id")
    return parsed.select("line_id", session.alias("session"), F.when(reason.isNull(), events).alias("events"),
                         reason.alias("reason"))
