"""Projections, filters and splits of the event log.

Every function takes and returns DataFrames. Events are ``session, aid, ts,
type`` with ``ts`` in epoch milliseconds and ``type`` 0 click, 1 cart, 2 order;
the order within a session is ``(ts, type, aid)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.functions.columns import (
    EVENT_COLUMNS,
    calendar_parts,
    seeded_hash,
    session_window,
)
from sessionrec.sources.ingest import flatten_sessions

# Local validation week of the training log: [start, end) in epoch ms.
VALID_START_MS = 1740355200000
VALID_END_MS = 1740960000000


def canonical_events(train: DataFrame, test_raw: DataFrame, since: int | None = None) -> DataFrame:
    """Training log plus ingested test events, each distinct row once, labelled by ``split``.

    ``since`` drops training rows older than it; test rows are never filtered.
    """
    tr = train.select(*EVENT_COLUMNS)
    if since is not None:
        tr = tr.filter(F.col("ts") >= F.lit(since))
    te = flatten_sessions(test_raw)
    return (
        tr.withColumn("split", F.lit("train"))
        .unionByName(te.withColumn("split", F.lit("test")))
        .dropDuplicates()
    )


def event_calendar(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds local date, weekday (Monday 0), hour and ``hm = 100·hour + floor(100·minute/60)``."""
    p = calendar_parts("ts", tz)
    return events.select(
        *EVENT_COLUMNS,
        p["date"].alias("date"),
        p["weekday"].alias("weekday"),
        p["hour"].alias("hour"),
        p["hm"].alias("hm"),
    )


def with_positions(events: DataFrame) -> DataFrame:
    """Adds ``pos`` (0-based in event order) and ``n`` (session length)."""
    w = session_window()
    return events.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("session")).cast("int")
    )


def event_positions(events: DataFrame, n_last: int = 5) -> DataFrame:
    """Position from the start and from the end, session length and ``length - n_last``."""
    p = with_positions(events)
    return p.select(
        *EVENT_COLUMNS,
        "pos",
        (F.col("n") - 1 - F.col("pos")).cast("int").alias("pos_rev"),
        F.col("n").alias("length"),
        (F.col("n") - F.lit(n_last)).cast("int").alias("offset"),
    )


def warm_filter(events: DataFrame, variant: str | None = None, min_items: int = 5,
                min_sessions: int = 5) -> DataFrame:
    """Events of warm sessions on warm items, both judged once on the full input.

    Default: sessions with ``min_items`` distinct items and a cart or order, items
    with ``min_sessions`` distinct sessions and a cart or order. Variant
    ``'orders'``: sessions need an order, items only the session count.
    """
    buy = F.col("type").isin(1, 2)
    sess_need = (F.col("type") == 2) if variant == "orders" else buy
    warm_sessions = (
        events.groupBy("session")
        .agg(F.count_distinct("aid").alias("n_items"), F.max(sess_need.cast("int")).alias("ok"))
        .filter((F.col("n_items") >= min_items) & (F.col("ok") == 1))
        .select("session")
    )
    item_agg = events.groupBy("aid").agg(
        F.count_distinct("session").alias("n_sessions"), F.max(buy.cast("int")).alias("ok")
    )
    cond = F.col("n_sessions") >= min_sessions
    if variant != "orders":
        cond = cond & (F.col("ok") == 1)
    warm_items = item_agg.filter(cond).select("aid")
    return (
        events.select(*EVENT_COLUMNS)
        .join(warm_sessions, "session", "left_semi")
        .join(warm_items, "aid", "left_semi")
        .select(*EVENT_COLUMNS)
    )


def buyer_cohort(events: DataFrame, since: int = VALID_START_MS, min_events: int = 5) -> DataFrame:
    """Sessions started since ``since`` with a cart or order and at least ``min_events`` events."""
    return (
        events.groupBy("session")
        .agg(
            F.min("ts").alias("start_ts"),
            F.count(F.lit(1)).alias("n_events"),
            F.sum(F.col("type").isin(1, 2).cast("long")).alias("n_buys"),
        )
        .filter(
            (F.col("start_ts") >= F.lit(since))
            & (F.col("n_buys") >= 1)
            & (F.col("n_events") >= min_events)
        )
    )


def dense_index(ids: DataFrame, id_col: str, idx_col: str, offset: int = 0,
                buckets: int | None = None) -> DataFrame:
    """Number distinct ids ``offset, offset + 1, ...`` without a global window.

    Ids are spread over hash buckets; each bucket is numbered by its own window
    and shifted by the sizes of the buckets before it. Only the bucket sizes, one
    row per bucket, pass through a single task.
    """
    spark = ids.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    d = ids.select(id_col).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")
    )
    sizes = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, ["_off"])
    w = Window.partitionBy("_b").orderBy(id_col)
    return (
        d.join(F.broadcast(offsets), "_b")
        .select(
            id_col,
            (F.row_number().over(w) - 1 + F.col("_off") + F.lit(offset)).cast("int").alias(idx_col),
        )
    )


def encode_ids(fit_events: DataFrame, apply_events: DataFrame | None = None):
    """Dense session and item indices for factor models.

    Returns ``(events, session_map, item_map)``: the fit events plus, if given,
    the applied events, and the two maps. Sessions unknown to the fit get
    indices after the known ones; ``apply_index`` drops events of unknown items.
    """
    smap = dense_index(fit_events, "session", "session_idx")
    imap = dense_index(fit_events, "aid", "item_idx")
    events = fit_events.select(*EVENT_COLUMNS)
    if apply_events is not None:
        n_sessions = fit_events.select("session").distinct().count()
        new_sessions = apply_events.select("session").distinct().join(
            fit_events.select("session").distinct(), "session", "left_anti"
        )
        smap = smap.unionByName(dense_index(new_sessions, "session", "session_idx", offset=n_sessions))
        events = events.unionByName(apply_events.select(*EVENT_COLUMNS)).dropDuplicates()
    return events, smap, imap


def apply_index(events: DataFrame, session_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """Attach ``session_idx`` and ``item_idx``; events of unmapped ids drop."""
    return events.join(session_map, "session").join(item_map, "aid").select(
        *EVENT_COLUMNS, "session_idx", "item_idx"
    )


def session_sequences(events: DataFrame, transactions_only: bool = False) -> DataFrame:
    """Time-ordered parallel arrays of items, times and types, one row per session.

    With ``transactions_only`` only carts and orders are kept; sessions left
    empty still get a row with empty arrays. A session's list is bounded by its
    length.
    """
    ev = F.struct(F.col("ts"), F.col("type"), F.col("aid"))
    if transactions_only:
        ev = F.when(F.col("type").isin(1, 2), ev)
    seq = events.groupBy("session").agg(F.array_sort(F.collect_list(ev)).alias("s"))
    return seq.select(
        "session",
        F.transform("s", lambda x: x["aid"]).alias("aid_seq"),
        F.transform("s", lambda x: x["ts"]).alias("ts_seq"),
        F.transform("s", lambda x: x["type"]).alias("type_seq"),
    )


def session_starts(events: DataFrame) -> DataFrame:
    return events.groupBy("session").agg(F.min("ts").alias("start_ts"))


def temporal_split(events: DataFrame, start: int = VALID_START_MS, end: int = VALID_END_MS) -> DataFrame:
    """``split='train'``: events before ``start``; ``'valid'``: whole sessions that begin in
    ``[start, end)``, limited to items seen in the train rows."""
    train = events.filter(F.col("ts") < F.lit(start))
    valid_sessions = session_starts(events).filter(
        (F.col("start_ts") >= F.lit(start)) & (F.col("start_ts") < F.lit(end))
    )
    known = train.select("aid").distinct()
    valid = events.join(valid_sessions.select("session"), "session", "left_semi").join(
        known, "aid", "left_semi"
    )
    return train.select(*EVENT_COLUMNS).withColumn("split", F.lit("train")).unionByName(
        valid.select(*EVENT_COLUMNS).withColumn("split", F.lit("valid"))
    )


def truncate_sessions(events: DataFrame, seed: int = 42) -> DataFrame:
    """Cut each session at ``1 + h(seed:session) mod n``; earlier positions are input."""
    p = with_positions(events)
    cut = (F.lit(1) + F.pmod(seeded_hash(seed, "session"), F.col("n").cast("long"))).cast("int")
    return p.select(
        *EVENT_COLUMNS,
        (F.col("pos") + 1).cast("int").alias("pos"),
        cut.alias("cut"),
    ).withColumn("is_input", F.col("pos") < F.col("cut"))


def labels_from_future(future: DataFrame) -> DataFrame:
    """Per session and type: the first future click; all distinct future carts and orders."""
    agg = future.groupBy("session").agg(
        F.min(F.when(F.col("type") == 0, F.struct("ts", "aid"))).alias("first_click"),
        F.sort_array(F.collect_set(F.when(F.col("type") == 1, F.col("aid")))).alias("carts"),
        F.sort_array(F.collect_set(F.when(F.col("type") == 2, F.col("aid")))).alias("orders"),
    )
    rows = agg.select(
        "session",
        F.explode(
            F.array(
                F.struct(
                    F.lit("clicks").alias("type"),
                    F.when(F.col("first_click").isNotNull(),
                           F.array(F.col("first_click.aid"))).alias("ground_truth"),
                ),
                F.struct(F.lit("carts").alias("type"), F.col("carts").alias("ground_truth")),
                F.struct(F.lit("orders").alias("type"), F.col("orders").alias("ground_truth")),
            )
        ).alias("r"),
    ).select("session", "r.type", "r.ground_truth")
    return rows.filter(F.col("ground_truth").isNotNull() & (F.size("ground_truth") > 0))


def ground_truth(events: DataFrame, cutoff: int = VALID_START_MS) -> DataFrame:
    """Targets from the events at or after ``cutoff`` of sessions that also have earlier events."""
    has_past = events.filter(F.col("ts") < F.lit(cutoff)).select("session").distinct()
    future = events.filter(F.col("ts") >= F.lit(cutoff)).join(has_past, "session", "left_semi")
    return labels_from_future(future)


def session_holdout(events: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Mark the events of the ``n`` sessions with the smallest ``h(seed:session)``.

    The held-out set has at most ``n`` rows by construction, so it is broadcast.
    """
    sessions = events.select("session").distinct().withColumn("_h", seeded_hash(seed, "session"))
    held = sessions.orderBy("_h", "session").limit(n).select("session", F.lit(True).alias("held_out"))
    return events.select(*EVENT_COLUMNS).join(F.broadcast(held), "session", "left").select(
        *EVENT_COLUMNS, F.coalesce(F.col("held_out"), F.lit(False)).alias("held_out")
    )


def next_item_sequences(events: DataFrame, session_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """Training and validation sequences of a next-item model, one row per session.

    ``events`` carry ``held_out`` as :func:`session_holdout` sets it; the maps come from :func:`dense_index`. A
    held-out session gets split ``valid``: its last event is the target and leaves the sequences, which may then
    be empty. The other sessions keep all events and have null targets.
    """
    event = F.struct("ts", "type", "aid", "item_idx")
    valid = F.col("held_out")
    seq = (
        events.join(item_map, "aid")
        .groupBy("session", "held_out")
        .agg(F.array_sort(F.collect_list(event)).alias("_all"))
        .withColumn("_seq", F.when(valid, F.slice("_all", F.lit(1), F.size("_all") - 1)).otherwise(F.col("_all")))
        .withColumn("_target", F.when(valid, F.element_at("_all", -1)))
    )
    return seq.join(session_map, "session").select(
        "session",
        F.when(valid, "valid").otherwise("train").alias("split"),
        "session_idx",
        F.col("_seq.aid").alias("aid_seq"),
        F.col("_seq.item_idx").alias("item_seq"),
        F.col("_seq.ts").alias("ts_seq"),
        F.col("_seq.type").alias("type_seq"),
        F.col("_target.aid").alias("target_aid"),
        F.col("_target.item_idx").alias("target_item"),
    )


def leave_last_out(events: DataFrame) -> DataFrame:
    """``is_target`` is true for the last event of each session."""
    w = session_window(desc=True)
    return events.select(*EVENT_COLUMNS, (F.row_number().over(w) == 1).alias("is_target"))


def validation_split(events: DataFrame, start: int = VALID_START_MS, end: int = VALID_END_MS,
                     seed: int = 42):
    """Local validation set: ``(train_part, valid_input, labels)``.

    Validation sessions begin in ``[start, end)``; their events on items known to
    the train part are cut at ``1 + h(seed:session) mod n``. Positions before
    the cut are the input; the rest define the labels.
    """
    train = events.filter(F.col("ts") < F.lit(start)).select(*EVENT_COLUMNS)
    valid_sessions = session_starts(events).filter(
        (F.col("start_ts") >= F.lit(start)) & (F.col("start_ts") < F.lit(end))
    )
    known = train.select("aid").distinct()
    valid = (
        events.join(valid_sessions.select("session"), "session", "left_semi")
        .join(known, "aid", "left_semi")
        .select(*EVENT_COLUMNS)
    )
    cut = truncate_sessions(valid, seed)
    valid_input = cut.filter("is_input").select(*EVENT_COLUMNS)
    future = cut.filter(~F.col("is_input")).select(*EVENT_COLUMNS)
    return train, valid_input, labels_from_future(future)
