"""Column expressions shared by every operator.

All helpers return :class:`pyspark.sql.Column` objects, so they stay inside
Catalyst and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Action codes of the event log and their names in labels and submissions.
TYPE_CODES = {"clicks": 0, "carts": 1, "orders": 2}
TYPE_NAMES = ["clicks", "carts", "orders"]

# Weight of each action in the recommendation score: 0.1 clicks, 0.3 carts, 0.6 orders.
RECALL_WEIGHTS = {"clicks": 0.1, "carts": 0.3, "orders": 0.6}

EVENT_COLUMNS = ["session", "aid", "ts", "type"]

MS_PER_DAY = 86_400_000


def col(c):
    return F.col(c) if isinstance(c, str) else c


def event_order(prefix: str = "") -> list[Column]:
    """The total order of a session's events: (ts, type, aid)."""
    return [F.col(f"{prefix}ts"), F.col(f"{prefix}type"), F.col(f"{prefix}aid")]


def event_order_desc(prefix: str = "") -> list[Column]:
    return [c.desc() for c in event_order(prefix)]


def session_window(desc: bool = False, key: str = "session"):
    order = event_order_desc() if desc else event_order()
    return Window.partitionBy(key).orderBy(*order)


def clean_name(name) -> Column:
    """A name in lower case without the white space around it, tabs and line breaks included."""
    return F.lower(F.regexp_replace(col(name), r"^\s+|\s+$", ""))


def type_code(name) -> Column:
    """Map a type name to its code after trimming and lower-casing; null if unknown."""
    n = clean_name(name)
    return (
        F.when(n == "clicks", F.lit(0))
        .when(n == "carts", F.lit(1))
        .when(n == "orders", F.lit(2))
        .cast("int")
    )


def type_name(code) -> Column:
    c = col(code)
    return F.when(c == 0, "clicks").when(c == 1, "carts").when(c == 2, "orders")


def seeded_hash(seed, *parts) -> Column:
    """Deterministic 60-bit hash of the text ``seed:part1:part2...``.

    The value of the first 15 hex digits of the MD5 digest; it equals
    ``concat('0x', substr(md5(x), 1, 15))::bigint`` in DuckDB, so samples, folds
    and cuts are reproducible across engines.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def recency(pos, n, a: float, single: float = 1.0) -> Column:
    """``2^(a + (1 - a)·pos/(n - 1)) - 1``; ``single`` when the session has one event."""
    p, m = col(pos), col(n)
    frac = F.try_divide(p.cast("double"), (m - 1).cast("double"))
    return F.when(m <= 1, F.lit(float(single))).otherwise(
        F.pow(F.lit(2.0), F.lit(float(a)) + F.lit(1.0 - a) * frac) - F.lit(1.0)
    )


def round9(c) -> Column:
    return F.round(col(c), 9)


def safe_ratio(num, den) -> Column:
    """num / den as double, 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def count_distinct_if(cond: Column, value) -> Column:
    return F.count_distinct(F.when(cond, col(value)))


def local_time(ts, tz: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ of epoch milliseconds in time zone ``tz``.

    Independent of the session time zone: the cast to NTZ and the conversion
    both use it, so they cancel.
    """
    inst = F.timestamp_millis(col(ts)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(tz), inst)


def calendar_parts(ts, tz: str = "UTC") -> dict[str, Column]:
    """date, weekday (Monday 0), hour, minute and ``hm`` of epoch milliseconds.

    UTC uses integer arithmetic on the epoch; other zones go through
    ``convert_timezone``.
    """
    t = col(ts)
    if tz.upper() in ("UTC", "ETC/UTC", "GMT", "Z"):
        day = F.floor(t / MS_PER_DAY)
        hour = (F.floor(t / 3_600_000) % 24).cast("int")
        minute = (F.floor(t / 60_000) % 60).cast("int")
        date = F.date_from_unix_date(day.cast("int"))
        # 1970-01-01 was a Thursday, weekday 3 when Monday is 0.
        weekday = F.pmod(day + 3, F.lit(7)).cast("int")
    else:
        lt = local_time(t, tz)
        date = F.to_date(lt)
        hour = F.hour(lt).cast("int")
        minute = F.minute(lt).cast("int")
        weekday = F.weekday(date).cast("int")
    hm = (hour * 100 + F.floor(minute * 100 / 60)).cast("int")
    return {"date": date, "weekday": weekday, "hour": hour, "minute": minute, "hm": hm}


def top_k_per_group(df, keys, order: list[Column], k: int, rank_col: str = "rank"):
    """Keep the first ``k`` rows per group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit on both sides of the
    shuffle, so a hot key is cut down to k rows per task before it moves. Rows
    are sorted by ``keys`` in the order given: a number that tells most groups
    apart sorts faster in front than a name that many rows share.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def int_tokens(text) -> Column:
    """Split text on runs of white space and keep the tokens that are integers, as bigint."""
    toks = F.split(F.trim(col(text)), r"\s+")
    kept = F.filter(toks, lambda x: x.try_cast("bigint").isNotNull())
    return F.transform(kept, lambda x: x.try_cast("bigint"))
