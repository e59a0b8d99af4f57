"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.sources.tables import read_table

#: Characters before and after a span that count as nearby.
BEFORE, AFTER = 60, 20
#: What a supporting word adds to a score and a contrary word takes away.
CONTEXT = 30
#: Values that are summed one by one; more are summed block by block.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    Every match of ``pattern`` holds the string ``sign``, so texts without it need no search. ``points`` is the score of a confirmed span without any word nearby. Kinds with 80 or more reach the usual limit
    of 50 whatever stands around them; the others need a supporting word.
    """

    name: str
    sign: str
    pattern: str
    points: int
    supporting: str


# Runs that cannot begin a match in their middle are taken whole and never given back, so that the time stays
# proportional to the text: \G is the end of the match before.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 90,
         "e-?mail|contact|write|address"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 80, "ip|host|server|login|address"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", 80, "card|visa|mastercard|amex|credit|carte|karte|tarjeta"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 80, "phone|tel|call|mobile|fax|telefon|teléfono"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", 90, "iban|account|bank|konto|compte|cuenta"),
    Kind("national_phone", "", r"\(?[0-9]{3}\)?(?<![0-9+][\x20().-]{0,2}\(?[0-9]{3}\)?)"
         r"[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])", 30, "phone|tel|call|mobile|fax|telefon|teléfono"),
    Kind("social_security", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 30, "ssn|social security"),
)
CONTRARY = "order|invoice|version|isbn|part number|serial"


def _mod_97(account: Column) -> Column:
    """Remainder of an account number whose first four characters stand last and whose letters count from 10."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97)


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a span's digits can be what its form suggests."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(F.translate(value, " ", "")) == 1
    if kind == "social_security":
        return ~digits.rlike("^(?:000|666|9)|^...00|0000$")
    return F.lit(True)


def _running_totals(values: Column) -> Column:
    """The sum up to and with each value of an array column."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(values, b * BLOCK + 1, BLOCK))

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    within = F.transform(blocks, lambda block: F.transform(block, lambda _, i: total(F.slice(block, F.lit(1), i + 1))))
    sums = F.transform(blocks, total)
    before = F.transform(F.sequence(F.lit(0), F.size(sums) - 1), lambda i: total(F.slice(sums, F.lit(1), i)))
    return F.flatten(F.zip_with(within, before, lambda block, start: F.transform(block, lambda x: x + start)))


def _spans(kind: Kind, least: int) -> Column:
    """Spans of one kind from its columns ``*_found`` (matches), ``*_gaps`` (texts around them) and ``*_ends``."""
    found, gaps, ends = (F.col(f"{kind.name}_{part}") for part in ("found", "gaps", "ends"))

    def span(value: Column, i: Column) -> Column:
        earlier = F.concat(F.coalesce(F.right(F.get(gaps, i - 1), F.lit(BEFORE)), F.lit("")),
                           F.coalesce(F.get(found, i - 1), F.lit("")), F.right(F.get(gaps, i), F.lit(BEFORE)))
        near = F.lower(F.concat(F.right(earlier, F.lit(BEFORE)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(AFTER))))
        score = (F.lit(kind.points) + F.when(near.rlike(rf"\b(?:{kind.supporting})"), CONTEXT).otherwise(0)
                 - F.when(near.rlike(rf"\b(?:{CONTRARY})\b"), CONTEXT).otherwise(0))
        end = F.get(ends, i)
        return F.struct(F.lit(kind.name).alias("kind"), (end - F.length(value)).cast("long").alias("start"),
                        end.cast("long").alias("end"), value.alias("value"), F.least(F.lit(100), score).alias("score"))

    spans = F.filter(F.transform(found, span), lambda s: _confirmed(kind.name, s["value"]) & (s["score"] >= least))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(
        "array<struct<kind:string,start:bigint,end:bigint,value:string,score:int>>"))


def personal_data(documents: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id, spans`` for every document: what looks like personal data in its text.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value`` and ``score`` (0 to 100), and
    only those of ``least`` or more are returned, by kind in the order of ``KINDS`` and then by start. Spans of one
    kind do not overlap; a span whose digits fail their check is dropped and nothing shorter is tried in its place.

    Null and empty texts have no spans. Every row gets a result, also repeated ones and those without doc_id. Other
    columns are ignored. Each text is searched by itself, so nothing is shuffled.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = [k.name for k in KINDS]
    rows = rows.select("doc_id", "text", *[
        F.when(F.contains("text", F.lit(k.sign)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(
            f"{k.name}_found") for k in KINDS])
    rows = rows.select("doc_id", *[f"{n}_found" for n in names], *[
        F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_gaps") for k in KINDS])
    rows = rows.select("*", *[F.when(F.size(f"{n}_found") > 0, F.zip_with(
        f"{n}_gaps", f"{n}_found", lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))).alias(f"{n}_steps")
        for n in names])
    rows = rows.select("*", *[F.when(F.size(f"{n}_found") > 0, _running_totals(F.col(f"{n}_steps"))).alias(f"{n}_ends")
                              for n in names])
    return rows.select("doc_id", F.concat(*[_spans(k, least) for k in KINDS]).alias("spans"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the four plain kinds and a digest of their places."""
    plain = [k.name for k in KINDS[:4]]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(names: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(names))

    found = personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        *[F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(places(of_kinds(plain)).cast("binary"), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
