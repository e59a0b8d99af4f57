"""The text forms of the log and of prediction files. All lines here are made up for the tests."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.operators import knn
from sessionrec.sources import ingest, submissions, tables


def test_session_lines_are_read_whole_or_not_at_all(spark):
    good = '{"session": 1, "events": [{"aid": 5, "ts": 9, "type": "clicks"}, {"aid": "x", "ts": 9, "type": "clicks"}]}'
    lines = [good, f"  {good}\r", good[:60], good + " tail", good + good, '{"events": []}', "", None, "[1]",
             '{"session": 2, "events": null, "more": {"a": 1}}', '{"session": 3, "events": [null]}']
    parsed = ingest.parse_session_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    reasons = {r["line_id"]: r["reason"] for r in parsed.collect()}
    assert reasons == {0: None, 1: None, 2: "not one JSON object", 3: "not one JSON object", 4: "not one JSON object",
                       5: "no session id", 8: "not one JSON object", 9: None, 10: None}
    events = ingest.flatten_sessions(parsed.filter("reason is null"))
    assert [tuple(r) for r in events.collect()] == [(1, 5, 9, 0)]


def test_log_as_text_gives_the_same_events(spark, data_root):
    raw = tables.test_sessions(spark, f"{data_root}/sf0.001")
    lines = raw.select(F.monotonically_increasing_id().alias("line_id"), F.to_json(F.struct("*")).alias("line"))
    got = ingest.flatten_sessions(ingest.parse_session_lines(lines).filter("reason is null"))
    want = ingest.flatten_sessions(raw.filter("session is not null"))
    assert got.count() == want.count() and not got.exceptAll(want).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_lines_agree_with_a_plain_parser(spark, data_root, folder):
    want = set()
    for row in tables.read_table(spark, f"{data_root}/{folder}", "session_lines").collect():
        try:
            session = json.loads(row["line"] or "")
        except ValueError:
            continue
        if not isinstance(session, dict) or session.get("session") is None:
            continue
        for e in session.get("events") or []:
            code = {"clicks": 0, "carts": 1, "orders": 2}.get(((e or {}).get("type") or "").strip().lower())
            if code is not None and e.get("aid") is not None and e.get("ts") is not None:
                want.add((session["session"], e["aid"], e["ts"], code))
    got = [tuple(r) for r in jobs.ingest_session_lines(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_submission_lines_agree_with_a_plain_parser(spark, data_root, folder):
    lists = {}
    rows = tables.read_table(spark, f"{data_root}/{folder}", "submission_lines").filter("line is not null").collect()
    for row in sorted(rows, key=lambda r: (r["source"] or "", r["line_id"] or 0)):
        fields = next(csv.reader([row["line"].strip()], skipinitialspace=True), [])
        name, _, kind = fields[0].strip().lower().rpartition("_") if len(fields) == 2 else ("", "", "")
        if name.isdigit() and kind in ("clicks", "carts", "orders"):
            lists.setdefault((row["source"], int(name), kind), [int(t) for t in fields[1].split() if t.lstrip("-").isdigit()])
    want = sorted((*key, pos, aid) for key, items in lists.items() for pos, aid in enumerate(items, 1))
    assert sorted(tuple(r) for r in jobs.import_submission_files(spark, f"{data_root}/{folder}").collect()) == want


def test_csv_fields_may_be_quoted_and_the_first_line_counts(spark):
    lines = ["session_type,labels", '"7_Clicks" ,"1 2  x 3"\r', "7_clicks,9", "8_carts,", "8_views,1", "8_orders,1,2", "nonsense", "",
             "session_type,labels", "8_orders,4\t5\r"]
    parsed = submissions.parse_csv_lines(
        spark.createDataFrame([("a", i, x) for i, x in enumerate(lines)], "source string, line_id long, line string"))
    lists = submissions.first_lists(parsed)
    assert {(r["session"], r["type"]): r["items"] for r in lists.collect()} == {
        (7, "clicks"): [1, 2, 3], (8, "carts"): [], (8, "orders"): [4, 5]}
    assert sorted(r["text"] for r in submissions.rejected_text(parsed, lists).collect()) == ["8_orders,1,2", "8_views,1", "nonsense", "x"]


def test_pair_sums_are_mirrored_once(spark):
    pairs = spark.createDataFrame([(1, 1, 3.0), (1, 2, 5.0)], "aid long, aid_right long, sim double")
    assert sorted(tuple(r) for r in knn.both_directions(pairs).collect()) == [(1, 1, 3.0), (1, 2, 5.0), (2, 1, 5.0)]
