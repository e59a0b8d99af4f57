"""Lists kept up to date from a stream of session lines, weekly recall, and the comparison of candidate sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionrec import jobs
from sessionrec.operators import knn, metrics, recommend, weights
from sessionrec.plans import ranker_data, rules
from sessionrec.sources import ingest, tables
from sessionrec.streaming import jobs as streams


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def model(spark, sf):
    train = tables.train_events(spark, sf)
    return rules.pruned_matrices(train), recommend.popular_by_type(train, 20)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_lists_equal_a_batch_run_after_restarts_and_in_any_order(spark, sf, model, tmp_path):
    lines = tables.read_table(spark, sf, "session_lines", ["line_id", "line"])
    events = ingest.flatten_sessions(ingest.parse_session_lines(lines).filter("reason is null"))
    expected = recommend.rule_recommend(events, *model, recommend.RULES).select(
        "session", F.col("list").alias("type"), "rank", "aid")

    def write(folder, number, rows):
        rows.coalesce(1).write.parquet(str(tmp_path / folder / f"part{number}"))

    def run(folder):
        return streams.live_recommendations(spark, str(tmp_path / folder / "part*"), *model, str(tmp_path / f"{folder}-out"),
                                            str(tmp_path / f"{folder}-checkpoint"))

    # Every session's events are cut into two lines, which arrive in different runs.
    halves = [events.filter(F.pmod("ts", F.lit(2)) == n).groupBy("session").agg(F.collect_list(F.struct(
        "aid", "ts", F.element_at(F.array(F.lit("clicks"), F.lit("carts"), F.lit("orders")), F.col("type") + 1).alias("type")))
        .alias("events")).select(F.col("session").alias("line_id"), F.to_json(F.struct("session", "events")).alias("line"))
        for n in (0, 1)]
    write("forward", 0, halves[0])
    run("forward")
    write("forward", 1, halves[1])
    write("forward", 2, halves[0].limit(3))
    assert _same(run("forward"), expected)
    assert _same(run("forward"), expected)
    write("backward", 0, lines.orderBy(F.col("line_id").desc()))
    assert _same(run("backward"), expected)


def test_later_events_replace_a_sessions_lists_and_bad_input_is_kept_aside(spark, tmp_path):
    neighbors = spark.createDataFrame([("clicks", 1, 7, 1)], "matrix string, aid long, aid_right long, rank int")
    popular = spark.createDataFrame([(0, 9, 1), (1, 9, 1), (2, 9, 1)], "type int, aid long, rank int")
    event = '{"aid": %d, "ts": %d, "type": "%s"}'

    def arrive(number, *lines):
        spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").coalesce(1).write.parquet(
            str(tmp_path / "in" / f"part{number}"))
        got = streams.live_recommendations(
            spark, str(tmp_path / "in" / "part*"), neighbors, popular, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        lists = {}
        for r in got.orderBy("rank").collect():
            lists.setdefault((r["session"], r["type"]), []).append(r["aid"])
        return lists

    first = arrive(0, '{"session": 5, "events": [%s]}' % (event % (1, 10, "clicks")), '{"session": 6, "events": [')
    assert first == {(5, "clicks"): [1, 7, 9], (5, "carts"): [1, 7, 9], (5, "orders"): [1, 9]}
    later = arrive(1, '{"session": 5, "events": [%s, %s]}' % (event % (2, 5, "carts"), event % (3, 20, "view")),
                   '{"session": 8, "events": []}')
    assert later == {(5, "clicks"): [1, 2, 7, 9], (5, "carts"): [1, 2, 7, 9], (5, "orders"): [1, 2, 9]}
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("line_id", "session", "aid", "reason").collect()
    assert sorted(map(tuple, aside), key=str) == [(1, None, None, "not one JSON object"), (None, 5, 3, "unknown type: view")]


def test_a_running_stream_updates_its_lists(spark, tmp_path):
    neighbors = spark.createDataFrame([("clicks", 1, 7, 1)], "matrix string, aid long, aid_right long, rank int")
    popular = spark.createDataFrame([(0, 9, 1)], "type int, aid long, rank int")

    def arrive(number, aid):
        line = '{"session": 5, "events": [{"aid": %d, "ts": %d, "type": "clicks"}]}' % (aid, number)
        spark.createDataFrame([(number, line)], "line_id long, line string").coalesce(1).write.parquet(str(tmp_path / "in" / f"part{number}"))

    def clicks(lists):
        return [r["aid"] for r in lists.filter("type = 'clicks'").orderBy("rank").collect()]

    arrive(0, 1)
    before = set(spark.streams.active)
    try:
        first = streams.live_recommendations(spark, str(tmp_path / "in" / "part*"), neighbors, popular, str(tmp_path / "out"),
                                             str(tmp_path / "checkpoint"), once=False)
        assert clicks(first) == [1, 7, 9]
        arrive(1, 2)
        for query in spark.streams.active:
            query.processAllAvailable()
        assert clicks(streams.current_lists(spark, str(tmp_path / "out" / "lists"))) == [2, 1, 7, 9]
    finally:
        for query in set(spark.streams.active) - before:
            query.stop()


def test_last_week_of_the_backtest_is_the_validation_split(spark, sf):
    rows = {(r["week"], r["type"]): r["recall"] for r in jobs.weekly_backtest(spark, sf).collect()}
    assert set(rows) == {(w, t) for w in (1, 2, 3, 4) for t in ("clicks", "carts", "orders", "total")}
    compared = jobs.recommender_comparison(spark, sf).filter("method = 'rules'").collect()
    assert {r["type"]: r["recall"] for r in compared} == {t: r for (w, t), r in rows.items() if w == 3}
    # The test week: the lists of the single jobs, counted here one by one.
    labels = {(r["session"], r["type"]): set(r["ground_truth"]) for r in tables.test_labels(spark, sf).collect()}
    for t, job in (("clicks", jobs.recommend_clicks), ("carts", jobs.recommend_carts), ("orders", jobs.recommend_orders)):
        found = {}
        for r in job(spark, sf).collect():
            found.setdefault(r["session"], set()).add(r["aid"])
        wanted = {s: items for (s, kind), items in labels.items() if kind == t and s in found}
        hits, asked = (sum(len(found[s] & i) for s, i in wanted.items()), sum(min(20, len(i)) for i in wanted.values()))
        assert rows[4, t] == pytest.approx(hits / asked if asked else 0)


def test_unions_of_sources_are_counted_by_session(spark):
    candidates = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 11), ("b", 1, 11), ("b", 1, 12), ("b", 2, 20), ("b", 2, 20), ("a", 3, 30)],
        "source string, session long, aid long")
    labels = spark.createDataFrame(
        [(1, "carts", [11, 12, 99]), (2, "carts", [21]), (4, "carts", [40]), (2, "clicks", [20])],
        "session long, type string, ground_truth array<long>")
    got = {(r["sources"], r["type"]): tuple(r)[2:] for r in metrics.compare_candidate_sources(
        candidates, labels, {"a": ("a",), "a+b": ("a", "b")}).collect()}
    assert got == {
        ("a", "clicks"): (1, 0, 0.0, 0, 0), ("a", "carts"): (3, 1, 1 / 3, 2, 1), ("a", "orders"): (0, 0, 0.0, 0, 0),
        ("a+b", "clicks"): (1, 1, 1.0, 1, 1), ("a+b", "carts"): (3, 1, 1 / 3, 3, 2), ("a+b", "orders"): (0, 0, 0.0, 0, 0)}


def test_another_source_lowers_no_figure(spark, sf, tmp_path):
    rows = {(r["sources"], r["type"]): r for r in jobs.candidate_source_comparison(spark, sf, str(tmp_path)).collect()}
    assert len(rows) == 15
    for (name, t), r in rows.items():
        for (other, _), more in ((k, v) for k, v in rows.items() if k[1] == t and set(name.split("+")) < set(k[0].split("+"))):
            assert all(more[c] >= r[c] for c in ("hit_sessions", "hit_rate", "n_candidates", "positives")), (name, other, t)

    train, seen, _ = ranker_data.stored_split(tables.train_events(spark, sf))
    log = tables.unique_events(train.unionByName(seen))
    pooled = [knn.knn_scores(w(seen), knn.item_knn_tfidf(w(log), 200), 100).select("session", "aid")
              for w in (weights.weights_action, weights.weights_recency)]
    written = spark.read.parquet(str(tmp_path / "candidates" / "source=tfidf")).select("session", "aid")
    assert _same(written, pooled[0].union(pooled[1]).distinct())
