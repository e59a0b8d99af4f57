"""Reference SQL for DuckDB: what a query returns, stated declaratively.

One file per query, named after it, written against views named like the
input tables (``train_events``, ``test_sessions``, ``test_labels``,
``submission_rows``, ``ranker_scores``, ``item_vectors``, ``session_factors``).
The tests run each file in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib.resources import files

INPUT_TABLES = (
    "train_events", "test_sessions", "test_labels", "submission_rows",
    "ranker_scores", "item_vectors", "session_factors",
)


def reference_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()


def reference_queries() -> list[str]:
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
