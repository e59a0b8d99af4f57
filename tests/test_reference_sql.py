"""Every job that has reference SQL returns the same rows as DuckDB does,
on the regular tables and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from sessionrec import jobs
from sessionrec.sql import reference_queries

from sqlcheck import compare

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_queries())
def test_matches_reference_sql(spark, data_root, name, folder):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    compare(getattr(jobs, name)(spark, sf_dir), sf_dir, name)
