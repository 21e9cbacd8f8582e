"""Every job with an independent SQL statement returns what DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from skyledger import jobs
from skyledger.expected_sql import all_expected_sql

from .compare_frames import frame_diff

TABLES = ["observations", "locations", "fetch_results", "manifests", "gazetteer"]
STATEMENTS = all_expected_sql()


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, path).toPandas()
    want = _duck(path).execute(STATEMENTS[name]).fetchdf()
    assert frame_diff(got, want) is None, frame_diff(got, want)
