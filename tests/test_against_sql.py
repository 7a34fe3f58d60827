"""Each job with expected-result SQL gives the same rows as DuckDB over the same tables, both
on the sf0.01 tables and on the small tables with NULLs, repeats and repeated keys."""

import pytest

from tests.catalog import BATCH_JOBS, STREAM_JOBS
from tests.compare import assert_matches_sql

ALL = BATCH_JOBS + STREAM_JOBS


def test_catalog_is_complete():
    assert len(BATCH_JOBS) >= 30 and len(STREAM_JOBS) >= 12


@pytest.mark.parametrize("name,run,sql", ALL, ids=[n for n, _, _ in ALL])
def test_sf001(spark, sf001, name, run, sql):
    assert_matches_sql(run(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,run,sql", ALL, ids=[n for n, _, _ in ALL])
def test_odd_tables(spark, odd, name, run, sql):
    assert_matches_sql(run(spark, odd), sql, odd)
