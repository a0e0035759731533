"""Each job with reference SQL returns exactly the rows DuckDB computes from the base tables."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from quarry.operators.reference_sql import BY_QUERY
from quarry.plans import analytics_jobs, derive_jobs, ingest_jobs, profile_jobs


def job(name):
    for module in (analytics_jobs, derive_jobs, ingest_jobs, profile_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, small_dir, name):
    df = job(name)(spark, small_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(small_dir), BY_QUERY[name], df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["duplicate_work_ids", "doi_conflicts", "work_referenced_works", "work_counts_by_year", "citation_age"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(odd_dir), BY_QUERY[name], df.columns)
    assert got == want, diff(got, want)
