"""Plan shapes: derived tables are narrow, and each JSON column is parsed once."""

import pytest

from quarry.operators import works as W
from quarry.plans import tables as T
from quarry.operators import ingest as I
from quarry.plans import ingest_jobs as IJ


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(W.DERIVED_TABLES) + ["work_author_first_institution"])
def test_derived_tables_are_narrow(spark, small_dir, name):
    works = spark.read.parquet(f"{small_dir}/works.parquet")
    df = W.derived_table(works, name) if name in W.DERIVED_TABLES else W.work_author_first_institution(works)
    plan = plan_of(df)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_affiliations_parse_authorships_once(spark, small_dir):
    works = spark.read.parquet(f"{small_dir}/works.parquet")
    assert plan_of(W.work_author_affiliations(works)).count("from_json") == 1


def test_decode_parses_each_line_once(spark, small_dir):
    spec = T.spec(spark, small_dir, "WORKS_SCHEMA")
    df = I.decode_records(IJ.works_lines(spark, small_dir), spec)
    plan = plan_of(df)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_scan_prunes_columns(spark, small_dir):
    df = IJ.scan_works_columns(spark, small_dir)
    plan = plan_of(df)
    assert "ReadSchema: struct<id:string,publication_year:bigint,cited_by_count:bigint>" in df._jdf.queryExecution().toString() or (
        "cited_by_count" in plan and "abstract_inverted_index" not in plan
    )
