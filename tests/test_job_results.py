"""Jobs over the test tables against plain Python: what they write, report and return."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from quarry import catalog
from quarry.plans import derive_jobs, ingest_jobs, profile_jobs, tables


def read(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def works_records(folder):
    return [json.loads(r["line"]) for r in read(folder, "work_lines") if r["path"].startswith("works/") and r["path"].endswith(".gz")]


def test_rerun_replaces_the_output(spark, small_dir, tmp_path):
    for _ in range(2):
        table = ingest_jobs.ingest_works(spark, small_dir, str(tmp_path / "works"))
        assert table.count() == len(works_records(small_dir))
    for _ in range(2):
        merged = ingest_jobs.latest_work_versions(spark, small_dir, str(tmp_path / "latest"))
    spec = tables.spec(spark, small_dir, "WORKS_SCHEMA")
    written = spark.read.parquet(str(tmp_path / "latest"))
    ids = {r["id"] for r in works_records(small_dir)} | {r["id"] for r in read(small_dir, "works", ["id"])}
    assert written.columns == spec.names and written.count() == merged.count() == len(ids)


def test_report_of_the_abstracts(spark, small_dir, tmp_path):
    stats = derive_jobs.derive_table(tables.works(spark, small_dir), "work_title_abstracts", str(tmp_path / "abstracts"))
    rows = pq.read_table(str(tmp_path / "abstracts")).to_pylist()
    assert (stats.rows, stats.columns, stats.values) == (len(rows), 4, {"abstract": sum(r["abstract"] is not None for r in rows)})
    assert 0 < stats.values["abstract"] < stats.rows and stats.bytes > 0


def test_table_summary(spark, small_dir):
    (row,) = ingest_jobs.table_summary(spark, small_dir).collect()
    assert (row["table_name"], row["rows"], row["columns"]) == ("works", len(works_records(small_dir)), 65) and row["bytes"] > 0 and row["seconds"] > 0


@pytest.mark.parametrize("choose", [ingest_jobs.chosen_lines, ingest_jobs.chosen_partition_lines])
def test_planning_a_limit_starts_no_job(spark, small_dir, choose):
    lines = ingest_jobs.works_partition_lines(spark, small_dir)
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        planned = choose(lines, 3, True)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert planned.count() >= 3


def test_union_keeps_every_row_of_both(spark, small_dir):
    got = Counter(r["id"] for r in ingest_jobs.union_snapshots(spark, small_dir).select("id").collect())
    assert got == Counter(r["id"] for r in read(small_dir, "works", ["id"])) + Counter(r["id"] for r in works_records(small_dir))


def test_filter_head(spark, small_dir):
    works = read(small_dir, "works", ["id", "publication_year", "title"])
    year = Counter(r["publication_year"] for r in works if r["publication_year"]).most_common(1)[0][0]
    got = [r["id"] for r in ingest_jobs.filter_head(spark, small_dir, y=year, n=5).collect()]
    assert sorted(got) == sorted(r["id"] for r in works if r["publication_year"] == year)[:5]


def test_minimal_spec(spark, small_dir):
    got = rows_of_spark(ingest_jobs.ingest_minimal_spec(spark, small_dir))
    assert got == Counter((r.get("id"), r.get("title"), None if r.get("publication_year") is None else int(float(r["publication_year"]))) for r in works_records(small_dir))


@pytest.mark.parametrize("entity", ["authors", "awards", "institutions", "sources", "concepts", "topics", "publishers", "funders"])
def test_entities_by_value(spark, small_dir, entity):
    """Texts and identifiers come through as they are, and every line is a row."""
    spec = tables.spec(spark, small_dir, catalog.spec_name_for(entity))
    texts = spec.names_of("str")
    records = [json.loads(r["line"]) for t in ("entity_lines", "catalog_lines") for r in read(small_dir, t) if r["entity"] == entity and r["path"].endswith(".gz")]
    typed = getattr(ingest_jobs, f"ingest_{entity}")(spark, small_dir)
    assert typed.columns == spec.names
    assert rows_of_spark(typed, texts) == Counter(tuple(None if r.get(f) is None else str(r[f]) for f in texts) for r in records)
    for field in spec.names_of("int"):
        assert sum(r[0] or 0 for r in typed.select(field).collect()) == sum(int(float(r[field])) for r in records if r.get(field) is not None)


def test_schema_diff_and_coverage(spark, small_dir):
    folder = small_dir
    declared = {r["field"]: r["type"] for r in read(folder, "schema_specs") if r["spec_name"] == "WORKS_SCHEMA"}
    lines = [r for r in read(folder, "work_lines") if r["path"].count("/") == 2 and r["path"].startswith("works/updated_date=") and r["path"].endswith(".gz")]
    seen = {k for r in lines for k in json.loads(r["line"])}
    got = {r["field"]: (r["status"], r["declared_type"]) for r in profile_jobs.schema_diff(spark, folder).collect()}
    assert got == {f: ("both" if f in declared and f in seen else "spec_only" if f in declared else "data_only", declared.get(f)) for f in set(declared) | seen}
    coverage = {r["spec_name"]: r for r in profile_jobs.schema_coverage(spark, folder).collect()}["WORKS_SCHEMA"]
    assert (coverage["fields_in_data"], coverage["in_both"]) == (len(seen), len(seen & set(declared)))
    assert abs(coverage["coverage_pct"] - 100 * len(seen & set(declared)) / len(seen)) < 1e-9


def test_profiling_sample_takes_early_and_late_lines(spark, small_dir):
    lines = [r for r in read(small_dir, "work_lines") if r["path"].count("/") == 2 and r["path"].startswith("works/updated_date=") and r["path"].endswith(".gz")]
    of = {}
    for r in sorted(lines, key=lambda r: (r["path"].encode(), r["line_no"])):
        of.setdefault(r["path"].split("/")[1], []).append((r["path"], r["line_no"]))
    latest, *_ = sorted(of, reverse=True)
    want = set(of[latest][:500]) | {line for p in sorted(of)[:-1][:3] for line in of[p][:166]}
    assert {(r["path"], r["line_no"]) for r in profile_jobs.sample_early_late(spark, small_dir).collect()} == want
