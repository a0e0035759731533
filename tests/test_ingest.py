"""Ingest: file reading, typed output, partitioned output, limits and resume decisions."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.catalog import Spec, SpecError, validate
from quarry.operators import ingest as I
from quarry.plans import ingest_jobs as IJ
from quarry.plans import derive_jobs as DJ
from quarry.session import allow_duplicate_json_keys
from quarry.sources import snapshot as S

SPEC = Spec.of("MINI_SCHEMA", [("id", "str"), ("updated_date", "str"), ("n", "int"), ("obj", "json")])


def write_gz(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for r in records:
            fh.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


@pytest.fixture()
def snapshot(tmp_path):
    # A made-up snapshot: two partitions, a nested retry folder and non-data files.
    root = tmp_path / "snap"
    write_gz(str(root / "works/updated_date=2024-01-01/part_0.gz"), [
        {"id": "W1", "updated_date": "2023-12-31T10:00:00", "n": "3", "obj": {"b": 1, "a": [1]}},
        {"id": "W2", "n": 2019.0, "extra": True},
    ])
    write_gz(str(root / "works/updated_date=2024-02-01/part_0.gz"), [{"id": "W1", "updated_date": "2024-02-01", "obj": None}])
    write_gz(str(root / "works/updated_date=2024-02-01/retry/part_r.gz"), [{"id": "W3"}])
    (root / "works/manifest").write_text('{"entries": []}\n')
    (root / "works/updated_date=2024-02-01/notes.txt").write_text("not data\n")
    return str(root)


def test_read_any_depth_ignores_other_files(spark, snapshot):
    lines = S.read_snapshot_lines(spark, snapshot, entity="works", line_numbers=True)
    got = sorted((r["path"], r["line_no"]) for r in lines.collect())
    assert got == [
        ("works/updated_date=2024-01-01/part_0.gz", 1),
        ("works/updated_date=2024-01-01/part_0.gz", 2),
        ("works/updated_date=2024-02-01/part_0.gz", 1),
        ("works/updated_date=2024-02-01/retry/part_r.gz", 1),
    ]


def test_partitioned_ingest_keeps_record_dates(spark, snapshot, tmp_path):
    allow_duplicate_json_keys(spark)
    lines = S.read_snapshot_lines(spark, snapshot, entity="works", partitioned=True)
    out = str(tmp_path / "out")
    stats = IJ.ingest_partitioned(lines, SPEC, out)
    assert stats.rows == 3
    table = IJ.read_partitioned(spark, SPEC, out)
    rows = sorted((r["id"], r["updated_date"], r["n"], r["snapshot_partition"]) for r in table.collect())
    assert rows == [
        ("W1", "2023-12-31T10:00:00", 3, "updated_date=2024-01-01"),
        ("W1", "2024-02-01", None, "updated_date=2024-02-01"),
        ("W2", None, 2019, "updated_date=2024-01-01"),
    ]
    obj = table.where(F.col("n") == 3).first()["obj"]
    assert json.loads(obj) == {"b": 1, "a": [1]}
    report = {r["snapshot_partition"]: (r["rows"], r["running_rows"]) for r in IJ.partition_report(spark, SPEC, out, 1.0).collect()}
    assert report == {"updated_date=2024-01-01": (2, 2), "updated_date=2024-02-01": (1, 3)}


def test_failed_ingest_writes_nothing(spark, tmp_path):
    allow_duplicate_json_keys(spark)
    df = spark.createDataFrame([("a.gz", 1, '{"id":"W1"}'), ("a.gz", 2, '{"id":')], "path string, line_no bigint, line string")
    out = str(tmp_path / "bad")
    with pytest.raises(Exception, match="malformed JSON line"):
        IJ.ingest_table(df, SPEC, out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_limits(spark):
    # Made-up lines: two partitions of two files of two lines, listed out of order.
    rows = [(f"p/updated_date=2024-0{p}-01/f{f}.gz", n, f'{{"id":"{p}{f}{n}"}}', f"updated_date=2024-0{p}-01") for p in (1, 2) for f in (1, 0) for n in (2, 1)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string, snapshot_partition string")
    assert I.limit_records(lines, 3).count() == 3 and I.limit_records(lines, 0).count() == 8
    firsts = sorted(r["line"] for r in I.limit_per_partition(lines, 3).collect())
    assert firsts == sorted(['{"id":"101"}', '{"id":"102"}', '{"id":"111"}', '{"id":"201"}', '{"id":"202"}', '{"id":"211"}'])


def test_spec_validation():
    with pytest.raises(SpecError, match="1bad"):
        validate(Spec.of("X", [("ok", "str"), ("1bad", "str")]))
    with pytest.raises(SpecError, match="INT"):
        validate(Spec.of("X", [("ok", "INT")]))
    with pytest.raises(SpecError):
        validate(Spec.of("X", [("a", "str"), ("a", "int")]))


def test_resume_plans(spark):
    files = spark.createDataFrame(
        [("works/updated_date=2024-01-01/a.gz",), ("works/updated_date=2024-02-01/a.gz",), ("works/updated_date=latest/README",), ("works/manifest",)],
        "path string",
    )
    prior = spark.createDataFrame(
        [("ingest_works", "updated_date=2024-01-01", "out/a", 0, None), ("ingest_works", "updated_date=2023-01-01", "out/b", 5, 5)],
        "job string, snapshot_partition string, path string, size_bytes bigint, row_count bigint",
    )
    plan = {r[0]: r[1] for r in IJ.resume_plan(files, prior).collect()}
    assert plan == {"updated_date=2024-01-01": "skipped", "updated_date=2024-02-01": "processed", "updated_date=latest": "processed"}
    derived = spark.createDataFrame(
        [
            ("ingest_works", "p1", "w/p1", 1, 1), ("ingest_works", "p2", "w/p2", 1, 1), ("ingest_works", "p3", "w/p3", 1, 1),
            ("ingest_works", "p4", "w/p4", 1, None),
            ("work_title_abstracts", "p1", "a/p1/part_000", 1, 1), ("work_title_abstracts", "p1", "a/p1/part_001", 1, None),
            ("work_title_abstracts", "p2", "a/p2/part_000", 1, None), ("work_title_abstracts", "p2", "a/p2/part_001", 1, 1),
        ],
        "job string, snapshot_partition string, path string, size_bytes bigint, row_count bigint",
    )
    actions = {r[0]: r[1] for r in DJ.abstract_resume_plan(derived).collect()}
    assert actions == {"p1": "skipped", "p2": "rebuilt", "p3": "built"}


def test_works_ingest_round_trip(spark, small_dir):
    df = IJ.ingest_works(spark, small_dir)
    raw = IJ.works_lines(spark, small_dir)
    assert df.count() == raw.count()
    assert len(df.columns) == 33 and df.columns[-1] == "json_fields"


def test_file_listing_and_inventory(spark, snapshot):
    from quarry.operators import quality as Q

    listed = S.list_snapshot_files(spark, snapshot)
    inv = {r["path"]: (r["entity"], r["snapshot_partition"], r["read_single"], r["read_partitioned"]) for r in Q.file_inventory(listed).collect()}
    assert inv["works/manifest"] == ("works", None, False, False)
    assert inv["works/updated_date=2024-02-01/retry/part_r.gz"] == ("works", "updated_date=2024-02-01", True, False)
    assert inv["works/updated_date=2024-01-01/part_0.gz"] == ("works", "updated_date=2024-01-01", True, True)
    assert all(v > 0 for v in (r["size_bytes"] for r in listed.collect()))


def test_flat_folder_is_one_partition_and_empty_folder_fails(spark, tmp_path):
    write_gz(str(tmp_path / "flat/works/a.gz"), [{"id": "W1"}])
    lines = S.read_snapshot_lines(spark, str(tmp_path / "flat"), entity="works", partitioned=True)
    assert [(r["path"], r["snapshot_partition"]) for r in lines.collect()] == [("works/a.gz", "works")]
    (tmp_path / "empty/works").mkdir(parents=True)
    (tmp_path / "empty/works/notes.txt").write_text("x\n")
    with pytest.raises(Exception):
        S.read_snapshot_lines(spark, str(tmp_path / "empty"), entity="works").collect()
