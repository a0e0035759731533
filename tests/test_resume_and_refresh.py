"""Interrupted runs, partitions that fail alone, and refreshed tables, on small made-up works."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from quarry.catalog import Spec
from quarry.operators import works as W
from quarry.plans import derive_jobs, ingest_jobs, partition_jobs, refresh_jobs, tables
from quarry.plans.resume_jobs import ABSTRACT_COLUMNS, resume_works_run
from quarry.session import allow_duplicate_json_keys
from quarry.sources.outputs import partition_state, read_partitioned

SPEC = Spec.of("WORKS", {"id": "str", "doi": "str", "title": "str", "updated_date": "str", "abstract_inverted_index": "json"})
LINES = "path string, line_no long, line string, snapshot_partition string"


def work(i, **values):
    record = {"id": f"W{i}", "doi": None, "title": f"work {i}", "updated_date": "2024-01-01"}
    return record | {"abstract_inverted_index": {"some": [0], f"word{i}": [1]} if i % 3 else None} | values


def lines_of(spark, partitions):
    """``partitions`` maps a date to its records, dealt over two files."""
    allow_duplicate_json_keys(spark)
    rows = [
        (f"works/updated_date={date}/part_{n % 2}.gz", n // 2 + 1, r if isinstance(r, str) else json.dumps(r), f"updated_date={date}")
        for date, records in partitions.items()
        for n, r in enumerate(records)
    ]
    return spark.createDataFrame(rows, LINES).repartition(3, "path")


@pytest.fixture
def lines(spark):
    return lines_of(spark, {f"2024-0{d}-01": [work(10 * d + i) for i in range(4)] for d in range(1, 7)})


def files_of(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                with open(path, "rb") as file:
                    found[path] = (os.stat(path).st_mtime_ns, file.read())
    return found


def interrupted(lines, root, ingested, derived):
    """Output of the first ``ingested`` and ``derived`` partitions of a run."""
    spark = lines.sparkSession
    names = sorted(r[0] for r in lines.select("snapshot_partition").distinct().collect())
    ingest_jobs.ingest_partitioned(lines.where(F.col("snapshot_partition").isin(names[:ingested])), SPEC, f"{root}/works")
    works = ingest_jobs.read_partitioned(spark, SPEC, f"{root}/works")
    derive_jobs.abstracts_by_partition(works.where(F.col("snapshot_partition").isin(names[:derived])), f"{root}/abstracts")


def tables_of(spark, root):
    return rows_of_spark(ingest_jobs.read_partitioned(spark, SPEC, f"{root}/works")), rows_of_spark(read_partitioned(spark, ABSTRACT_COLUMNS, f"{root}/abstracts"))


def cut_short(path):
    with open(path, "rb+") as file:
        file.truncate(os.path.getsize(path) - 20)


def flip_a_page(path):
    """Change bytes of the first column's data, with the footer intact and no checksum file beside it."""
    side = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    os.path.exists(side) and os.rename(side, side + ".aside")
    with open(path, "rb+") as file:
        file.seek(40)
        file.write(b"\xff" * 12)


@pytest.mark.parametrize("damage", [cut_short, flip_a_page])
def test_resumed_run_equals_an_uninterrupted_one(spark, tmp_path, lines, damage):
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    interrupted(lines, whole, 6, 6)
    interrupted(lines, part, 4, 3)
    hurt = next(p for p in sorted(files_of(f"{part}/abstracts")) if "2024-02-01" in p)
    damage(hurt)
    before = files_of(part)

    report = resume_works_run(lines, SPEC, f"{part}/works", f"{part}/abstracts")
    actions = {r["snapshot_partition"][-10:-3]: (r["ingest_action"], r["abstracts_action"], r["rows"], r["abstracts"]) for r in report.partitions.collect()}
    assert [a[:2] for _, a in sorted(actions.items())] == [("skipped", "skipped"), ("skipped", "rebuilt"), ("skipped", "skipped"), ("skipped", "built"), ("processed", "built"), ("processed", "built")]
    assert all(a[2] == 4 for a in actions.values()) and actions["2024-01"][3] == sum(i % 3 > 0 for i in range(10, 14))
    assert (report.ingest_skipped, report.ingest_processed, report.abstracts_skipped, report.abstracts_written) == (4, 2, 2, 4)
    assert tables_of(spark, part) == tables_of(spark, whole)
    after = files_of(part)
    assert hurt not in after
    assert all(after[p] == content for p, content in before.items() if "2024-02-01" not in p or "/works/" in p)

    again = resume_works_run(lines, SPEC, f"{part}/works", f"{part}/abstracts")
    assert (again.ingest_processed, again.abstracts_written) == (0, 0) and files_of(part) == after


def test_damaged_ingest_output_is_ingested_and_derived_again(spark, tmp_path, lines):
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    interrupted(lines, whole, 6, 6)
    interrupted(lines, part, 6, 6)
    cut_short(next(p for p in sorted(files_of(f"{part}/works")) if "2024-03-01" in p))
    report = resume_works_run(lines, SPEC, f"{part}/works", f"{part}/abstracts")
    changed = report.partitions.where("ingest_action <> 'skipped' or abstracts_action <> 'skipped'").collect()
    assert [tuple(r)[:3] for r in changed] == [("updated_date=2024-03-01", "processed", "rebuilt")]
    assert tables_of(spark, part) == tables_of(spark, whole)


def test_resume_starts_from_nothing_and_with_no_lines(spark, tmp_path, lines):
    report = resume_works_run(lines, SPEC, f"{tmp_path}/works", f"{tmp_path}/abstracts")
    assert (report.ingest_processed, report.abstracts_written) == (6, 6)
    assert partition_state(spark, SPEC.struct(), f"{tmp_path}/nowhere").collect() == []


def test_a_partition_fails_alone(spark, tmp_path):
    # Made-up records around the size cap: exactly at it, one byte above, and above it only in bytes, not characters.
    cap = 10 * 1024 * 1024

    def sized(size):
        empty = json.dumps(work(1, title=""))
        return json.dumps(work(1, title="x" * (size - len(empty))))

    wide = json.dumps(work(1, title="題" * (cap // 3 + 1)), ensure_ascii=False)
    lines = lines_of(
        spark,
        {"2024-01-01": [work(1), sized(cap), work(1)], "2024-01-02": [work(2), work(3), sized(cap + 1)], "2024-01-03": [wide], "2024-01-04": [work(4), '{"id": "W5"'], "2024-01-05": [work(6)]},
    )
    report = {r["snapshot_partition"][-2:]: tuple(r)[1:] for r in partition_jobs.ingest_each_partition(lines, SPEC, str(tmp_path / "out")).collect()}
    assert {p: r[:2] for p, r in report.items()} == {"01": ("written", 3), "02": ("failed", 0), "03": ("failed", 0), "04": ("failed", 0), "05": ("written", 1)}
    assert (report["01"][2], report["02"][2], report["03"][2]) == (cap, cap + 1, len(wide.encode()))
    assert report["02"][3] == "record above 10485760 bytes at works/updated_date=2024-01-02/part_0.gz:2" and "malformed" in report["04"][3]
    assert sorted(n[-2:] for n in os.listdir(tmp_path / "out") if n.startswith("snapshot_partition")) == ["01", "05"]


def test_refreshed_tables_equal_fresh_ones(spark, tmp_path, small_dir):
    spec, works = tables.spec(spark, small_dir, "WORKS_SCHEMA"), tables.works(spark, small_dir)
    snapshot = refresh_jobs.stage_snapshot(ingest_jobs.works_lines(spark, small_dir), spec)
    derive_jobs.derive_all(works, f"{tmp_path}/before")
    report = refresh_jobs.refresh_derived(works, snapshot, f"{tmp_path}/before", f"{tmp_path}/after").collect()

    updated = refresh_jobs.replace_works(works, (new := refresh_jobs.renewals(works, snapshot)).select("id"), new, "id")
    updated.write.parquet(f"{tmp_path}/works")
    updated = spark.read.parquet(f"{tmp_path}/works")
    for row in report:
        fresh, refreshed = rows_of_spark(W.derived_table(updated, row["table_name"])), rows_of_spark(spark.read.parquet(f"{tmp_path}/after/{row['table_name']}"))
        assert refreshed == fresh
        assert row["rows_before"] - row["rows_removed"] + row["rows_added"] == row["rows_after"] == sum(fresh.values())
        assert row["rows_removed"] and row["rows_added"]
    again = refresh_jobs.refresh_derived(updated, snapshot, f"{tmp_path}/after", f"{tmp_path}/again").collect()
    for row in again:
        assert rows_of_spark(spark.read.parquet(f"{tmp_path}/again/{row['table_name']}")) == rows_of_spark(spark.read.parquet(f"{tmp_path}/after/{row['table_name']}"))


def test_renewals_follow_dates_then_place(spark):
    random.seed(5)
    dates = [None, "2024-01-01", "2024-01-01T00:00:00", "2024-01-02", "2023-12-31T23:00:00-01:00"]
    at = {None: -1, "2024-01-01": 1, "2024-01-01T00:00:00": 1, "2024-01-02": 2, "2023-12-31T23:00:00-01:00": 1}
    old = [(random.choice([None, *"abcdefgh"]), random.choice(dates)) for _ in range(12)]
    new = [(random.choice([None, *"abcdefghij"]), random.choice(dates), random.choice("xy"), n) for n in range(40)]
    works = spark.createDataFrame(old, "id string, updated_date string")
    snapshot = spark.createDataFrame([(*r, n) for n, r in enumerate(new)], "id string, updated_date string, path string, line_no long, row long")
    want = {}
    for name, date, path, line_no in new:
        if name is not None:
            want[name] = max(want.get(name, (-2,)), (at[date], path, line_no))
    want = {n: w for n, w in want.items() if w[0] >= max((at[d] for i, d in old if i == n), default=-1)}
    assert {r["id"]: (at[r["updated_date"]], r["path"], r["line_no"]) for r in refresh_jobs.renewals(works, snapshot).collect()} == want
