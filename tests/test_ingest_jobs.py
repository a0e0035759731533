"""Ingest jobs over the test tables: per-partition counts, limits and coverage."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq

from compare import rows_of_spark
from quarry.plans import derive_jobs, ingest_jobs

PARTITION_FILE = re.compile(r"^works/(updated_date=[^/]+)/[^/]+\.gz$")


def partition_lines(small_dir):
    counts = Counter()
    for r in pq.read_table(f"{small_dir}/work_lines.parquet", columns=["path"]).to_pylist():
        m = PARTITION_FILE.match(r["path"])
        if m:
            counts[m.group(1)] += 1
    return counts


def test_partition_stats_rows_and_running_totals(spark, small_dir):
    counts = partition_lines(small_dir)
    running, want = 0, {}
    for p in sorted(counts, key=str.encode):
        running += counts[p]
        want[p] = (counts[p], running)
    got = {r["snapshot_partition"]: (r["rows"], r["running_rows"]) for r in ingest_jobs.partition_stats(spark, small_dir).collect()}
    assert got == want


def test_limit_takes_whole_rows_of_distinct_lines(spark, small_dir):
    full = rows_of_spark(ingest_jobs.ingest_works(spark, small_dir))
    limited = rows_of_spark(ingest_jobs.ingest_works_limit(spark, small_dir, n=5))
    assert sum(limited.values()) == 5
    assert not limited - full


def test_limit_per_partition(spark, small_dir):
    counts = partition_lines(small_dir)
    df = ingest_jobs.ingest_works_limit_per_partition(spark, small_dir, n=2)
    rows = df.collect()
    assert Counter(r["snapshot_partition"] for r in rows) == {p: min(2, n) for p, n in counts.items()}
    first = {}
    lines = pq.read_table(f"{small_dir}/work_lines.parquet").to_pylist()
    for r in sorted(lines, key=lambda r: (r["path"].encode(), r["line_no"])):
        m = PARTITION_FILE.match(r["path"])
        if m:
            first.setdefault(m.group(1), []).append(json.loads(r["line"]).get("id"))
    want = Counter((p, i) for p, ids in first.items() for i in ids[:2])
    assert Counter((r["snapshot_partition"], r["id"]) for r in rows) == want


def test_abstract_coverage_counts_every_row(spark, small_dir):
    counts = partition_lines(small_dir)
    rows = {r["snapshot_partition"]: r for r in derive_jobs.abstract_coverage(spark, small_dir).collect()}
    assert rows[None]["rows"] == sum(counts.values())
    for p, n in counts.items():
        r = rows[p]
        assert r["rows"] == n and 0 <= r["with_abstract"] <= n
        assert abs(r["pct"] - (r["with_abstract"] / n * 100.0)) < 1e-9
