"""Stream ingest: a restart reads only new files and writes no row twice."""

import gzip
import json
import os

from quarry.catalog import Spec
from quarry.operators import works as W
from quarry.plans import ingest_jobs as IJ
from quarry.plans import stream_jobs as SJ
from quarry.session import allow_duplicate_json_keys
from quarry.streaming import snapshot_stream as SS

SPEC = Spec.of("STREAM_SCHEMA", [("id", "str"), ("updated_date", "str")])


def add_file(root, partition, name, ids):
    """Write a made-up partition file of records with the given ids."""
    path = os.path.join(root, "works", partition, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        for i in ids:
            fh.write(json.dumps({"id": i, "updated_date": partition[-10:]}) + "\n")


def test_restart_without_loss_or_repeat(spark, tmp_path):
    allow_duplicate_json_keys(spark)
    root, out, ck = str(tmp_path / "snap"), str(tmp_path / "out"), str(tmp_path / "ck")
    add_file(root, "updated_date=2024-01-01", "a.gz", ["W1", "W2"])
    SS.ingest_stream(spark, root, SPEC, out, ck)
    SS.ingest_stream(spark, root, SPEC, out, ck)
    add_file(root, "updated_date=2024-01-02", "b.gz", ["W3"])
    add_file(root, "updated_date=2024-01-01", "c.gz", ["W2"])
    SS.ingest_stream(spark, root, SPEC, out, ck)
    rows = sorted((r["id"], r["snapshot_partition"]) for r in IJ.read_partitioned(spark, SPEC, out).collect())
    assert rows == [("W1", "updated_date=2024-01-01"), ("W2", "updated_date=2024-01-01"), ("W2", "updated_date=2024-01-01"), ("W3", "updated_date=2024-01-02")]


def test_partition_counts_survive_restart(spark, tmp_path):
    allow_duplicate_json_keys(spark)
    root, state, ck = str(tmp_path / "snap"), str(tmp_path / "state"), str(tmp_path / "ck")
    add_file(root, "updated_date=2024-01-01", "a.gz", ["W1", "W2", "W1"])
    SS.partition_counts_stream(spark, root, state, ck)
    add_file(root, "updated_date=2024-01-02", "b.gz", ["W3"])
    SS.partition_counts_stream(spark, root, state, ck)
    SS.partition_counts_stream(spark, root, state, ck)
    got = {r[0]: tuple(r[1:]) for r in SS.partition_counts(spark, state).collect()}
    assert got == {"updated_date=2024-01-01": (3, 2, "2024-01-01"), "updated_date=2024-01-02": (1, 1, "2024-01-02")}


def test_streamed_work_base_takes_a_file_or_a_folder(spark, tmp_path):
    one_file = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    works = spark.read.parquet(f"{one_file}/works.parquet")
    works.repartition(3).write.parquet(str(tmp_path / "works.parquet"))
    want = sorted(map(str, W.work_base(works).collect()))
    for folder in (one_file, str(tmp_path)):
        assert sorted(map(str, SJ.stream_work_base(spark, folder).collect())) == want
