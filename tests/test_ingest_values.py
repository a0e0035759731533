"""The works ingest agrees with a direct reading of the coercion rules on every test line."""

import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.functions.jsontext import coerce, decode_struct
from quarry.plans import ingest_jobs as IJ


def convert(value, typ):
    if value is None:
        return None
    if typ == "str":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if typ == "int":
        if isinstance(value, bool):
            raise ValueError(value)
        if isinstance(value, int):
            return value
        if isinstance(value, float) and value.is_integer():
            return int(value)
        if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
            return int(value)
        raise ValueError(value)
    if typ == "float":
        if isinstance(value, bool):
            raise ValueError(value)
        return float(value)
    if typ == "bool":
        return value if isinstance(value, bool) else {"true": True, "false": False}[value]
    return json.dumps(value, sort_keys=True)


def test_works_ingest_values(spark, small_dir):
    specs = pq.read_table(f"{small_dir}/schema_specs.parquet").to_pylist()
    spec = [(r["field"], r["type"]) for r in sorted(specs, key=lambda r: r["position"]) if r["spec_name"] == "WORKS_SCHEMA"]
    want = Counter()
    for r in pq.read_table(f"{small_dir}/work_lines.parquet").to_pylist():
        if r["path"].startswith("works/") and r["path"].endswith(".gz"):
            record = json.loads(r["line"])
            want[tuple(convert(record.get(f), t) for f, t in spec)] += 1
    got = Counter()
    for r in IJ.ingest_works(spark, small_dir).collect():
        texts = r["json_fields"]
        got[tuple(
            (None if texts[f] is None else json.dumps(json.loads(texts[f]), sort_keys=True)) if t == "json" else r[f]
            for f, t in spec
        )] += 1
    assert got == want


def test_instants_with_and_without_offsets(spark):
    texts = ["2024-03-31", "2024-03-31T02:30:00", "2024-03-31T02:30:00.5", "2024-03-31T02:30:00Z", "2024-03-31T02:30:00+02:00", "2024-03-30 22:00:00-05:00", "soon", "", "10:30", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in rows.select(F.unix_micros(IJ.instant(F.col("t")))).collect()]
            day = 1711843200
            assert got == [None if s is None else int((day + s) * 1e6) for s in (0, 9000, 9000.5, 9000, 1800, 10800, None, None, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_become_integers_only_if_whole(spark):
    """Judged by the digits as written, with Python's decimals as the measure."""
    written = "9007199254740993.0 1e-30 2019.00000000000000001 2019.0 1e3 -1.5e1 12e-1 120E-1 0.0 -0.0 0e5 0.00e-7 1.25E+2 9223372036854775807.0 9223372036854775808.0 1e18 1e19 1e400 0.5 100e-2 5.0e0".split()
    rows = spark.createDataFrame([(i, f'{{"s": "7, 8.5", "n": {n}}}') for i, n in enumerate(written)], "i int, line string")
    typed = rows.select("i", coerce(decode_struct(F.col("line"), ["n"])["n"], "int", F.col("line"), "n").alias("n"))
    got = {written[r["i"]]: r["n"] for r in typed.collect()}
    exact = {n: Decimal(n) for n in written}
    assert got == {n: int(d) if d == d.to_integral_value() and abs(d) < 2**63 else None for n, d in exact.items()}
