"""Strict JSON line checks and scalar coercion."""

import pytest
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.functions import jsontext as J
from quarry.operators import ingest as I
from quarry.operators import quality as Q
from quarry.session import allow_duplicate_json_keys

# Lines made up for the test: well-formed objects and the malformed kinds a snapshot can hold.
WELL_FORMED = ['{"a":1}', " {\"a\": 1}\r", "{}", '{"a":1,"a":2}', '{"a":[1,{"b":null}]}', '\t{"a":"x"}\n']
MALFORMED = [
    "", "   ", "null", '"text"', "[1]", "[{}]", "{}x", '{"a":1} {"b":2}', '{"a":1},{"b":2}',
    '{"a":1}]', "﻿{}", '{"a":NaN}', "{'a':1}", '{"a":1,}', '{"a" 1}', '{"a":"unterminated}',
    '{"a":"\\x00"}', '{"a":"raw\ttab"}',
]


def test_strict_object_check(spark):
    allow_duplicate_json_keys(spark)
    rows = [(f"f{i}.gz", i, line) for i, line in enumerate(WELL_FORMED + MALFORMED)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    bad = {r["line_no"] for r in Q.malformed_lines(lines).collect()}
    assert bad == set(range(len(WELL_FORMED), len(rows)))


SPEC = Spec.of("T", [("i", "int"), ("f", "float"), ("b", "bool"), ("s", "str"), ("j", "json")])


def decode(spark, lines, strict=True):
    allow_duplicate_json_keys(spark)
    df = spark.createDataFrame([(f"x.gz", n + 1, t) for n, t in enumerate(lines)], "path string, line_no bigint, line string")
    return [r.asDict() for r in I.decode_records(df, SPEC, strict=strict).collect()]


def test_coercion_accepts_declared_forms(spark):
    rows = decode(spark, [
        '{"i":12,"f":1.5,"b":true,"s":"x","j":{"k":[1,2]}}',
        '{"i":"12","f":"2.5","b":"false","s":12,"j":[1]}',
        '{"i":2019.0,"f":3,"b":false,"s":null,"j":null}',
        '{"i":"-7","f":1e3,"extra":1}',
    ])
    assert [r["i"] for r in rows] == [12, 12, 2019, -7]
    assert [r["f"] for r in rows] == [1.5, 2.5, 3.0, 1000.0]
    assert [r["b"] for r in rows] == [True, False, False, None]
    assert [r["s"] for r in rows] == ["x", "12", None, None]
    assert rows[0]["j"] == '{"k":[1,2]}' and rows[1]["j"] == "[1]" and rows[2]["j"] is None


@pytest.mark.parametrize("line", ['{"i":"twelve"}', '{"i":"2019.0"}', '{"i":2019.5}', '{"i":2019.0000000001}', '{"b":"yes"}', '{"b":1}', '{"f":"NaN"}', '{"i":99999999999999999999}'])
def test_unconvertible_value_fails(spark, line):
    with pytest.raises(Exception, match="cannot take its declared type"):
        decode(spark, [line])


def test_malformed_line_fails_and_names_location(spark):
    with pytest.raises(Exception, match="malformed JSON line at x.gz:2"):
        decode(spark, ['{"i":1}', '{"i":1'])


def test_lenient_decode_nulls_bad_values(spark):
    rows = decode(spark, ['{"i":"twelve","b":"yes"}'], strict=False)
    assert rows[0]["i"] is None and rows[0]["b"] is None


def test_json_field_holding_a_string_keeps_quotes(spark):
    rows = decode(spark, ['{"j":"null"}', '{"j":"x"}'])
    assert [r["j"] for r in rows] == ['"null"', '"x"']


def test_record_bytes_excludes_line_break(spark):
    df = spark.createDataFrame([("ab\r\n",), ("ab\n",), ("ab",), ("é",)], "line string")
    assert [r[0] for r in df.select(J.record_bytes(F.col("line"))).collect()] == [2, 2, 2, 2]
