"""Property tests: ingest round trips random records; a generated spec covers its data."""

import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.catalog import Spec, validate
from quarry.operators import ingest as I
from quarry.operators import profile as P
from quarry.plans import profile_jobs as PJ
from quarry.session import allow_duplicate_json_keys

SPEC = Spec.of("PROP_SCHEMA", [("s", "str"), ("i", "int"), ("f", "float"), ("b", "bool"), ("j", "json")])

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
ints = st.integers(min_value=-(2**62), max_value=2**62)
nested = st.recursive(
    st.none() | st.booleans() | ints | text,
    lambda kids: st.lists(kids, max_size=3) | st.dictionaries(st.text("abc", min_size=1, max_size=3), kids, max_size=3),
    max_leaves=6,
)
record = st.fixed_dictionaries(
    {},
    optional={
        "s": st.none() | text,
        "i": st.none() | ints | ints.map(str) | st.integers(-1000, 1000).map(float),
        "f": st.none() | st.floats(allow_nan=False, allow_infinity=False, width=32) | ints,
        "b": st.none() | st.booleans() | st.sampled_from(["true", "false"]),
        "j": st.none() | st.lists(nested, max_size=3) | st.dictionaries(st.text("xyz", min_size=1, max_size=2), nested, max_size=3),
        "extra": nested,
    },
)


def expected(rec):
    i = rec.get("i")
    b = rec.get("b")
    j = rec.get("j")
    return (
        rec.get("s"),
        None if i is None else int(i) if not isinstance(i, str) else int(i),
        None if rec.get("f") is None else float(rec["f"]),
        None if b is None else (b if isinstance(b, bool) else b == "true"),
        None if j is None else json.dumps(j, sort_keys=True),
    )


@settings(max_examples=15, deadline=None)
@given(st.lists(record, min_size=1, max_size=20))
def test_ingest_round_trip(spark, records):
    allow_duplicate_json_keys(spark)
    rows = [("p.gz", n + 1, json.dumps(r, ensure_ascii=bool(n % 2))) for n, r in enumerate(records)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = Counter(
        (r["s"], r["i"], r["f"], r["b"], None if r["j"] is None else json.dumps(json.loads(r["j"]), sort_keys=True))
        for r in I.decode_records(lines, SPEC).collect()
    )
    assert got == Counter(expected(r) for r in records)


def test_generated_spec_covers_its_data(spark, small_dir):
    records = PJ.works_records(spark, small_dir)
    sample = P.sample_early_late(records, PJ.candidate_names(records), 1000)
    rows = P.generate_spec_rows(sample).orderBy("position").collect()
    spec = validate(Spec(rows[0]["spec_name"], tuple((r["field"], r["type"]) for r in rows)))
    observed = sample.transform(P.key_values).select("field").distinct()
    coverage = P.schema_coverage(observed, [spec]).first()
    assert coverage["coverage_pct"] == 100.0 and coverage["data_only"] == 0
    typed = I.decode_records(sample, spec)
    assert typed.count() == sample.count()
    assert typed.where(F.col("id").isNull()).count() == 0
