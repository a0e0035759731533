"""Derived works tables: array rules, column rules, and row counts on the test tables."""

import json

import pyarrow.parquet as pq

from quarry.operators import works as W

AUTHOR = {
    "author_position": "first",
    "raw_author_name": "Doe, J.",
    "author": {"id": "A1", "display_name": "J Doe", "orcid": None},
    "is_corresponding": True,
    "countries": ["FR", None, "DE"],
    "raw_affiliation_strings": ["Lab X", "Uni Y"],
    "institutions": [
        {"id": "I1", "display_name": "Uni Y", "ror": "r1", "country_code": "FR", "type": "education", "lineage": ["I1", "I0"]},
        {"id": "I2", "display_name": "Lab X", "ror": None, "country_code": "DE", "type": "facility"},
    ],
}
NO_INST = {"author_position": "last", "author": {"id": "A2"}, "countries": [], "institutions": []}


def works_df(spark, rows):
    cols = ["id", "doi", "title", "publication_year", "authorships", "topics", "referenced_works", "counts_by_year", "locations"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = "id string, doi string, title string, publication_year bigint, authorships string, topics string, referenced_works string, counts_by_year string, locations string"
    return spark.createDataFrame(data, schema)


def test_array_rules(spark):
    # Made-up works: a missing array, the text null, an empty list, and two elements.
    works = works_df(spark, [
        {"id": "W1", "referenced_works": None},
        {"id": "W2", "referenced_works": "null"},
        {"id": "W3", "referenced_works": "[]"},
        {"id": "W4", "referenced_works": '["W1","W1"]'},
    ])
    rows = sorted((r["work_id"], r["referenced_work_id"]) for r in W.work_referenced_works(works).collect())
    assert rows == [("W3", None), ("W4", "W1"), ("W4", "W1")]
    assert W.work_referenced_works(works, keep_empty=False).count() == 2


def test_author_affiliations_and_first_institution(spark):
    works = works_df(spark, [
        {"id": "W1", "doi": "d", "publication_year": 2020, "authorships": json.dumps([AUTHOR, NO_INST])},
        {"id": "W2", "authorships": "[]"},
        {"id": "W3", "authorships": None},
    ])
    aff = W.work_author_affiliations(works).orderBy("work_id", "author_id", "institution_id").collect()
    assert [(r["work_id"], r["author_id"], r["institution_id"]) for r in aff] == [
        ("W1", "A1", "I1"), ("W1", "A1", "I2"), ("W1", "A2", None), ("W2", None, None)
    ]
    first = aff[0]
    assert first["countries"] == "FR, DE" and first["raw_affiliation_strings"] == "Lab X | Uni Y"
    assert first["institution_lineage"] == "I1, I0" and aff[1]["institution_lineage"] is None
    assert aff[2]["countries"] == ""
    fi = W.work_author_first_institution(works).orderBy("author_id").collect()
    assert [(r["author_id"], r["first_institution_id"]) for r in fi] == [("A1", "I1"), ("A2", None)]
    assert json.loads(fi[0]["countries"]) == ["FR", None, "DE"]


def test_exploded_rows_equal_sum_of_max_one_size(spark, small_dir):
    works = spark.read.parquet(f"{small_dir}/works.parquet")
    table = pq.read_table(f"{small_dir}/works.parquet", columns=["topics", "locations", "counts_by_year"]).to_pylist()
    for col, fn in [("topics", W.work_topics), ("locations", W.work_locations), ("counts_by_year", W.work_counts_by_year)]:
        expected = 0
        for r in table:
            text = r[col]
            if text is None or text.strip() == "null":
                continue
            expected += max(1, len(json.loads(text)))
        assert fn(works).count() == expected, col


def test_one_row_per_work_tables(spark, small_dir):
    works = spark.read.parquet(f"{small_dir}/works.parquet")
    n = works.count()
    for fn in (W.work_base, W.work_ids, W.work_title_abstracts):
        assert fn(works).count() == n
    base = W.work_base(works)
    assert len(base.columns) == 33 and base.columns[0] == "work_id"


def test_abstract_parts_are_bounded(spark, small_dir):
    from quarry.plans import derive_jobs

    parts = derive_jobs.work_title_abstracts_parts(spark, small_dir, rows_per_part=10).collect()
    works = spark.read.parquet(f"{small_dir}/works.parquet").count()
    assert all(r["rows"] <= 10 for r in parts)
    assert sum(r["rows"] for r in parts) == works and len(parts) >= works // 10
