"""Searching rebuilt abstracts for a word, whatever its case."""

import pytest

from quarry.operators.analytics import abstract_term_search
from quarry.operators.works import work_title_abstracts

# Abstracts made up for the test.
ABSTRACTS = [("greek", "λόγος ΛΌΓΟΣ λόγοσ"), ("micro", "5 µ μ Μ"), ("long s", "ſ s S"), ("sharp s", "Straße STRASSE STRAẞE"), ("none", None), ("empty", "")]


@pytest.mark.parametrize(
    "term, found",
    [("λόγος", {"greek": 3}), ("μ", {"micro": 3}), ("S", {"long s": 3}), ("straße", {"sharp s": 2}), ("absent", {})],
)
def test_every_case_form_of_the_word_counts(spark, term, found):
    table = spark.createDataFrame(ABSTRACTS, "work_id string, abstract string")
    assert {r.work_id: r.occurrences for r in abstract_term_search(table, term).collect()} == found


def test_each_abstract_is_rebuilt_once(spark):
    works = spark.createDataFrame([("W1", None, None, '{"one":[0,2],"two":[1]}')], "id string, doi string, title string, abstract_inverted_index string")
    found = abstract_term_search(work_title_abstracts(works), "ONE")
    assert [tuple(r) for r in found.collect()] == [("W1", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
