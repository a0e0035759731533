"""Abstract text rebuilt from inverted indexes."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.abstract import with_rebuilt_abstract

# Inverted indexes made up for the test, with the text each must give.
CASES = [
    ('{"to":[0,4],"be":[1,5],"or":[2],"not":[3]}', "to be or not to be"),
    ('{"a":[0],"b":[2]}', "a  b"),
    ('{"a":[2]}', "  a"),
    ('{"b":[0],"a":[0],"c":[1]}', "b c"),
    ('{"a":[]}', ""),
    ('{"a":[100001]}', None),
    ('{"a":[-1]}', None),
    ('{"a":[1.0]}', None),
    ('{"a":null}', None),
    ('{"a":[null]}', None),
    ('{"a":5}', None),
    (None, None),
    ("", None),
    ("null", None),
    ("{}", None),
    ("[1]", None),
    ("not json", None),
    ('{"a":[0],"a":[1]}', " a"),
]


def rebuild(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, idx string")
    out = with_rebuilt_abstract(df, "idx").orderBy("k").collect()
    return [r["abstract"] for r in out]


def test_edge_cases(spark):
    assert rebuild(spark, [c for c, _ in CASES]) == [want for _, want in CASES]


def test_largest_position_is_allowed(spark):
    (text,) = rebuild(spark, ['{"a":[100000]}'])
    assert len(text) == 100001 and text.endswith("a")


words = st.lists(st.text(alphabet="abcdéλ中", min_size=1, max_size=6), min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(words)
def test_text_to_index_to_text(spark, tokens):
    index: dict[str, list[int]] = {}
    for pos, w in enumerate(tokens):
        index.setdefault(w, []).append(pos)
    (text,) = rebuild(spark, [json.dumps(index, ensure_ascii=False)])
    assert text == " ".join(tokens)


def test_text_after_the_index_gives_no_abstract(spark):
    rows = spark.createDataFrame([('{"a":[0]}',), ('{"a":[0]} x',)], "idx string")  # the second is damaged on purpose
    assert [r.abstract for r in with_rebuilt_abstract(rows, "idx").collect()] == ["a", None]
