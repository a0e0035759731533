"""Author impact against a direct count over small made-up tables and the test tables."""

import os

from quarry.operators import analytics as A
from quarry.operators import works as W


def expected(pairs, works):
    cited, years, written = {}, {}, {}
    for work, count, year in works:
        cited[work] = max(cited.get(work, 0), count or 0)
        years.setdefault(work, set()).update([] if year is None else [year])
    for author, work in pairs:
        if author is not None:
            written.setdefault(author, set()).add(work)
    out = {}
    for author, own in written.items():
        counts = sorted((cited[w] for w in own), reverse=True)
        firsts = [min(years[w]) for w in own if years[w]]
        h = sum(c >= n for n, c in enumerate(counts, 1))
        out[author] = (len(own), sum(counts), h, sum(c >= 10 for c in counts), min(firsts, default=None), max(firsts, default=None))
    return out


def check(spark, affiliations, works):
    got = {r[0]: tuple(r[1:]) for r in A.author_impact(affiliations, works).collect()}
    pairs = affiliations.select("author_id", "work_id").collect()
    assert got == expected(pairs, works.select("id", "cited_by_count", "publication_year").collect())
    return got


def test_repeated_rows_ties_and_nulls(spark):
    works = [("w1", 12, 2001), ("w1", 3, 1999), ("w2", 2, None), ("w3", 2, 2010), ("w4", None, None), ("w5", 2, 2012)]
    pairs = [("a", "w1"), ("a", "w1"), ("a", "w2"), ("a", "w3"), ("a", "w5"), ("b", "w4"), (None, "w3")]
    got = check(spark, spark.createDataFrame(pairs, "author_id string, work_id string"), spark.createDataFrame(works, "id string, cited_by_count long, publication_year long"))
    assert got == {"a": (4, 18, 2, 1, 1999, 2012), "b": (1, 0, 0, 0, None, None)}


def test_all_authors_of_the_works_table(spark):
    works = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "works.parquet"))
    assert check(spark, W.work_author_affiliations(works), works)
