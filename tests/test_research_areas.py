"""Top-cited shares against plain Python, and communities planted in a made-up citation graph."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from quarry.operators import analytics, graph
from quarry.plans import analytics_jobs

BASE = "work_id string, publication_year long, primary_field_id string, cited_by_count long"
AFFILIATIONS = "work_id string, institution_id string"


def plain_shares(base, affiliations):
    papers, institutions = defaultdict(int), defaultdict(set)
    for work, year, field, cited in base:
        if None not in (work, year, field):
            papers[work, year, field] = max(papers[work, year, field], cited or 0)
    for work, institution in affiliations:
        institutions[work] |= {institution} - {None}
    out = defaultdict(lambda: [0, Fraction(0), 0, Fraction(0)])
    for (work, *group), cited in papers.items():
        peers = [c for (_, *g), c in papers.items() if g == group]
        top = 10 * sum(c > cited for c in peers) < len(peers)
        for i in institutions[work]:
            part = Fraction(1, len(institutions[work]))
            out[i] = [out[i][0] + 1, out[i][1] + part, out[i][2] + top, out[i][3] + top * part]
    return {i: (n, float(credit), n_top, float(top), float(top / credit)) for i, (n, credit, n_top, top) in out.items()}


def agree(rows, want):
    got = {r[0]: tuple(r)[1:] for r in rows}
    assert got.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for i in want for a, b in zip(got[i], want[i]))


def test_top_cited_share_with_ties_and_shared_papers(spark):
    random.seed(2)
    base = [(f"W{i}", random.choice([2020, 2021, None]), random.choice(["F1", "F2"]), random.choice([None, 0, 1, 1, 1, 2, 5, 50])) for i in range(150)]
    base += base[:40] + [(None, 2020, "F1", 9), ("W1", 2020, "F1", 70), ("W1", 2021, "F2", 3)] + [(f"E{i}", 2019, "F3", 7) for i in range(12)]
    affiliations = [(w[0], random.choice([None, "big", "big", "I1", "I2", "I3"])) for w in base for _ in range(random.randint(0, 4))]
    frames = spark.createDataFrame(base, BASE).repartition(3), spark.createDataFrame(affiliations, AFFILIATIONS)
    agree(analytics.institution_top_cited_share(*frames).collect(), plain_shares(base, affiliations))


def test_top_cited_share_of_the_works_table(spark, small_dir):
    works = analytics_jobs.T.works(spark, small_dir)
    base = [tuple(r) for r in analytics_jobs.W.work_base(works).select("work_id", "publication_year", "primary_field_id", "cited_by_count").collect()]
    affiliations = [tuple(r) for r in analytics_jobs.W.work_author_affiliations(works).select("work_id", "institution_id").collect()]
    agree(analytics_jobs.institution_top_cited_share(spark, small_dir).collect(), plain_shares(base, affiliations))


def test_planted_communities_are_found_again(spark):
    random.seed(4)
    area = {f"W{i:03}": i % 4 for i in range(120)}
    names = sorted(area)
    edges = [(a, random.choice([b for b in names if area[b] == area[a] and b != a])) for a in names for _ in range(8)]
    edges += random.choices([(a, b) for a in names for b in names if area[a] != area[b]], k=60)
    edges += [(a, "everyone cites this") for a in names] + [("W000", "W000")]
    found = {r["id"]: r["community"] for r in graph.communities(spark.createDataFrame(edges, "u string, v string")).collect()}
    for planted in range(4):
        members = Counter(found[n] for n in names if area[n] == planted)
        assert members.most_common(1)[0][1] >= 28, members
    assert len({found[n] for n in ("W000", "W001", "W002", "W003")}) == 4

    random.shuffle(edges)
    again = graph.communities(spark.createDataFrame([e[::-1] for e in edges], "u string, v string").repartition(7))
    assert {r["id"]: r["community"] for r in again.collect()} == found


def test_communities_of_the_works_table(spark, small_dir):
    rows = analytics_jobs.citation_communities(spark, small_dir).collect()
    sizes = Counter(r["community_id"] for r in rows)
    assert rows and len({r["work_id"] for r in rows}) == len(rows) and all(r["community_size"] == sizes[r["community_id"]] for r in rows)


def test_a_round_of_communities_moves_links_once(spark):
    links = spark.createDataFrame([(i, j, "01", 5) for i in range(6) for j in range(6) if i != j], "u long, v long, turns string, weight long")
    nodes = links.groupBy(F.col("u").alias("node"), "turns").agg(F.sum("weight").alias("strength")).withColumn("community", F.col("node")).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with graph._bucketed(links, "v") as stored:
            moved = graph._preferred_groups(stored, nodes, 150, F.lit(True))
            plan = moved._jdf.queryExecution().executedPlan().toString()
            assert moved.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("weight" in line or "u#" in line for line in shuffles) <= 2, plan  # the offers, and the nodes they are joined with
