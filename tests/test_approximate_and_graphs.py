"""Approximate and graph jobs on the test tables, against exact brute-force answers."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.operators import works as W
from quarry.plans import analytics_jobs as AJ


def works_rows(small_dir, *cols):
    return pq.read_table(f"{small_dir}/works.parquet", columns=list(cols)).to_pylist()


def authors_of(text):
    if text is None or text.strip() == "null":
        return []
    return [a.get("author", {}).get("id") if isinstance(a.get("author"), dict) else None for a in json.loads(text)]


def test_distinct_authors_within_bounds(spark, small_dir):
    aff = W.work_author_affiliations(spark.read.parquet(f"{small_dir}/works.parquet")).where("author_id is not null")
    exact = {r[0]: r[1] for r in aff.groupBy("publication_year").agg(F.count_distinct("author_id")).collect()}
    est = {r[0]: r[1] for r in AJ.approx_distinct_authors_by_year(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for y, n in exact.items():
        assert est[y] == n if n < 100 else abs(est[y] - n) <= 0.05 * n


def test_quantile_ranks_within_bounds(spark, small_dir):
    vals = defaultdict(list)
    for r in works_rows(small_dir, "publication_year", "cited_by_count"):
        if r["publication_year"] is not None and r["cited_by_count"] is not None:
            vals[r["publication_year"]].append(r["cited_by_count"])
    for r in AJ.approx_citation_quantiles(spark, small_dir).collect():
        v = sorted(vals[r["publication_year"]])
        assert r["rows"] == len(v)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * len(v))) for k in ranks) <= max(1, 0.01 * len(v))


def test_coauthor_pairs_match_brute_force(spark, small_dir):
    per_work = defaultdict(set)
    for r in works_rows(small_dir, "id", "authorships"):
        per_work[r["id"]] |= {a for a in authors_of(r["authorships"]) if a is not None}
    want = Counter(p for ids in per_work.values() for p in combinations(sorted(ids, key=str.encode), 2))
    got = {(r["author_a"], r["author_b"]): r["works"] for r in AJ.coauthor_pairs(spark, small_dir).collect()}
    assert got == dict(want)


def test_components_match_union_find(spark, small_dir):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in works_rows(small_dir, "authorships"):
        ids = [a for a in authors_of(r["authorships"]) if a is not None]
        for a in ids:
            find(a)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in list(parent):
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r["author_id"]: (r["component"], r["component_size"]) for r in AJ.coauthor_components(spark, small_dir).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark, small_dir):
    rows = works_rows(small_dir, "id", "referenced_works")
    nodes, edges = set(), set()
    for r in rows:
        nodes.add(r["id"])
        text = r["referenced_works"]
        if text is None or text.strip() == "null":
            continue
        for ref in json.loads(text):
            if ref is not None:
                nodes.add(ref)
                if ref != r["id"]:
                    edges.add((r["id"], ref))
    ids = sorted(nodes)
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    m = np.zeros((n, n))
    for v in ids:
        if out[v]:
            for t in out[v]:
                m[idx[t], idx[v]] += 1 / len(out[v])
        else:
            m[:, idx[v]] = 1 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    r /= r.sum()
    got = {row["work_id"]: row["rank"] for row in AJ.citation_pagerank(spark, small_dir).collect()}
    assert set(got) == set(ids)
    worst = max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in ids)
    assert worst <= 1e-4, worst


def test_block_split_pairs_equal_plain_pairs(spark):
    from quarry.operators.analytics import pair_counts

    # Made-up groups: one large enough to be split into several blocks.
    rows = [("g1", f"m{i:03d}") for i in range(40)] + [("g2", "m001"), ("g2", "m002"), ("g3", "m005")]
    members = spark.createDataFrame(rows, "g string, m string")
    split = {(r["a"], r["b"]): r["groups"] for r in pair_counts(members, "g", "m", block=7).collect()}
    whole = {(r["a"], r["b"]): r["groups"] for r in pair_counts(members, "g", "m", block=1000).collect()}
    want = Counter()
    by_group = defaultdict(list)
    for g, m in rows:
        by_group[g].append(m)
    for ms in by_group.values():
        want.update(combinations(sorted(ms), 2))
    assert split == whole == dict(want)
