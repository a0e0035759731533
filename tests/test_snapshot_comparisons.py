"""Snapshot changes, link checks and works under several ids, against plain Python."""

import json
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.operators import changes, links, same_works
from quarry.plans import ingest_jobs, snapshot_jobs, tables
from quarry.session import allow_duplicate_json_keys


def read(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def plain_changes(old, new, fields, at):
    def current(rows):
        found = defaultdict(list)
        for r in rows:
            found[r["id"]].append(r)
        return {i: (max(map(at, rs)), [r for r in rs if at(r) == max(map(at, rs))]) for i, rs in found.items() if i is not None}

    def value(r, field, kind):
        return json.dumps(json.loads(r[field]), sort_keys=True) if kind == "json" and r[field] not in (None, "null") else None if r[field] == "null" and kind == "json" else r[field]

    out, before = {}, current(old)
    for i, (when, rows) in current(new).items():
        if i not in before:
            out[i] = ("new", None)
        elif when < before[i][0]:
            out[i] = ("older", None)
        else:
            differ = sorted(f for f, kind in fields if {value(r, f, kind) for r in rows} != {value(r, f, kind) for r in before[i][1]})
            out[i] = ("changed" if differ else "unchanged", differ)
    return out


def test_changes_of_versions_sets_and_json(spark):
    allow_duplicate_json_keys(spark)
    fields = [("id", "str"), ("updated_date", "str"), ("title", "str"), ("n", "int"), ("body", "json")]
    # (id, date, title, n, body); dates order as text here, and NULL is the oldest.
    old = [
        ("same", "2", "t", 1, '{"a": 1, "b": [1, 2]}'), ("json", "2", "t", 1, "[1, 2]"), ("null", "2", "t", None, "null"), ("late", "3", "t", 1, None), ("undated", None, "t", 1, None),
        ("sets", "2", "x", 1, None), ("sets", "2", "y", 1, None), ("sets", "1", "old", 1, None), ("half", "2", "x", 1, None), ("half", "2", "y", 2, None), ("copies", "2", "t", 1, None), ("copies", "2", "t", 1, None), (None, "2", "t", 1, None),
    ]
    new = [
        ("same", "2", "t", 1, '{"b":[1,2],"a":1}'), ("json", "2", "t", 1, "[2,1]"), ("null", "2", "t", None, None), ("late", "2", "t", 1, None), ("undated", None, "t2", 1, None), ("fresh", None, "t", 1, None),
        ("sets", "2", "y", 1, None), ("sets", "2", "x", 1, None), ("half", "2", "x", 2, None), ("half", "2", "x", 1, None), ("copies", "2", "t", 5, "{}"), (None, "2", "t", 1, None),
    ]
    schema = "id string, updated_date string, title string, n long, body string"
    frames = [spark.createDataFrame(rows, schema).repartition(3) for rows in (old, new)]
    got = {r["id"]: (r["change"], r["changed_fields"]) for r in changes.record_changes(*frames, Spec.of("S", fields), F.col("updated_date")).collect()}
    rows = [[dict(zip([f for f, _ in fields], r)) for r in side] for side in (old, new)]
    assert got == plain_changes(*rows, fields, lambda r: r["updated_date"] or "")
    assert got["half"] == ("changed", ["title"]) and got["sets"] == ("unchanged", []) and got["undated"] == ("changed", ["title"])


def test_changes_of_the_snapshot(spark, small_dir):
    spec = tables.spec(spark, small_dir, "WORKS_SCHEMA")
    snapshot = [r.asDict() for r in ingest_jobs.I.decode_records(ingest_jobs.works_lines(spark, small_dir), spec).collect()]
    instants = {r[0]: r[1] for r in spark.createDataFrame([(r["updated_date"],) for r in snapshot + read(small_dir, "works")], "d string").distinct().select("d", ingest_jobs.instant(F.col("d")).cast("double")).collect()}
    got = {r["work_id"]: (r["change"], r["changed_fields"]) for r in snapshot_jobs.snapshot_changes(spark, small_dir).collect()}
    want = plain_changes(read(small_dir, "works"), snapshot, spec.fields, lambda r: instants[r["updated_date"]] or 0)
    assert got == want and {c for c, _ in got.values()} >= {"new", "changed"}


def plain_links(records):
    paths = {link: (entity, target, [field, *filter(None, path.replace("[]", "").split("."))]) for entity, found in links.LINKS.items() for link, target, field, _, path in found}

    def ids(value, path):
        if isinstance(value, list):
            return {i for v in value for i in ids(v, path)}
        if path:
            return ids(value.get(path[0]), path[1:]) if isinstance(value, dict) else set()
        return {value} - {None}

    out = {}
    for link, (entity, target, path) in paths.items():
        uses = [(r.get("id"), i) for r in records[entity] for i in ids(r, path)]
        known = {r.get("id") for r in records[target]}
        missing = {i for _, i in uses} - known
        out[link] = (len({i for _, i in uses}), len(missing), len({r for r, i in uses if i in missing and r is not None}))
    return out


def test_links_of_the_snapshot(spark, small_dir):
    records = defaultdict(list)
    for name in ("entity_lines", "catalog_lines"):
        for r in read(small_dir, name):
            if r["path"].endswith(".gz"):
                records[r["entity"]].append(json.loads(r["line"]))
    nested = {field for _, _, field, _, _ in links.LINKS["works"]}
    records["works"] = [{k: json.loads(v) if k in nested and v else v for k, v in r.items()} for r in read(small_dir, "works", ["id", *nested])]
    got = {r["link"]: tuple(r)[1:] for r in snapshot_jobs.snapshot_link_check(spark, small_dir).collect()}
    assert len(got) == 11 and got == plain_links(records)
    assert any(missing for _, missing, _ in got.values())


def test_all_links_appear_without_records(spark):
    def nothing(entity):
        return spark.createDataFrame([], ", ".join(["id string", *(f"{f} string" for f in dict.fromkeys(link[2] for link in links.LINKS.get(entity, [])))]))

    entities = {target for found in links.LINKS.values() for _, target, *_ in found} | set(links.LINKS)
    assert sorted(tuple(r)[1:] for r in links.check_links({e: nothing(e) for e in entities}).collect()) == [(0, 0, 0)] * 11


def plain_groups(works):
    titles, authors = defaultdict(set), defaultdict(set)
    for i, title, names in works:
        key = "".join(c for c in (title or "").upper() if unicodedata.category(c)[0] in "LMN")
        if i is not None and key:
            titles[i].add(key)
        authors[i] |= {a for a in names if a is not None}
    group = {i: i for i in titles}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in titles:
        for b in titles:
            if a < b and titles[a] & titles[b] and authors[a] & authors[b]:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    members = defaultdict(list)
    for i in titles:
        members[root(i)].append(i)
    return {(g, i, len(ids)) for g, ids in members.items() if len(ids) > 1 for i in ids}


def works_of(spark, works):
    rows = [(i, None, 2020, title, json.dumps([{"author": {"id": a}} for a in names])) for i, title, names in works]
    return spark.createDataFrame(rows, "id string, doi string, publication_year long, title string, authorships string").repartition(3)


def test_groups_of_equal_titles_and_shared_authors(spark):
    works = [
        ("W1", "The Straße", ["a"]), ("W2", "the  STRASSE!", ["a", "b"]), ("W3", "The strasse", ["b"]), ("W4", "The Strasse", ["c"]), ("W5", "Café", ["a"]), ("W6", "Cafe", ["a"]),
        ("W7", "???", ["a"]), ("W8", "!!!", ["a"]), ("W9", None, ["a"]), ("W9", "Café.", ["a", None]), (None, "Café", ["a"]), ("W4", "The Strasse", ["c"]),
    ]
    # One very common title: most of its works share an author with some others only.
    works += [(f"E{i:03}", "Editorial", [f"e{i % 7}", f"f{i // 10}"]) for i in range(150)] + [(f"F{i:03}", "Editorial", [f"alone{i}"]) for i in range(30)]
    got = {tuple(r) for r in same_works.same_work_groups(works_of(spark, works)).collect()}
    assert got == plain_groups(works)
    assert {("W1", "W1", 3), ("W1", "W2", 3), ("W1", "W3", 3), ("W5", "W9", 2), ("E000", "E149", 150)} <= got


def test_no_groups(spark):
    assert same_works.same_work_groups(works_of(spark, [("W1", "a", ["x"]), ("W2", "a", ["y"]), ("W3", "b", ["x"])])).collect() == []


def test_groups_of_the_works_table(spark, small_dir):
    works = [(r["id"], r["title"], [(a.get("author") or {}).get("id") for a in json.loads(r["authorships"] or "[]") or []]) for r in read(small_dir, "works", ["id", "title", "authorships"])]
    got = {tuple(r) for r in snapshot_jobs.same_work_groups(spark, small_dir).collect()}
    assert got == plain_groups(works)
