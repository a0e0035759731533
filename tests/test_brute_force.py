"""Jobs without reference SQL, against direct Python computations on the test tables."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from quarry.plans import analytics_jobs as AJ


def rebuild(index_text):
    if index_text is None:
        return None
    try:
        index = json.loads(index_text)
    except ValueError:
        return None
    if not isinstance(index, dict) or not index:
        return None
    slots, top = {}, -1
    for word, positions in index.items():
        if not isinstance(positions, list):
            return None
        for p in positions:
            if not isinstance(p, int) or isinstance(p, bool) or p < 0 or p > 100_000:
                return None
            if p not in slots or word.encode() > slots[p].encode():
                slots[p] = word
            top = max(top, p)
    return " ".join(slots.get(i, "") for i in range(top + 1))


def test_abstract_word_counts(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/works.parquet", columns=["publication_year", "abstract_inverted_index"]).to_pylist()
    per_year = defaultdict(list)
    years = set()
    for r in rows:
        years.add(r["publication_year"])
        text = rebuild(r["abstract_inverted_index"])
        if text is not None:
            per_year[r["publication_year"]].append(len([t for t in text.split(" ") if t]))
    want = {y: (len(per_year[y]), sum(per_year[y]) if per_year[y] else None, max(per_year[y]) if per_year[y] else None) for y in years}
    got = {r["publication_year"]: (r["abstracts"], r["words"], r["max_words"]) for r in AJ.abstract_word_counts(spark, small_dir).collect()}
    assert got == want


def test_award_funded_works(spark, small_dir):
    lines = pq.read_table(f"{small_dir}/entity_lines.parquet").to_pylist()
    ids = {r["id"] for r in pq.read_table(f"{small_dir}/works.parquet", columns=["id"]).to_pylist()}
    want = []
    for r in lines:
        if r["entity"] != "awards" or not r["path"].startswith("awards/") or not r["path"].endswith(".gz"):
            continue
        award = json.loads(r["line"])
        funder = award.get("funder")
        for work in award.get("funded_outputs") or []:
            want.append((award.get("id"), funder.get("id") if isinstance(funder, dict) else None, work, work in ids))
    got = [(r["award_id"], r["funder_id"], r["work_id"], r["in_works"]) for r in AJ.award_funded_works(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def instant(text):
    from datetime import datetime

    if not isinstance(text, str):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_latest_work_versions(spark, small_dir):
    import re

    from quarry.plans import ingest_jobs

    candidates = defaultdict(list)
    for r in pq.read_table(f"{small_dir}/works.parquet", columns=["id", "updated_date"]).to_pylist():
        candidates[r["id"]].append(((instant(r["updated_date"]), 0, "", "", 0), ("table", r["updated_date"])))
    for r in pq.read_table(f"{small_dir}/work_lines.parquet").to_pylist():
        if not (r["path"].startswith("works/") and r["path"].endswith(".gz")):
            continue
        rec = json.loads(r["line"])
        m = re.match(r"^works/(updated_date=[^/]+)/", r["path"])
        key = (instant(rec.get("updated_date")), 1, m.group(1) if m else "", r["path"], r["line_no"])
        candidates[rec["id"]].append((key, ("snapshot", rec.get("updated_date"))))

    def order(key):
        t, o, p, f, n = key
        return (t is not None, t or instant("0001-01-01"), o, p, f, n)

    want = {}
    for work_id, items in candidates.items():
        best = max(order(k) for k, _ in items)
        winners = {v for k, v in items if order(k) == best}
        want[work_id] = winners
    got = {r["id"]: (r["origin"], r["updated_date"]) for r in ingest_jobs.latest_work_versions(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(got[i] in want[i] for i in got)
