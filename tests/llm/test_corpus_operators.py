"""Corpus operators against direct computations on small made-up documents, odd rows included.

All texts, addresses, numbers and credentials here are invented for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import exact_duplicates, language, mixing, near_duplicates, packing, personal_data, repeated_passages, secret_scan, spot_signatures, token_files
from quarry.llm.dart_minhash import signature
from quarry.llm.next_document import with_next
from quarry.llm.staging import scratch_dir, share_package

WORDS = "river stone green light under market seven paper house garden winter copper engine letter morning silver window bridge orange forest".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("the" if i % 4 == 0 else WORDS[k] + WORDS[j] for i, (k, j) in enumerate(rng.integers(0, len(WORDS), (n, 2))))


LONG = prose(1, 6000)
TEXTS = [prose(2, 80), prose(2, 80), None, "", "  \n", "?!", LONG, prose(3, 80), prose(3, 80) + " the last words", prose(4, 30) + "\n" + prose(2, 40), "É", None]


@pytest.fixture(scope="module")
def docs(spark):
    share_package(spark)
    rows = [(i, t, "en" if i % 3 else None, None if i == 4 else f"s{i % 3}", len(t or ""), "extra", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def repeated(docs):
    """The same rows twice and one without an id."""
    return docs.union(docs).union(docs.where("doc_id = 7").selectExpr("cast(null as long)", "text", "lang", "source", "n_chars", "row", "size"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, repeated, empty):
    got = {r.doc_id: r for r in exact_duplicates.duplicate_groups(docs).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
    kept = exact_duplicates.deduplicate(repeated)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in TEXTS})
    assert exact_duplicates.deduplicate(empty).count() == 0


def test_near_duplicates(docs, repeated, empty):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 2}
    assert near_duplicates.keep_one_per_class(repeated).count() == len(set(classes.values()))
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    """Different texts under one id, and near copies without ids."""
    shared, unnamed = prose(21, 80), prose(22, 80)
    rows = [(1, shared), (2, shared + " more"), (1, prose(23, 80)), (None, unnamed), (None, unnamed + " more")]
    kept = [r.text for r in near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(kept) == 3 and {shared, rows[2][1]} < set(kept)


def test_no_link_is_lost_in_a_dense_group(spark):
    """Variants of one text, many of them near only to a few others, against all pairs compared directly."""
    rng, base = np.random.default_rng(11), prose(12, 100).split()
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.choice(100, rng.integers(1, 6), replace=False):
            words[at] = WORDS[rng.integers(3)] if i % 2 else f"w{rng.integers(10**9)}"
        texts.append(" ".join(words))
    runs = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if (a & b).total() >= 0.8 * (a | b).total() and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 5 < len(set(label)) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_texts in (512, 20):
        got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, block_texts=block_texts).collect()}
        assert got == dict(enumerate(label))


def test_signatures_estimate_weighted_similarity():
    a, b = np.repeat(np.arange(1, 101, dtype="u8"), 5), np.repeat(np.arange(1, 101, dtype="u8"), 4)
    agree = [(signature(a + np.uint64(s << 20), 300) == signature(b + np.uint64(s << 20), 300)).mean() for s in range(20)]
    assert abs(np.mean(agree) - 0.8) < 0.03


def test_mix_meets_targets(spark, docs, repeated, empty):
    rows = [(i, prose(i, 50 + i % 90), "en", f"s{i % 5}", 0, "", 0) for i in range(400)]
    taken = mixing.mix(spark.createDataFrame(rows, SCHEMA)).select("row.source", "size", "source_size", "target", "taken").collect()
    total = sum(r["size"] for r in taken)
    for source, weight in zip(["s0", "s1", "s2", "s3", "s4"], [5, 2, 1, 5, 2]):
        own = [r for r in taken if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 15)
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
    assert all(r.taken <= 3 * r["size"] for r in taken)
    assert mixing.mixed_documents(repeated).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_mix_hands_on_whole_documents(spark):
    rows = [(i, prose(i, 50 + i % 90).replace(" ", "\n", 1), "en", f"s{i % 5}", i, "", 0) for i in range(400)]
    table, whole = spark.createDataFrame(rows, SCHEMA), {tuple(r) for r in rows}
    total = sum(len(r[1].split()) for r in rows)
    for shard_words, most in ((mixing.SHARD_WORDS, 140), (400, total * 0.03)):  # one shard, and shards of about one document a source
        got = mixing.mixed_documents(table, shard_words=shard_words).collect()
        assert {tuple(r) for r in got} <= whole
        for source, weight in zip(["s0", "s1", "s2", "s3", "s4"], [5, 2, 1, 5, 2]):
            assert abs(sum(len(r.text.split()) for r in got if r.source == source) - total * weight / 15) <= most + mixing.BLOCK_WORDS


def test_small_source_of_short_texts_stays_in_a_large_mix(spark):
    rows = [(i, prose(i, 100), "en", "large", 0, "", 0) for i in range(300)] + [(i, prose(i, 5), "en", "small", 0, "", 0) for i in range(300, 360)]
    taken = mixing.mix(spark.createDataFrame(rows, SCHEMA), shard_words=400).where("row.source = 'small'").select("target", "taken").collect()
    assert taken[0].target == 900 and abs(sum(r.taken for r in taken) - 900) <= mixing.BLOCK_WORDS


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(800.0), None: pytest.approx(270.0)}


def test_language_of_held_out_texts(spark, docs, empty):
    alphabet = {"aa": "bacado fami goru", "bb": "zexy wiqu jokyv"}
    rng = np.random.default_rng(5)

    def make(lang):
        return " ".join("".join(rng.permutation(alphabet[lang].split())) for _ in range(20))

    rows = [(i, make(lang), lang, "", 0, "", 0) for i in range(40) for lang in alphabet]
    table = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(table.where("doc_id >= 30"), language.learn_profiles(table.where("doc_id < 30"))).select("row.lang", "lang_pred", "score").collect()
    assert len(found) == 20 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn_profiles(docs)).select("row.doc_id", "lang_pred").collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {2, 3, 4, 5, 11}
    assert language.learn_profiles(empty) == {}


def test_packing_is_tight_and_whole(docs, repeated):
    pieces = packing.pack(packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 0)).collect()
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [2048 * k for k in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert packing.pack(packing.token_pieces(repeated, tokenizer("word_bpe_49k.json"), 0)).count() == 2 * len(pieces) + 1


def test_best_two_fit_uses_every_item_once():
    counts = {7: 3, 5: 4, 4: 2, 3: 6, 1: 1}
    plan = packing.best_two_fit(counts, 10)
    used = Counter()
    for bins, items in plan:
        assert sum(s * n for s, n in items) <= 10
        used.update({s: n * bins for s, n in items})
    assert used == Counter(counts)
    # 6 alone leaves a gap of 4; 5 and 5 fill the bin.
    assert packing.best_two_fit({6: 1, 5: 2}, 10)[0] == (1, [(5, 2)])


def test_token_files_round_trip(spark, docs, empty):
    path = f"{scratch_dir(spark, 'tokens-test')}/files"
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), 2)
    from tokenizers import Tokenizer

    encode, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode, 0
    rows = sorted(token_files.token_starts(token_files.checksums(token_files.read_token_files(spark, path))).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, TEXTS, strict=True):
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_starts_follow_ids_not_file_names(spark):
    stored = spark.createDataFrame([("part-100000", 0, 7, 5), ("part-10001", 0, 1, 2), ("part-10001", 1, 2, 3)], "file string, row long, doc_id long, n_tokens int")
    assert {r.doc_id: r.start for r in token_files.token_starts(stored).collect()} == {1: 0, 2: 2, 7: 5}


def test_secrets(spark, docs):
    body = b"a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # invented tokens; the last digit of the second is wrong
    good = "ghp_" + (body + secret_scan.checksum62(body)).decode()
    texts = [f"é {good} x", f"{good[:-1]}_", 'Password = "abcdefgh12" token: short', "id " + "0a" * 20, "AKIA" + "Q7" * 8, None]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: [("github", 2, 42)], 1: [], 2: [("assign", 0, 22)], 3: [("hex", 3, 43)], 4: [("access", 0, 20)], 5: []}
    assert secret_scan.find_secrets(docs).count() == len(TEXTS)


def test_personal_data(spark, docs, empty):
    text = "é a.b@c.example, x@y.example call +1 (212) 555-0187 pay 4111 1111 1111 1111 or 4111 1111 1111 1112 at 10.0.0.256 and 10.0.0.25"
    got = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    spans = {r.doc_id: [(personal_data.KINDS[s.kind_no - 1], text[s.start : s.end]) for s in r.spans if s.certain] for r in got}
    assert spans == {1: [("email", "a.b@c.example"), ("email", "x@y.example"), ("phone", "+1 (212) 555-0187"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")], 2: []}
    assert personal_data.find_personal_data(docs).count() == len(TEXTS)
    assert personal_data.find_personal_data(empty).count() == 0


def test_repeated_passages(docs, empty):
    got, seen = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}, set()
    for i, text in enumerate(TEXTS):
        words, drop = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            drop.update(range(k, k + 20) if run in seen else ())
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in drop)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(drop), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(r.n_removed for r in got.values()) > 80
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_in_every_context(spark, docs, monkeypatch):
    """Few different words, so that windows recur in many contexts, within texts too; ids are repeated and missing."""
    monkeypatch.setattr(repeated_passages, "PASSAGE_WINDOWS", 7)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "bb", "c", "é"], rng.integers(0, 60))) for _ in range(60)]
    texts += [texts[3], texts[3] + "\n", "c " + texts[7], texts[9] + " " + texts[9]]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=6, phrase=3).collect()}
    seen, want = set(), {}
    for i, text in rows:
        words, drop = text.split(), set()
        for k in range(len(words) - 5):
            run = tuple(words[k : k + 6])
            drop.update(range(k, k + 6) if run in seen else ())
            seen.add(run)
        want[i] = len(drop), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in drop).encode()).hexdigest()
    assert got == want

    same = prose(8, 40)
    known = {f"{text} {i}": ((True, i, 0, 0), 41) for i, text in enumerate([same] * 9)}
    monkeypatch.setattr(repeated_passages, "AUTOMATON_CHARS", len(same))
    several = list(repeated_passages._automata(known))
    assert len(several) > 3 and sum(map(len, several)) == len(known)

    odd = spark.createDataFrame([(None, same), (None, same), (4, same), (4, same), (4, None)], "doc_id long, text string")
    left = repeated_passages.remove_repeated_passages(odd).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in left) == [(0, 40, 0), (0, 40, 40), (4, 0, 0), (4, 40, 40), (4, 40, 40)]


def test_fingerprints_and_next_document(spark, docs):
    from pyspark.sql import functions as F

    prints = {r[0]: r[1] for r in docs.select("doc_id", spot_signatures.fingerprint(spot_signatures.spot_signatures(F.coalesce("text", F.lit(""))))).collect()}
    assert prints[0] == prints[1] and prints[2] == prints[3] and len(set(prints.values())) == len({t or "" for t in TEXTS})
    pairs = spot_signatures.similar_documents(docs).collect()
    assert {frozenset((p.a, p.b)) for p in pairs} == {frozenset((prints[7], prints[8]))}
    ids = [3, 40, 41, 1000, 7] + list(range(2000, 4000, 3))
    rows = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, name string"), ["name"]).collect()
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_name) for r in rows} == dict(zip(order, order[1:] + order[:1]))


def test_edits_leave_most_signatures(spark):
    """Of texts with few common words, or with punctuation at all of them."""
    from pyspark.sql import functions as F

    rare = [w for w in prose(5, 80).split() if w != "the"]
    texts = [" | ".join(rare), " ".join(rare[:20]), prose(6, 80).replace("the", "the,")]
    pairs = [(t, t + " | zebra") for t in texts] + [("of the, from the, to the, by the, on the", "of the, from the, to the, by the, in the")]
    spots = [spot_signatures.spot_signatures(F.col(c)) for c in ("a", "b")]
    got = spark.createDataFrame(pairs, "a string, b string").select(spot_signatures.likeness(*spots).alias("likeness"), F.size(spots[0]).alias("n")).collect()
    assert all(r.likeness >= 0.6 for r in got) and all(r.n >= 15 for r in got[:3])


def test_chains_of_two_words_skip_anchors(spark):
    from pyspark.sql import functions as F

    text = "the city of london is in england"
    chains = ["city london", "london england", "england"]
    got = spark.createDataFrame([(text, chains)], "text string, chains array<string>")
    got = got.select(spot_signatures.spot_signatures(F.col("text")).alias("spots"), F.array_sort(F.transform("chains", lambda c: F.xxhash64(c))).alias("expected")).first()
    assert got.spots == got.expected


def test_pipeline_stages_hand_on_documents(spark, docs, repeated):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, repeated, "").columns == docs.columns
