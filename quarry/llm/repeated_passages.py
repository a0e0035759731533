"""Removing passages that repeat earlier text, located by Aho-Corasick automata.

A passage repeats when ``window`` consecutive words also start earlier in the
corpus.  Of such text only the first occurrence stays.

1. Every window names one phrase of a few words, the one with the smallest
   hash, so equal windows name the same phrase.  Only windows whose phrase
   occurs more than once in the corpus can recur.
2. Their hashes lead from each later window to the place where it first
   occurs.  Neighbouring windows with a common origin join up to passages,
   whose words are read from the earliest text that has them.
3. Documents are dealt into shards.  Each shard compiles the passages of the
   whole corpus that its documents may hold into automata and streams the
   documents through them.  What equals an earlier passage, word for word, goes.

Hashes only propose passages; nothing is removed unless the texts are equal.
Memory is bounded by a shard's documents, and the work grows with the text.

Documents are ordered by id; null ids come first, and rows that repeat an id
keep some fixed order.  Null texts have no words.  An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.word_hashes import run_hashes, word_hashes

WINDOW = 20
PHRASE = 8
#: Documents in a shard, on average.
SHARD_DOCS = 256
#: Passages are cut so that each starts at most so many windows, always at the same places of their origin.
PASSAGE_WINDOWS = 180
#: Characters in one automaton, which takes some 40 bytes for each; a shard with more passages compiles several.
AUTOMATON_CHARS = 4 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def named_phrases(words: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a document's word hashes, where its phrase starts; and the hashes of all phrases."""
    hashes = run_hashes(words, phrase)
    if len(words) < window:
        return np.empty(0, "i8"), hashes
    in_window = np.lib.stride_tricks.sliding_window_view(hashes, window - phrase + 1)
    return np.arange(len(in_window)) + in_window.argmin(axis=1), hashes


def _as_array(column: pa.ChunkedArray) -> pa.Array:
    chunks = column.combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks)


def _shard_phrases(rows: DataFrame, window: int, phrase: int) -> DataFrame:
    """``shard`` and ``phrase``: the phrases that recur in the corpus, for each shard that holds them."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column(0).to_numpy()
            for first, _, hashes, bounds in word_hashes(batch.column(1)):
                found = [(i, h[np.unique(at)]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first) for at, h in [named_phrases(hashes[a:b], window, phrase)]]
                keys = np.concatenate([h for _, h in found]).astype("i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(shards[[i for i, _ in found]], [len(h) for _, h in found])), pa.array(keys)], names=["shard", "phrase"])

    phrases = staged(rows.select("shard", "text").mapInArrow(name, "shard long, phrase long"), "passage-phrases")
    recurring = phrases.groupBy("phrase").count().where("count > 1").select("phrase")
    return phrases.join(recurring, "phrase").select("shard", "phrase")


def _candidates(rows: DataFrame, window: int, phrase: int) -> DataFrame:
    """Each document's size and digest, and the starts and hashes of its windows that may recur.

    ``words`` holds the words joined by single spaces where there are such windows.
    """

    def mark(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        recurring = np.unique(phrases.column("phrase").to_numpy().astype("u8"))
        bodies, sizes, starts, keys = _as_array(texts.column("text")), [], [], []
        for _, _, hashes, bounds in word_hashes(bodies):
            for a, b in zip(bounds[:-1], bounds[1:]):
                at, named = named_phrases(hashes[a:b], window, phrase)
                named = named[at] if len(at) and len(recurring) else named[:0]
                here = np.flatnonzero(recurring[np.searchsorted(recurring[:-1], named)] == named) if len(named) else at[:0]
                sizes.append(b - a)
                starts.append(here.astype("i4"))
                keys.append(run_hashes(hashes[a:b], window)[here].astype("i8") if len(here) else np.empty(0, "i8"))
        joined = [" ".join(_WORD.findall(t)) for t in bodies.to_pylist()]
        digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in joined]
        columns = [texts.column("shard"), texts.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([t if len(s) else None for t, s in zip(joined, starts)], pa.string())]
        columns += [pa.array(digests, pa.string()), pa.array(starts, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))]
        return pa.table(columns, names=["shard", "doc_id", "n_words", "words", "sha256", "starts", "keys"])

    marked = rows.groupBy("shard").cogroup(_shard_phrases(rows, window, phrase).groupBy("shard"))
    marked = marked.applyInArrow(mark, "shard long, doc_id long, n_words long, words string, sha256 string, starts array<int>, keys array<long>")
    return staged(marked.withColumn("row", F.monotonically_increasing_id()), "passage-windows")


def _origins(marked: DataFrame, window: int) -> DataFrame:
    """Passages that occur again: ``shard`` of the later text, and ``row``, ``at`` and ``windows`` of the earliest."""
    texts = marked.where("words is not null")
    # A whole text that occurs before needs no search: its passages are those of its first copy.
    first_copy = staged(texts.groupBy("sha256").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("sha256", F.col("first.row").alias("from_row")), "passage-texts")
    copies = texts.select("shard", "row", "n_words", "sha256").join(first_copy, "sha256").where("row != from_row")
    copies = copies.select("shard", F.col("from_row").alias("row"), (F.col("n_words") - window).alias("last")).distinct()
    copies = copies.select("shard", "row", "last", F.explode(F.sequence(F.lit(0).cast("long"), "last", F.lit(PASSAGE_WINDOWS).cast("long"))).alias("at"))
    copies = copies.select("shard", "row", "at", F.least(F.lit(PASSAGE_WINDOWS), F.col("last") - F.col("at") + 1).alias("windows"))

    texts = texts.join(first_copy.select(F.col("from_row").alias("row")), "row", "left_semi")
    windows = texts.select("doc_id", "row", F.inline(F.arrays_zip("starts", "keys"))).toDF("doc_id", "row", "start", "key")
    first = windows.groupBy("key").agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("uses")).where("uses > 1")
    first = staged(first.select("key", F.col("first.row").alias("from_row"), F.col("first.start").alias("from_start")), "passage-firsts")
    later = windows.select("row", "start", "key").join(first, "key").where((F.col("row") != F.col("from_row")) | (F.col("start") != F.col("from_start")))
    # Windows of one text that keep step with their origin, by origin cell: at most PASSAGE_WINDOWS places each.
    cell = F.floor(F.col("from_start") / PASSAGE_WINDOWS)
    places = later.groupBy("row", "from_row", (F.col("from_start") - F.col("start")).alias("step"), cell.alias("cell"))
    places = places.agg(F.array_sort(F.collect_list("from_start")).alias("places"))
    places = places.join(marked.select("row", "shard"), "row").select("shard", "from_row", "places")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            lengths = np.diff(lists.offsets.to_numpy())
            owner, place = np.repeat(np.arange(batch.num_rows), lengths), lists.flatten().to_numpy().astype("i8")
            fresh = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(place) != 1)])[: len(place)])
            index = pa.array(owner[fresh])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(index), batch.column(1).take(index), pa.array(place[fresh]), pa.array(np.diff(np.append(fresh, len(place))))], names=["shard", "row", "at", "windows"])

    return places.mapInArrow(join_up, "shard long, row long, at long, windows long").unionByName(copies).distinct()


def _passages(marked: DataFrame, window: int) -> DataFrame:
    """``shard``, ``passage`` and where its text was read: ``doc_id``, ``row``, ``at``."""
    origins = staged(_origins(marked, window), "passage-origins")
    wanted = origins.select("row", "at", "windows").distinct().groupBy("row").agg(F.collect_list(F.struct("at", "windows")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, doc_id, words = (batch.column(c)[i].as_py() for c in range(3))
                words, places = words.split(" "), batch.column(3)[i].as_py()
                at, windows = [p["at"] for p in places], [p["windows"] for p in places]
                text = [" ".join(words[a : a + n + window - 1]) for a, n in zip(at, windows)]
                columns = [pa.array([row] * len(at), pa.int64()), pa.array([doc_id] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(windows, pa.int64()), pa.array(text, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "at", "windows", "passage"])

    texts = marked.select("row", "doc_id", "words").join(wanted, "row").mapInArrow(read, "row long, doc_id long, at long, windows long, passage string")
    return origins.join(texts, ["row", "at", "windows"]).select("shard", "doc_id", "row", "at", "passage")


def _automata(passages: dict[str, tuple]) -> Iterator:
    """Automata that hold all passages between them, each of bounded size."""
    import ahocorasick

    automaton, size = ahocorasick.Automaton(), 0
    for passage, (place, words) in passages.items():
        automaton.add_word(f" {passage} ", (place, words))
        size += len(passage)
        if size > AUTOMATON_CHARS:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        automaton.make_automaton()
        yield automaton


def _order(doc_id: int | None, row: int, at: int) -> tuple:
    """Sorts places in the corpus, null ids first."""
    return doc_id is not None, doc_id or 0, row, at


def _cut(texts: pa.Table, passages: pa.Table) -> pa.Table:
    """A shard's documents without the words that equal an earlier passage."""
    known: dict[str, tuple] = {}
    for doc_id, row, at, passage in zip(*(passages.column(c).to_pylist() for c in ("doc_id", "row", "at", "passage"))):
        found = _order(doc_id, row, at), passage.count(" ") + 1
        known[passage] = min(known.get(passage, found), found)
    ids, rows, digests, texts_words = (texts.column(c).to_pylist() for c in ("doc_id", "row", "sha256", "words"))
    words = [t.split(" ") for t in texts_words]
    ends = [np.cumsum([len(w) + 1 for w in ws]) for ws in words]  # where the space after each word stands
    edges = [np.zeros(len(ws) + 1, "i8") for ws in words]
    for automaton in _automata(known):
        for i, text in enumerate(texts_words):
            hits = list(automaton.iter(f" {text} "))
            lasts = np.searchsorted(ends[i], [end for end, _ in hits]) + 1
            for last, (_, (place, length)) in zip(lasts.tolist(), hits):
                if place < _order(ids[i], rows[i], last - length):
                    edges[i][last - length] += 1
                    edges[i][last] -= 1
    removed, kept = [], []
    for i, ws in enumerate(words):
        gone = np.cumsum(edges[i][:-1]) > 0
        removed.append(int(gone.sum()))
        kept.append(" ".join(w for w, g in zip(ws, gone.tolist()) if not g) if removed[-1] else None)
        if removed[-1]:
            digests[i] = hashlib.sha256(kept[-1].encode("utf-8", "surrogatepass")).hexdigest()
    columns = [texts.column("doc_id"), texts.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())]
    return pa.table(columns, names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` and ``kept_sha256``.

    ``kept`` holds the remaining words joined by single spaces, or null where
    nothing repeats and the document can stay as it is; ``kept_sha256`` is the
    digest of the remaining words in either case.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = 1 + docs.count() // SHARD_DOCS
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
    marked = _candidates(rows, window, phrase)
    texts = marked.where("words is not null").select("shard", "row", "doc_id", "n_words", "words", "sha256")
    cut = texts.groupBy("shard").cogroup(_passages(marked, window).groupBy("shard"))
    cut = cut.applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
    whole = marked.where("words is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept"), F.col("sha256").alias("kept_sha256"))
    return whole.unionByName(cut)
