"""Near-duplicate classes from banded DartMinHash signatures.

A text is the multiset of its runs of five words (all its words if it has
fewer).  Texts that agree on a whole band of their signatures meet in a
bucket; with the default bands a pair at the threshold meets with probability
0.99998.  Pairs that meet are compared on their full texts, and pairs at or
above the threshold are linked.

A bucket is never expanded into all its pairs.  Its members are first compared
with its smallest member, which settles groups of close copies in linear work.
Where several classes remain in a bucket, the members outside its largest class
are compared with all others, in blocks of bounded size: the word runs two
blocks share are counted by matrix products, and a block returns only the links
that join its classes.  Every two texts that meet are thus compared or already
connected.  Equal texts are represented by one of them throughout.

Null and empty texts, and texts of white space, are near only to equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.dart_minhash import signature, unit_columns
from quarry.llm.staging import staged
from quarry.llm.word_hashes import run_hashes, word_hashes
from quarry.operators.graph import component_labels

WORDS = 5
THRESHOLD = 0.8
BANDS = 28
BAND_ROWS = 5
#: Most texts, and word runs, of a bucket that are compared in one block.
BLOCK_TEXTS = 512
BLOCK_RUNS = 2_000_000


def _bands(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``(key, runs, slots)``: the number of word runs of each text and its buckets, one per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, runs = [], []
            for first, end, hashes, bounds in word_hashes(batch.column(1)):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    runs.append(max(b - a - words, 0) + 1)
                    if a == b:
                        slots.append(None)
                        continue
                    darts = signature(run_hashes(hashes[a:b], min(words, b - a)), bands * rows)
                    slots.append(run_hashes(darts + np.arange(len(darts), dtype="u8"), rows)[::rows].astype("i8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.int64()), pa.array(slots, pa.list_(pa.int64()))], names=["key", "runs", "slots"])

    return texts.select("key", "text").mapInArrow(sign, "key string, runs long, slots array<long>")


@lru_cache(maxsize=64)
def _columns(text: str, words: int) -> np.ndarray:
    _, _, hashes, _ = next(word_hashes(pa.array([text])))
    return unit_columns(run_hashes(hashes, min(words, len(hashes))))


def _similarity(pairs: DataFrame, words: int) -> DataFrame:
    """``(a, b, similarity)`` of pairs given with their texts: the weighted Jaccard similarity of their word runs."""

    @F.pandas_udf("double")
    def similarity(left, right):
        import pandas as pd

        out = []
        for x, y in zip(left, right):
            x, y = _columns(x, words), _columns(y, words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(common / (len(x) + len(y) - common))
        return pd.Series(out, dtype="f8")

    return pairs.select("a", "b", similarity("text_a", "text_b").alias("similarity"))


def _judged(pairs: DataFrame, bodies: DataFrame, words: int) -> DataFrame:
    with_texts = pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
    return staged(_similarity(with_texts, words), "near-judged")


def _text_key(text_col: str):
    return F.md5(F.coalesce(F.col(text_col), F.lit("")))


def shared_runs(columns: list[np.ndarray], some: np.ndarray) -> np.ndarray:
    """How many columns each of ``some`` sets has in common with every set, as a matrix."""
    sizes = np.array([len(c) for c in columns])
    every, owner = np.concatenate(columns), np.repeat(np.arange(len(columns)), sizes)
    order = np.argsort(every)
    every, owner = every[order], owner[order]
    new = np.concatenate([[True], every[1:] != every[:-1]])
    shared = ~(new & np.append(new[1:], True))  # the others occur in one set alone
    owner, number = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(some), len(columns)), "f4")
    width = max(1024, (4 << 20) // len(columns))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [first, first + width])
        holds = np.zeros((len(columns), width), "f4")
        holds[owner[a:b], number[a:b] - first] = 1
        common += holds[some] @ holds.T
    common[np.arange(len(some)), some] = sizes[some]
    return common.astype("f8")


def _joining_links(block: pa.Table, words: int, threshold: float) -> pa.Table:
    """Links that connect the classes of a block: of texts outside the bucket's main class with any others."""
    texts = pa.concat_arrays(block.column("text").chunks)
    columns = [unit_columns(run_hashes(h[a:b], min(words, b - a))) for _, _, h, bounds in word_hashes(texts) for a, b in zip(bounds[:-1], bounds[1:])]
    names, classes = np.unique(block.column("class").to_numpy(), return_inverse=True)
    apart = np.flatnonzero(~block.column("main").to_numpy())
    sizes, common = np.array([len(c) for c in columns]), shared_runs(columns, apart)
    near = common / (sizes[apart, None] + sizes - common) >= threshold
    left, right = np.nonzero(near & (classes[apart, None] != classes))
    left, root, found = apart[left], list(range(len(names))), []
    for i, j in zip(left.tolist(), right.tolist()):
        ends = [classes[i], classes[j]]
        for side, at in enumerate(ends):
            while root[at] != at:
                root[at] = at = root[root[at]]
            ends[side] = at
        if ends[0] != ends[1]:
            root[ends[0]] = ends[1]
            found.append((i, j))
    keys, (u, v) = block.column("key"), np.array(found, "i8").reshape(-1, 2).T
    return pa.table({"u": keys.take(pa.array(u)), "v": keys.take(pa.array(v))})


def _blocks(members: DataFrame, classes: DataFrame, texts: int, runs: int) -> DataFrame:
    """``(slot, i, j, key, class, main)``: the blocks in which members of still divided buckets meet.

    Block ``(i, j)`` holds the i-th part of the texts outside the bucket's
    largest class and the j-th part of all its texts.  Of buckets with the
    same members one is taken.
    """
    placed = staged(members.join(classes, "key", "left").withColumn("class", F.coalesce("class", "key")), "near-placed")
    marks = [F.bit_xor(F.xxhash64("key", F.lit(n))).alias(f"mark{n}") for n in (1, 2)]
    counted = placed.groupBy("slot", "class").agg(F.count("*").alias("n"), F.sum("runs").alias("runs"), *marks)
    size = F.struct("n", "runs", "class")
    slots = counted.groupBy("slot").agg(
        F.max(size).alias("largest"), F.sum("n").alias("n"), F.sum("runs").alias("runs"), F.count("*").alias("classes"), *[F.bit_xor(m).alias(m) for m in ("mark1", "mark2")]
    )

    def parts(n, weight):
        return F.greatest(F.ceil(n / texts), F.ceil(weight / runs), F.lit(1)).cast("int")

    apart = parts(F.col("n") - F.col("largest.n"), F.col("runs") - F.col("largest.runs")).alias("apart_parts")
    # The only pair of a bucket of two has been compared.
    divided = slots.where("classes > 1 and n > 2").select("slot", "n", "mark1", "mark2", F.col("largest.class").alias("main_class"), apart, parts(F.col("n"), F.col("runs")).alias("all_parts"))
    divided = divided.groupBy("n", "mark1", "mark2").agg(F.min(F.struct("slot", "main_class", "apart_parts", "all_parts")).alias("s")).select("s.*")
    rows = placed.join(divided, "slot").withColumn("main", F.col("class") == F.col("main_class"))

    def part(count: str):
        return F.pmod(F.xxhash64("key", "slot"), F.col(count)).cast("int")

    def block(i, j):
        return F.struct(i.alias("i"), j.alias("j"))

    as_any = F.transform(F.sequence(F.lit(0), F.col("apart_parts") - 1), lambda i: block(i, part("all_parts")))
    as_apart = F.transform(F.sequence(F.lit(0), F.col("all_parts") - 1), lambda j: block(part("apart_parts"), j))
    meets = F.when(F.col("main"), as_any).otherwise(F.array_union(as_any, as_apart))
    return rows.select("slot", "key", "class", "main", F.explode(meets).alias("block")).select("slot", "block.*", "key", "class", "main")


def _links(texts: DataFrame, words: int, threshold: float, bands: int, rows: int, block_texts: int, block_runs: int) -> DataFrame | None:
    """``(u, v)`` links between keys of different texts that make up the near-duplicate classes."""
    signed = staged(_bands(texts, words, bands, rows), "near-bands")
    slots = signed.groupBy("key").agg(F.first("slots").alias("slots"), F.first("runs").alias("runs")).select("key", "runs", F.explode("slots").alias("slot"))
    shared = slots.groupBy("slot").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("slot", F.col("low").alias("leader"))
    members = staged(slots.join(shared, "slot"), "near-members")
    if members.isEmpty():
        return None
    met = members.select("key").distinct()
    bodies = staged(texts.join(met, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "near-texts")

    # First everyone meets the smallest key of the bucket, mostly the same one in all bands.
    pairs = members.where("key != leader").select(F.col("leader").alias("a"), F.col("key").alias("b")).distinct()
    near = _judged(pairs, bodies, words).where(F.col("similarity") >= threshold).select(F.col("a").alias("u"), F.col("b").alias("v"))
    # Texts near one leader are connected, and so are those near the leader of that one.
    led = near.groupBy(F.col("v").alias("key")).agg(F.min("u").alias("class"))
    above = led.toDF("class", "higher")
    classes = led.join(above, "class", "left").select("key", F.coalesce("higher", "class").alias("class"))
    blocks = _blocks(members.drop("leader"), classes, block_texts, block_runs).join(bodies, "key")
    joining = blocks.groupBy("slot", "i", "j").applyInArrow(lambda block: _joining_links(block, words, threshold), "u string, v string")
    return near.unionByName(staged(joining, "near-joining"))


def _text_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    block_texts: int = BLOCK_TEXTS,
    block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """One row per distinct text: ``text_key``, its smallest id ``low``, its ``copies`` and the ``label`` of its class."""
    texts = docs.select(_text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    links = _links(texts, words, threshold, bands, band_rows, block_texts, block_runs)
    rows = docs.select(F.col(id_col).alias("doc_id"), _text_key(text_col).alias("text_key"))
    groups = rows.groupBy("text_key").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
    if links is None:
        return staged(groups.withColumn("label", F.col("text_key")), "near-groups")
    labels = component_labels(links).select(F.col("id").alias("text_key"), F.col("component").alias("label"))
    return staged(groups.join(labels, "text_key", "left").withColumn("label", F.coalesce("label", "text_key")), "near-groups")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id in its class), ``class_size`` and ``text_key``.

    A class holds the documents connected by links and by equal texts; a
    document without any is a class of its own.  ``class_id`` is null where
    all ids of a class are null.  Where different texts carry the same id,
    different classes can have the same ``class_id``.
    """
    groups = _text_classes(docs, id_col, text_col, **options)
    sizes = groups.groupBy("label").agg(F.min("low").alias("class_id"), F.sum("copies").alias("class_size"))
    classes = groups.join(sizes, "label").select("text_key", "class_id", "class_size")
    rows = docs.select(F.col(id_col).alias("doc_id"), _text_key(text_col).alias("text_key"))
    return rows.join(classes, "text_key").select("doc_id", "class_id", "class_size", "text_key")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays, all columns unchanged.

    A document without an id stays only if its class has no id at all.  Of
    several rows with the smallest id, or without any, one stays.
    """
    groups = _text_classes(docs, id_col, text_col, **options)
    first = F.min(F.struct(F.col("low").isNull().alias("unnamed"), "low", "text_key"))
    winners = groups.groupBy("label").agg(first.alias("first")).select("first.text_key", "first.low")
    rows = docs.select(F.struct("*").alias("row"), _text_key(text_col).alias("text_key"), F.col(id_col).alias("id"))
    same = Window.partitionBy("text_key", "id").orderBy("id")
    return (
        rows.join(winners, (rows["text_key"] == winners["text_key"]) & rows["id"].eqNullSafe(winners["low"]), "left_semi")
        .withColumn("nth", F.row_number().over(same))
        .where("nth = 1")
        .select("row.*")
    )
