"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order.  A
document is given the language whose profile puts the document's own most
frequent n-grams at the nearest ranks: the sum of their displacements, the
"out-of-place" distance, is smallest.

N-grams have one to three characters, lower case, and never span two words;
anything that is not a letter separates words.  A text that is null or has no
letter is ``und`` with score 0.  Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SIZE = 400
#: Distinct texts per language that profiles are learned from.
SAMPLE_TEXTS = 1000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a blank for anything else."""
    table = np.full(0x110000, 32, "u8")
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as packed 21-bit characters, and their counts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.concatenate([[32], _letters()[points], [32]]).astype("u8")
    blank = chars == 32
    keep = np.concatenate([[True], ~(blank[1:] & blank[:-1])])
    chars, blank = chars[keep], blank[keep]
    if len(chars) < 3:
        return np.empty(0, "u8"), np.empty(0, "i8")
    pairs = (chars[:-1] << np.uint64(21)) | chars[1:]
    triples = (pairs[:-1] << np.uint64(21)) | chars[2:]
    return np.unique(np.concatenate([chars[~blank], pairs, triples[~blank[1:-1]]]), return_counts=True)


def top_ngrams(text: str, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    grams, counts = ngram_counts(text)
    if len(grams) > size:
        floor = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= floor], counts[counts >= floor]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", profile_size: int = PROFILE_SIZE, sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled``; rows without text or language are ignored.

    At most ``sample_texts`` distinct texts per language are read, those with
    the smallest hashes, so a text with many copies counts once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    smallest = Window.partitionBy("lang").orderBy("hash")
    chosen = rows.select("lang", "hash").distinct().withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= sample_texts)
    sample = rows.join(chosen.drop("nth"), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype("i8")), pa.array(counts.astype("i8"))], names=["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = grams.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= profile_size)
    profiles: dict[str, list] = {}
    for row in ranked.orderBy("lang", "rank").collect():  # profile_size rows per language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, "u8") for lang, grams in profiles.items()}


class Classifier:
    """Out-of-place distances of a text to every profile."""

    def __init__(self, profiles: dict[str, np.ndarray], profile_size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), profile_size
        self.grams = np.unique(np.concatenate([np.empty(0, "u8"), *profiles.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, "i8")  # the last row: in no profile
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and how near its profile is: 1 for equal ranks, 0 for no common n-gram."""
        top = top_ngrams(text or "", self.size)
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == top, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", profile_size: int = PROFILE_SIZE) -> DataFrame:
    """``row`` (each document with all its columns), ``lang_pred`` and ``score`` from 0 to 1.

    The whole text is read and nothing but the text.
    """

    classifier = Classifier(profiles, profile_size)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts):
        import pandas as pd

        return pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), classify(F.col(text_col)).alias("found")).select("row", "found.*")
