"""From a table of documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns unchanged; the last one returns token sequences'
pieces.  :func:`run` writes every stage's result as Parquet and hands the
written table to the next, so a lost executor never sets it back by more than
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, language, mixing, near_duplicates, packing
from quarry.llm.staging import share_package, staged

#: Documents whose letter patterns are further than this from every known language are not prose.
MIN_LANGUAGE_SCORE = 0.25


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the corpus's languages.

    Without any labelled document there is nothing to compare with, and all stay.
    """
    share_package(spark)
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    found = language.identify(docs, profiles)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.deduplicate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    share_package(spark)
    return near_duplicates.keep_one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights by repeating and leaving out documents."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 2048 tokens."""
    share_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=0))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
