"""Mixing sources to target weights by Sainte-Lague apportionment.

A corpus mix decides how many words each source contributes.  A source's
documents are dealt into shards by a seeded hash, into as many as its own size
asks for, so that rounding takes little from any.  Every (source, shard) pair
competes for equal blocks of words with its share of the source's target; the
blocks go to the highest quotients ``share / (2 * blocks held + 1)``, which
yields one whole quota per pair.  Within a pair the documents lie end to end in seeded
order and the quota takes blocks from the front, starting again at the first
document when a source is repeated.

Null texts have no words; a null source is a source of its own, sorted last.
Runs over the same rows agree.  Rows that repeat id, source and text are
interchangeable.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 17


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source, given one row ``(source, source_size)`` per source.

    ``weights`` are dealt to the sources in code-point order, over and over.
    The mix is as large as the corpus.  No source gives more than
    ``max_repeats`` times its size; what it cannot give is shared among the
    others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    # Sources fill up in the order of limit / weight; the level is the first one its own source can hold.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / open_weight).withColumn("nth", F.row_number().over(filling))
    holds = F.col("level") <= F.col("full_at") * (1 + 1e-12)
    level = F.min(F.when(holds, F.struct("nth", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(F.col("limit"), level * F.col("weight"))).select("source", "source_size", "target")


def _divisor(shares: DataFrame, blocks: int) -> float:
    """The divisor at which rounding every share gives out ``blocks`` blocks, or just fewer on a tie."""
    total, parties, largest = shares.agg(F.sum("share"), F.count("*"), F.max("share")).first()
    low = total / (blocks + parties / 2 + 1)
    high = total / (blocks - parties / 2) if blocks > parties else 2 * largest + 1
    for _ in range(8):
        steps = [low + (high - low) * k / 32 for k in range(1, 33)]
        given = shares.agg(*[F.sum(F.floor(F.col("share") / d + 0.5)) for d in steps]).first()
        k = next((k for k, n in enumerate(given) if n <= blocks), len(steps) - 1)
        low, high = (steps[k - 1] if k else low), steps[k]
        if given[k] == blocks:
            break
    return high


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``row`` (the document with all its columns), ``size`` and
    ``source_size`` in words, the source's ``target`` and ``taken``: the words
    taken from the document, its first words when it is cut, more than
    ``size`` when it is repeated.
    """
    text, spread = F.col(text_col), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(text).alias("size"), spread.alias("spread"))
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    words = sizes.agg(F.sum("source_size")).first()[0] or 0
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    shards = sizes.select(source_key.alias("source_key"), F.floor(1 + F.col("source_size") / shard_words).alias("shards"))
    rows = rows.withColumn("source_key", source_key).join(shards, "source_key").withColumn("shard", F.pmod("spread", "shards")).drop("shards")

    parties = rows.groupBy("source_key", "shard").agg(F.first("source").alias("source"), F.sum("size").alias("shard_size"))
    targets = source_targets(sizes, weights, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    same_source = parties["source"].eqNullSafe(targets["source"])
    shares = staged(parties.join(targets, same_source).select("source_key", "shard", "shard_size", "source_size", "target", share.alias("share")), "mix-shares")
    divisor = _divisor(shares, words // block_words) if words >= block_words else float(block_words)
    quota = F.least(F.floor(F.col("share") / divisor + 0.5) * block_words, F.col("shard_size") * max_repeats)
    quotas = shares.withColumn("quota", quota).drop("share")

    line = Window.partitionBy("source_key", "shard").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(line), F.lit(0))
    last_round = F.col("quota") % F.col("shard_size") - F.col("start")
    taken = F.floor(F.col("quota") / F.col("shard_size")) * F.col("size") + F.greatest(F.lit(0), F.least(last_round, F.col("size")))
    return (
        rows.join(quotas, ["source_key", "shard"])
        .withColumn("start", start)
        .select("row", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself, in whole documents with all columns unchanged: a repeated document is repeated as a row.

    A document of which the mix takes a part is taken whole or left out, by a
    seeded draw whose chance is that part.  So a source's total stays near its
    target, even where single documents are larger than what a shard may give.
    """
    size = F.greatest(F.col("size"), F.lit(1))
    draw = F.pmod(F.xxhash64(F.lit("whole"), F.col("row").getField(id_col), F.col("row").getField(text_col)), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("taken") / size) + F.when(draw < F.col("taken") % size / size, 1).otherwise(0)
    copies = mix(docs, id_col, text_col, **options).where("taken > 0").select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return copies.select("row.*")
