"""SpotSigs fingerprints of documents, with Spark SQL functions only.

Common words act as anchors.  After every run of anchors the next two content
words, skipping further anchors, form a chain; a document's spot signatures are
its distinct chains.
Headings, menus and short tables hold few common words, so the running prose
decides.  The start of a text is an anchor too.  Words are runs of letters and
digits, so punctuation hides no anchor.

Prose hardly ever goes ``LONG_STRETCH`` words without an anchor.  In longer
stretches, and in a text that has just one stretch, a chain starts at every
word; otherwise lists, code and texts in other languages would hang on a few
words.  A text of anchors alone is treated as one stretch.

Null counts as empty.  Equal texts have equal signatures.  A text without
letters and digits has one signature, the hash of the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged

#: Common words of English, German, French and Spanish prose.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "were", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "dans", "de", "du", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "una", "y",
)
#: Most content words in a row of which only the first starts a chain.
LONG_STRETCH = 24
_MARK = "\u0001"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` a single time however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def spot_signatures(text: Column, anchors=ANCHORS) -> Column:
    """The sorted distinct hashes of a text's chains."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    marked = F.array_join(F.transform(F.split(plain, " "), lambda w: F.when(w.isin(*anchors), _MARK).otherwise(w)), " ")
    # What stands between two runs of anchors.
    stretches = F.filter(F.split(marked, f" ?{_MARK}[ {_MARK}]*"), lambda s: s != "")
    stretches = _once(stretches, lambda parts: F.when(F.size(parts) > 0, parts).otherwise(F.array(plain)))

    def chains(parts: Column) -> Column:
        def of_stretch(s: Column, i: Column) -> Column:
            onward = F.concat_ws(" ", s, F.get(parts, i + 1))  # the last chain may end in the next stretch
            every = _once(F.split(onward, " "), lambda words: F.transform(F.split(s, " "), lambda w, k: F.xxhash64(F.concat_ws(" ", w, F.get(words, k + 1)))))
            long = (F.size(parts) == 1) | (F.size(F.split(s, " ")) > LONG_STRETCH)
            return F.when(long, every).otherwise(F.array(F.xxhash64(F.substring_index(onward, " ", 2))))

        return F.flatten(F.transform(parts, of_stretch))

    hashes = _once(stretches, lambda parts: F.array_sort(F.array_distinct(chains(parts))))
    return F.when(plain == "", F.array(F.xxhash64(text))).otherwise(hashes)


def fingerprint(signatures: Column) -> Column:
    """A short name for a set of signatures: the SHA-256 of its members."""
    return F.sha2(F.concat_ws(",", signatures.cast("array<string>")), 256)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def similar_documents(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of fingerprints with a likeness of at least ``threshold``: ``(a, b, likeness)``.

    Documents of equal fingerprint are represented once.  Sets are partitioned
    by size so that similar ones share a partition or lie in neighbouring
    ones.  A set is looked up only under its rarest signatures, as many as any
    similar set must share one of.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sets = docs.select(spot_signatures(text).alias("spots")).withColumn("key", fingerprint(F.col("spots")))
    sets = staged(sets.groupBy("key").agg(F.first("spots").alias("spots")), "spot-sets").select("key", "spots")
    spots = sets.select("key", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    rarity = spots.groupBy("spot").agg(F.count("*").alias("uses")).where("uses > 1")
    listed = spots.join(rarity, "spot").groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "spot"))).alias("common"))
    # Signatures used once come first in the order of rarity and can't be shared.
    prefix = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1 - (F.col("size") - F.size("common"))
    band = F.floor(F.log(F.col("size").cast("double")) / -math.log(threshold) + 1e-9)
    keyed = listed.where(prefix > 0).select("key", "size", band.alias("band"), F.explode(F.slice("common", F.lit(1), prefix.cast("int"))["spot"]).alias("spot"))
    larger = keyed.select(F.col("key").alias("other"), F.col("size").alias("other_size"), "spot", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    longer = (F.col("other_size") > F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other") > F.col("key")))
    near = keyed.join(larger, ["band", "spot"]).where(longer & (F.col("size") >= F.col("other_size") * threshold - 1e-9))
    pairs = near.select(F.col("key").alias("a"), F.col("other").alias("b")).distinct()
    pairs = pairs.join(sets.toDF("a", "spots_a"), "a").join(sets.toDF("b", "spots_b"), "b")
    return pairs.select("a", "b", likeness(F.col("spots_a"), F.col("spots_b")).alias("likeness")).where(F.col("likeness") >= threshold)
