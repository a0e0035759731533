"""Rebuild abstract text from an inverted index (``word -> [positions]``).

The index is JSON text.  The text has one slot per position from 0 to the
largest one; each word fills the slots it lists, and slots are joined with
one space, so unused positions leave extra spaces and nothing is trimmed.
When several words share a position, the bytewise greatest word wins.

The result is NULL when the index is NULL, empty, ``null``, ``{}``, invalid
JSON or not an object, or when any value is not a list or any position is
null, negative, fractional or above :data:`MAX_POSITION`.  An index whose
lists are all empty gives the empty string.

The work is a few Spark higher-order expressions per row: the map is
flattened to ``(position, word)`` pairs, sorted, reduced to the last word per
position, and each word is emitted after as many spaces as the gap to the
previous position.  Each intermediate array is its own projected column, and
neighbours are reached by zipping an array with a shifted copy of itself
rather than by indexing, so the cost per row is one sort plus linear passes.
No shuffle and no Python are involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.jsontext import single_object_shape

# Largest accepted position; one above it makes the abstract NULL.
MAX_POSITION = 100_000

INDEX_SCHEMA = "map<string,array<bigint>>"

_M, _PAIRS, _BAD, _KEPT = "__idx_map", "__idx_pairs", "__idx_bad", "__idx_kept"


def decode_index(index_text: Column) -> Column:
    """The index as ``map<string,array<bigint>>``; NULL when it is not one."""
    decoded = F.from_json(
        index_text,
        INDEX_SCHEMA,
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(single_object_shape(index_text), decoded)  # the parser ignores text after the object


def _later_has_same_key(entries: Column, e: Column, i: Column) -> Column:
    rest = F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1)))
    return F.exists(rest, lambda x: x["key"] == e["key"])


def _pairs(m: Column) -> Column:
    """Sorted ``(pos, word)`` pairs; of a key given twice only the last entry counts."""
    entries = F.map_entries(m)
    deduped = F.when(
        F.size(F.array_distinct(F.map_keys(m))) < F.size(entries),
        F.filter(entries, lambda e, i: ~_later_has_same_key(entries, e, i)),
    ).otherwise(entries)
    pairs = F.flatten(
        F.transform(
            deduped,
            lambda e: F.transform(
                e["value"], lambda p: F.struct(p.alias("pos"), e["key"].alias("word"))
            ),
        )
    )
    return F.array_sort(pairs)


def _shifted_left(arr: Column) -> Column:
    """``arr`` without its first element and with a NULL appended: element ``i``
    of the result is element ``i + 1`` of ``arr``."""
    return F.concat(F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1))), F.array(F.lit(None)))


def with_rebuilt_abstract(df: DataFrame, index_col: str, out_col: str = "abstract") -> DataFrame:
    """Add ``out_col`` rebuilt from the JSON index text in ``index_col``.

    Neighbouring elements are paired by zipping an array with a shifted copy
    of itself, so no lambda refers to a whole array; even when the optimizer
    inlines the staged columns (for instance to push a filter on the result
    down), the work per row stays a constant multiple of one sort.
    """
    base = df.columns
    m = F.col(_M)
    step1 = df.withColumn(_M, decode_index(F.col(index_col)))
    invalid = (
        F.col(index_col).isNull()
        | m.isNull()
        | (F.size(m) == 0)
        | F.exists(F.map_values(m), lambda v: v.isNull())
    )
    step2 = step1.select(*base, invalid.alias(_BAD), F.when(~invalid, _pairs(m)).alias(_PAIRS))
    pairs = F.col(_PAIRS)
    bad_pos = F.exists(
        pairs, lambda x: x["pos"].isNull() | (x["pos"] < 0) | (x["pos"] > MAX_POSITION)
    )
    # A word survives when the next pair has another position: of several words
    # at one position the greatest (last in sort order) remains.
    marked = F.zip_with(
        pairs,
        _shifted_left(pairs),
        lambda x, nxt: F.when(nxt.isNull() | (nxt["pos"] != x["pos"]), x),
    )
    step3 = step2.select(
        *base,
        (F.col(_BAD) | F.coalesce(bad_pos, F.lit(True))).alias(_BAD),
        F.filter(marked, lambda x: x.isNotNull()).alias(_KEPT),
    )
    kept = F.col(_KEPT)
    positions = F.transform(kept, lambda x: x["pos"])
    previous = F.concat(F.array(F.lit(0).cast("bigint")), positions)
    pieces = F.zip_with(
        kept,
        previous,
        lambda x, prev: F.concat(F.repeat(F.lit(" "), (x["pos"] - prev).cast("int")), x["word"]),
    )
    text = F.when(F.col(_BAD), F.lit(None).cast("string")).otherwise(
        F.array_join(F.filter(pieces, lambda p: p.isNotNull()), "")
    )
    out = [c for c in base if c != out_col]
    return step3.select(*out, text.alias(out_col))
