"""Which records of a new snapshot differ from the ingested table, and in which fields.

A side's current version of an id is its rows with the latest ``updated_date``.
Usually that is one row, or copies of it, so both sides are reduced to one
array of value hashes per id and the arrays are compared.  Ids with several
different rows at one instant are compared field by field as sets of values.
JSON values are compared in a canonical form, in which key order and white
space do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.sources.sinks import staged


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no white space; the text ``null`` is NULL, and text that is no JSON stays as it is."""
    return F.nullif(F.coalesce(F.to_json(F.try_parse_json(text)), text), F.lit("null"))


def _hashed(table: DataFrame, spec: Spec, when: Column) -> DataFrame:
    """``id``, ``at`` (the instant in a struct, which orders NULL first) and ``hashes``, one per field."""
    values = [canonical_json(F.col(name)) if kind == "json" else F.col(name) for name, kind in spec.fields]
    return table.select("id", F.struct(when.alias("at")).alias("at"), F.array(*map(F.xxhash64, values)).alias("hashes"))


def _current(rows: DataFrame, side: str) -> DataFrame:
    """Per id its latest instant, one of the current rows, and whether the others equal it."""
    version = F.xxhash64("hashes")
    by_instant = rows.groupBy("id", "at").agg((F.min(version) == F.max(version)).alias("uniform"), F.any_value("hashes").alias("hashes"))
    return by_instant.groupBy("id").agg(F.max_by(F.struct("at", "uniform", "hashes"), "at").alias(side))


def _as_sets(both: DataFrame, table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per id the numbers of the fields whose sets of current values differ."""
    sides = []
    for side, rows in (("t", table), ("s", snapshot)):
        current = rows.join(both.select("id", F.col(f"{side}.at").alias("at")), ["id", "at"], "left_semi")
        sides.append(current.select("id", F.posexplode("hashes").alias("field", "hash"), F.lit(side).alias("side")))
    seen = sides[0].unionByName(sides[1]).groupBy("id", "field", "hash").agg((F.min("side") != F.max("side")).alias("shared"))
    return seen.groupBy("id").agg(F.collect_set(F.when(~F.col("shared"), F.col("field"))).alias("differing"))


def record_changes(table: DataFrame, snapshot: DataFrame, spec: Spec, when: Column) -> DataFrame:
    """One row per id of ``snapshot``: ``id``, ``change`` and ``changed_fields``.

    ``when`` is the instant of a row's version.  ``change`` is ``new``,
    ``older`` (the table has a later version), ``changed`` or ``unchanged``;
    ``changed_fields`` lists field names in order, and is NULL for new and older.
    """
    new = staged(_hashed(snapshot.where("id is not null"), spec, when), "snapshot-hashes")
    old = staged(_hashed(table.join(new.select("id").distinct(), "id", "left_semi"), spec, when), "table-hashes")
    joined = _current(new, "s").join(_current(old, "t"), "id", "left")
    change = F.when(F.col("t").isNull(), F.lit("new")).when(F.col("s.at") < F.col("t.at"), F.lit("older"))
    compared = joined.select("id", "s", "t", change.alias("change"))

    plain = F.col("change").isNotNull() | (F.col("s.uniform") & F.col("t.uniform"))
    numbers = F.sequence(F.lit(0), F.lit(len(spec.fields) - 1))
    differing = F.when(F.col("change").isNull(), F.filter(numbers, lambda i: F.get("s.hashes", i) != F.get("t.hashes", i)))
    several = compared.where(~plain)
    found = compared.where(plain).select("id", "change", differing.alias("differing")).unionByName(
        several.select("id", "change").join(_as_sets(several, old, new), "id")
    )
    names = F.array(*map(F.lit, spec.names))
    fields = F.array_sort(F.transform("differing", lambda i: F.get(names, i)))
    return found.select("id", F.coalesce("change", F.when(F.size(fields) > 0, F.lit("changed")).otherwise(F.lit("unchanged"))).alias("change"), fields.alias("changed_fields"))
