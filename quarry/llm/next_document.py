"""Bringing each document together with the one that follows it in id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged

RANGE_ROWS = 500
MAX_CUTS = 1000


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>`` of the document with the next smaller id, for each of ``columns``.

    The document with the smallest id is followed by the one with the largest.
    Ids must be numbers, distinct and not null.

    Rows are dealt once, into ranges of ids of about ``RANGE_ROWS`` rows.  The
    first row of a range also goes, as a guest, to the range before it, so no
    range needs another.
    """
    ids = docs.agg(F.count("*"), F.min(id_col), F.max(id_col)).first()
    if not ids[0]:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    ranges = 1 + ids[0] // RANGE_ROWS
    cuts = min(ranges, MAX_CUTS)
    # Quantiles even out ids that lie unevenly; equal widths divide further between two of them.
    edges = docs.agg(F.percentile_approx(id_col, [k / cuts for k in range(1, cuts)], 10 * MAX_CUTS)).first()[0] if cuts > 1 else []
    edges = F.array(*map(F.lit, [ids[1], *sorted(set(edges) - {ids[1]}), ids[2] + 1]))
    parts = ranges // cuts
    coarse = F.size(F.filter(edges, lambda e: e <= F.col(id_col)))
    low, high = F.element_at(edges, coarse), F.element_at(edges, coarse + 1)
    fine = F.floor((F.col(id_col) - low) * parts / (high - low))
    place = (coarse * parts + fine).cast("long")

    tops = docs.select(F.col(id_col).alias("id"), place.alias("range")).groupBy("range").agg(F.max("id").alias("id"))
    tops = staged(tops, "id-ranges")
    upward = Window.orderBy("range")  # one row per range
    above = F.coalesce(F.lead("range").over(upward), F.min("range").over(Window.partitionBy(F.lit(0))))
    guests = tops.select(F.col("id").alias(id_col), above.alias("guest_of"))
    rows = docs.join(guests, id_col, "left").withColumn("range", place)
    own = F.struct(F.col("range").alias("at"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("guest_of").alias("at"), F.lit(True).alias("guest"))
    seats = F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, visit))
    seated = rows.select(*docs.columns, F.inline(seats))
    downward = Window.partitionBy("at").orderBy("guest", F.desc(id_col))
    following = {f"next_{c}": F.lead(c).over(downward) for c in columns}
    return seated.withColumns(following).where("not guest").drop("at", "guest")
