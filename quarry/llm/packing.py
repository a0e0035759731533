"""Packing documents into training sequences of a fixed length by best-two-fit.

Packing depends only on lengths, and a piece has at most ``capacity`` of them.
So Spark counts the pieces of each length, :func:`best_two_fit` plans the
sequences on those counts (a few thousand numbers at any corpus size), and
Spark then gives the n-th piece of a length the n-th place planned for it.
Tokens never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.encoding import encoder, text_slices
from quarry.llm.staging import small_batches, staged

CAPACITY = 2048


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encoded documents, each closed by ``end_id``, cut into pieces of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (tokens of the
    document before it), ``length`` and ``ids``, the token ids as little-endian
    unsigned 32-bit integers.  A null or empty text is its end token alone.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *T._parse_datatype_string("piece int, start long, length long, ids binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                ids, starts = encoder(tokenizer_path).token_ids(part.column(1), end_id)
                pieces = -(np.diff(starts) // -capacity)  # rounded up
                doc = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                bounds = np.append(starts[doc] + piece * capacity, starts[-1])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece.astype("i4")), pa.array(piece * capacity), pa.array(np.diff(bounds)), data.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan bins for ``counts[length]`` items: ``[(equal bins, [(length, copies in each)])]``.

    A bin takes the largest item that fits until none does.  Then its smallest
    item gives way to two unpacked items if they fill the gap more tightly.
    The next bin comes out equal for as long as the items last, so equal bins
    are planned together.
    """
    left = np.zeros(capacity + 1, "i8")
    for length, n in counts.items():
        left[length] = n
    plan = []
    while len(sizes := np.flatnonzero(left)):
        gap, used = capacity, {}
        upto = len(sizes)
        while gap and (upto := int(np.searchsorted(sizes[:upto], gap, "right"))):
            size = int(sizes[upto - 1])
            used[size] = min(int(left[size]), gap // size)
            gap -= size * used[size]
            upto -= 1
        if gap:
            smallest = min(used)
            rest = left[sizes] - np.array([used.get(int(s), 0) for s in sizes])
            free, spare = sizes[rest > 0], rest[rest > 0]
            room = gap + smallest
            partner = np.searchsorted(free, room - free, "right") - 1
            partner -= (partner == np.arange(len(free))) & (spare < 2)
            pairs = np.where(partner >= 0, free + free[partner], 0) if len(free) else np.zeros(1, "i8")
            if pairs.max() > smallest:
                best = int(pairs.argmax())
                used[smallest] -= 1
                for size in (int(free[best]), int(free[partner[best]])):
                    used[size] = used.get(size, 0) + 1
        items = [(s, n) for s, n in sorted(used.items(), reverse=True) if n]
        bins = min(int(left[s]) // n for s, n in items)
        for s, n in items:
            left[s] -= n * bins
        plan.append((bins, items))
    return plan


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """For each length its planned places: rows of (first rank, copies per bin, first bin, offset)."""
    places: dict[int, list] = {}
    taken: dict[int, int] = {}
    bin_no = 0
    for bins, items in plan:
        offset = 0
        for size, copies in items:
            places.setdefault(size, []).append((taken.get(size, 0), copies, bin_no, offset))
            taken[size] = taken.get(size, 0) + copies * bins
            offset += copies * size
        bin_no += bins
    return {size: np.array(rows, "i8").T for size, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY, rows_per_slice: int = 1000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to
    ``capacity``; other columns are carried along.  Offsets in a sequence
    start at 0 and leave no gap.
    """
    with small_batches(pieces.sparkSession):
        pieces = staged(pieces, "pack-pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = _places(best_two_fit(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        size, rank = length.to_numpy(), rank.to_numpy()
        out = np.empty((2, len(size)), "i8")
        for value in np.unique(size):
            rows = np.flatnonzero(size == value)
            first, copies, bin_no, offset = places[int(value)]
            at = np.searchsorted(first, rank[rows], "right") - 1
            nth = rank[rows] - first[at]
            out[0, rows] = bin_no[at] + nth // copies[at]
            out[1, rows] = offset[at] + nth % copies[at] * value
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    # A length may be very common (full pieces, copies), so its rows are numbered in slices.
    slices = 1 + sum(counts.values()) // rows_per_slice
    rows = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("length", "slice").count().select("length", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    return (
        rows.join(before, ["length", "slice"])
        .withColumn("place", place("length", F.col("before") + F.row_number().over(in_slice) - 1))
        .select(*pieces.columns, "place.sequence_id", "place.offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``length`` and the joined ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))
