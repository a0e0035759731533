"""Compressing vectors to short codes: one small codebook for each stretch of the vector.

A vector is cut into equal parts and each part is replaced by the number of the
nearest entry in its position's codebook.  Codebooks are trained by Lloyd's
rounds over members that stay where they are:

* Every part lives in a partition that owns its (position, entry, salt).  The
  salt deals an entry over many owners, so one entry may hold most of the data.
* An entry is updated from the sums its owners take over their own members.
* Each owner then compares its members with the new entries.  Only those that
  changed entry are sent on in the next shuffle; the others never move.

That rule needs control over what a shuffle carries, which DataFrames do not
give, so members are kept as an RDD of number blocks.  Every round is
checkpointed to shared storage; a lost executor costs part of one round.

Components are whole numbers and all sums are exact, so equal input gives equal
codebooks in any order and partitioning.  Components beyond 2**27 in magnitude
count as 2**27, which keeps squared distances within 64 bits.

Vectors that are null, empty or hold a null or non-finite component are left
out.  Null ids come last among the first entries' candidates, and rows that
repeat an id are ordered by their vectors.  Fewer vectors than entries give
smaller codebooks; an empty table gives none, and no codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.vectors import finite_vectors, vector_length, whole_vector
from quarry.session import shared_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 27
#: Bytes of members that a partition owns on average.
OWNER_BYTES = 16 << 20

#: One (position, entry) and the parts that belong to it, a row each.
Members = tuple[int, int, np.ndarray]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points`` the nearest row of ``entries``, the first of equally near ones, and the squared distance."""
    reach = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating point multiplies faster and is exact while every sum stays below 2**53.
    kind = "f8" if 4 * points.shape[1] * reach**2 < 1 << 53 else "i8"
    p, e = points.astype(kind), entries.astype(kind)
    away = (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)
    best = away.argmin(axis=1)
    return best, away[np.arange(len(best)), best].astype("i8")


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that have rows, each with the vectors of its column ``x`` as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """The usable rows as ``id``, ``x`` (whole components) and ``kept``, a struct of the id column and those in ``keep``."""
    x = whole_vector(F.col(vector_col), SCALE, LARGEST)
    return finite_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), x.alias("x"), F.struct(id_col, *keep).alias("kept"))


def _deal(whole: DataFrame, codebooks: np.ndarray, owners: int) -> RDD:
    """Every part sent to an owner of its nearest entry: ``(owner, members)``."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for _, x in _matrices(batches, parts * width):
            blocks = []
            for position, entries in enumerate(codebooks):
                points = x[:, position * width : (position + 1) * width]
                blocks += _by_entry(position, points, nearest(points, entries)[0])
            salt += 1
            position, entry, members = zip(*blocks)
            owner = [_owner(p, e, salt, owners) for p, e in zip(position, entry)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in (owner, position, entry)), pa.array([m.tobytes() for m in members])], names=["owner", "position", "entry", "members"])

    blocks = whole.select("x").mapInArrow(assign, "owner int, position int, entry int, members binary")
    return blocks.rdd.map(lambda b: (b[0], (b[1], b[2], np.frombuffer(b[3], "i4").reshape(-1, width))))


def _by_entry(position: int, points: np.ndarray, entry: np.ndarray) -> Iterator[Members]:
    for e in np.unique(entry):
        yield position, int(e), np.ascontiguousarray(points[entry == e], "i4")


def _owner(position: int, entry: int, salt: int, owners: int) -> int:
    """The partition that owns (position, entry, salt); consecutive salts go round all owners."""
    return (position * 31 + entry * 7 + salt) % owners


def _settle(blocks: list[Members]) -> list[Members]:
    """One block for each (position, entry)."""
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for position, entry, members in blocks:
        found.setdefault((position, entry), []).append(members)
    return [(p, e, np.concatenate(m) if len(m) > 1 else m[0]) for (p, e), m in sorted(found.items())]


def _updated(members: RDD, codebooks: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of their members, rounded down; an entry without members stays."""

    def own_sums(blocks: list[Members]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for position, entry, points in blocks:
            yield (position, entry), np.append(points.sum(axis=0, dtype="i8"), len(points))

    new = codebooks.copy()
    totals = members.flatMap(own_sums).reduceByKey(np.add, len(codebooks))  # a row per codebook entry
    for (position, entry), total in totals.collect():
        new[position, entry] = total[:-1] // total[-1]
    return new


def _migrated(members: RDD, codebooks: np.ndarray) -> RDD:
    """Members after one shuffle of those whose nearest entry is now another one."""
    owners = members.getNumPartitions()

    def judge(at: int, partition: Iterator[list[Members]]) -> Iterator[tuple[list, list]]:
        for blocks in partition:
            stay, leave = [], []
            for position, entry, points in blocks:
                for found in _by_entry(position, points, nearest(points, codebooks[position])[0]):
                    if found[1] == entry:
                        stay.append(found)
                    else:
                        leave.append((_owner(*found[:2], at + len(leave), owners), found))
            yield stay, leave

    judged = members.mapPartitionsWithIndex(judge).persist(StorageLevel.MEMORY_AND_DISK)
    arrived = judged.flatMap(lambda both: both[1]).partitionBy(owners, int).mapPartitions(lambda rows: [[m for _, m in rows]])
    settled = _kept(judged.map(lambda both: both[0]).zip(arrived).map(lambda both: _settle(both[0] + both[1])))
    judged.unpersist()
    return settled


def _kept(members: RDD) -> RDD:
    """``members`` computed once, with a copy in shared storage in place of its history."""
    members = members.persist(StorageLevel.MEMORY_AND_DISK)
    members.checkpoint()
    members.count()
    return members


def train_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for vectors in column ``x``: an array of (position, entry, component).

    The first entries are the vectors with the smallest ``id``.
    """
    length = vector_length(whole)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = whole.orderBy(F.asc_nulls_last("id"), "x").select("x").limit(entries).collect()
    codebooks = np.array([r[0] for r in first], "i8").reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if not len(first):
        return codebooks
    spark = whole.sparkSession
    shared_dir(spark)
    owners = max(spark.sparkContext.defaultParallelism, whole.count() * length * 4 // OWNER_BYTES)
    members = _kept(_deal(whole, codebooks, owners).partitionBy(owners, int).mapPartitions(lambda rows: [_settle([m for _, m in rows])]))
    for done in range(1, rounds + 1):
        codebooks = _updated(members, codebooks)
        if done < rounds:
            before, members = members, _migrated(members, codebooks)
            before.unpersist()
    members.unpersist()
    return codebooks


def encode(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``kept``, ``code`` (the nearest entry of each part) and ``error`` (the parts' squared distances, summed)."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, parts * width):
            found = [nearest(x[:, p * width : (p + 1) * width], codebooks[p]) for p in range(parts)]
            code = np.stack([entry for entry, _ in found], axis=1).astype("i4")
            offsets = np.arange(len(x) + 1, dtype="i4") * parts
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(code.ravel())), pa.array(sum(away for _, away in found))], names=["kept", "code", "error"]
            )

    schema = whole.select("kept", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return whole.select("kept", "x").mapInArrow(assign, schema)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors (see :func:`encode`; ``kept`` holds the id column and those in ``keep``) and the codebooks."""
    whole = staged(whole_vectors(vectors, id_col, vector_col, keep), "whole-vectors")
    codebooks = train_codebooks(whole)
    return encode(whole, codebooks), codebooks
