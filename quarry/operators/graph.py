"""Graph jobs over the citation and co-authorship graphs, as iterated DataFrame joins.

Both algorithms keep the graph as an edge DataFrame and iterate a few
joins and aggregations per round.  Lineage is cut every few rounds with
``checkpoint()``, which writes to the session's checkpoint folder, so a
lost executor recomputes at most a few rounds and the plan stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_output_dir, shared_dir
from quarry.sources.sinks import staged

DAMPING = 0.85


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from the copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = 2e-5,
    max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of every node: ``r(v) = (1-d)/N + d * (sum of r(u)/out(u) over
    edges u->v + dangling mass / N)``, normalised to sum 1.

    ``nodes`` has one ``id`` column of distinct ids; ``edges`` has distinct
    ``(src, dst)`` pairs without self loops.  Each round is one join of the
    rank vector with the weighted edges and one aggregation by target.  The
    iteration contracts by ``d`` per round, so it stops once the largest
    relative change of any rank is below ``tolerance * (1-d)/d``: the
    distance left to the fixed point is then within ``tolerance`` of each rank.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "work_id string, rank double")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = _cut(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    flagged = nodes.select("id").join(
        out_deg.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left"
    ).select("id", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"))
    ranks = _cut(flagged.select("id", "has_out", F.lit(1.0 / n).alias("r")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).first()[0] or 0.0
    stop = tolerance * (1.0 - damping) / damping
    for i in range(1, max_iter + 1):
        flow = links.join(ranks.select(F.col("id").alias("src"), "r"), "src").groupBy("dst").agg(
            F.sum(F.col("r") * F.col("w")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("id", "has_out", F.col("r").alias("old")).join(
            flow.withColumnRenamed("dst", "id"), "id", "left"
        ).select(
            "id",
            "has_out",
            "old",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"),
        )
        new = (_cut(new) if i % checkpoint_every == 0 else new.persist()).select("id", "has_out", "r", "old")
        stats = new.agg(
            F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("r"))).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new.select("id", "has_out", "r")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] <= stop:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iter} rounds")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("id").alias("work_id"), (F.col("r") / F.lit(total)).alias("rank"))


def component_labels(edges: DataFrame, *, max_rounds: int = 200) -> DataFrame:
    """Smallest member id of the component of every node that has an edge: ``(id, component)``.

    ``edges`` has ``(u, v)`` pairs in either direction.  Each round lowers the
    label of a node, and of the node its label names, to the smallest label
    among its neighbours, then replaces labels by their own labels, so the
    distance still to cover shrinks by half or more.  Aggregations combine
    before the shuffle and joins are plain equi-joins that adaptive execution
    can split, so one component may hold most of the graph.
    """
    pairs = edges.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    both = _cut(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    labels = _cut(both.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("id"), F.least("u", "v").alias("component")))
    for _ in range(max_rounds):
        near = both.join(labels.select(F.col("id").alias("v"), F.col("component").alias("offer")), "v")
        offers = near.groupBy(F.col("u").alias("id")).agg(F.min("offer").alias("offer")).join(labels, "id")
        offers = offers.select("id", "offer").unionByName(offers.select(F.col("component").alias("id"), "offer"))
        lower = labels.join(offers.groupBy("id").agg(F.min("offer").alias("offer")), "id").select(
            "id", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        )
        roots = lower.select(F.col("id").alias("component"), F.col("component").alias("root"))
        new = _cut(lower.join(roots, "component").select("id", F.col("root").alias("component"), (F.col("root") < F.col("old")).alias("moved")))
        labels = new.select("id", "component")
        if new.where("moved").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, *, max_rounds: int = 200) -> DataFrame:
    """:func:`component_labels` for all ``nodes`` (column ``id``); a node without edges is its own component."""
    return nodes.select("id").distinct().join(component_labels(edges, max_rounds=max_rounds), "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


#: Edge weights are whole numbers of this scale, so their sums do not depend on the order of adding.
WEIGHT = 1_000_000


@contextmanager
def _bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` written in buckets of ``key``, so that joins on ``key`` need not shuffle it again.

    Only tables of the catalog have buckets; the name is dropped at the end.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_output_dir(spark, "buckets")
    name = f"quarry_{path.rsplit('-', 1)[1]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _preferred_groups(links: DataFrame, nodes: DataFrame, total: int, asked: Column) -> DataFrame:
    """The ``nodes`` that ``asked`` selects, moved to the group they prefer; ``restless`` tells whether it is another one.

    The links of these nodes meet the groups of their far ends, which bring
    their sizes along, and travel once more to their near ends.  All that a
    node weighs is then in one place.
    """
    sizes = nodes.groupBy("community").agg(F.sum("strength").alias("size"))
    labels = nodes.select("node", "turns", "community").join(sizes, "community").select(F.col("node").alias("v"), "turns", F.col("community").alias("offer"), "size")
    stays = labels.where(asked).select(F.col("v").alias("u"), "offer", "size", F.lit(0).cast("long").alias("weight"))  # the own group counts also without links to it
    offers = links.where(asked).select("u", "v", "weight").join(labels.drop("turns"), "v").select("u", "offer", "size", "weight")
    offers = offers.unionByName(stays).repartition("u").groupBy("u", "offer").agg(F.max("size").alias("size"), F.sum("weight").alias("weight"))
    rated = offers.join(nodes.withColumnRenamed("node", "u"), "u")
    others = F.col("size") - F.when(F.col("offer") == F.col("community"), F.col("strength")).otherwise(F.lit(0))
    favour = F.struct((F.col("weight") - F.col("strength").cast("double") * others / total).alias("gain"), F.col("offer") == F.col("community"), "offer")
    best = rated.groupBy("u").agg(F.max(favour)["offer"].alias("best"), *[F.first(c).alias(c) for c in ("turns", "strength", "community")])
    return best.select(F.col("u").alias("node"), "turns", "strength", F.col("best").alias("community"), (F.col("best") != F.col("community")).alias("restless"))


def communities(edges: DataFrame, *, max_rounds: int = 40) -> DataFrame:
    """Groups of densely linked nodes: ``(id, community)``, named by their smallest member.

    Label propagation: every node starts as its own group and takes the group
    that its neighbours favour most, beyond what chance would give: a group's
    share of all links is taken off, so that large groups do not draw in the
    rest.  A link weighs less the more links its ends have.  Half of the nodes, chosen by hash, may move in a round, because
    neighbours that move at once would swap groups for ever.  It ends when no
    node prefers another group, or after ``max_rounds``.  Equal edges give
    equal groups in any order and partitioning.

    ``edges`` has ``(u, v)`` pairs in either direction.
    """
    pairs = staged(edges.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "community-pairs")
    # Rounds move numbers in place of ids. They rise with the ids' hashes, so that equal offers are settled alike in every run.
    ids = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct().select("id", F.xxhash64("id").alias("hash"))
    ids = staged(ids.repartitionByRange("hash", "id").sortWithinPartitions("hash", "id").select("id", F.monotonically_increasing_id().alias("node")), "community-ids")
    for end in ("u", "v"):
        pairs = pairs.join(ids.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node")), end).drop(end).withColumnRenamed(f"{end}_node", end)
    both = staged(pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))), "community-links")
    degrees = both.groupBy("u").agg(F.count("*").alias("n"))
    # One digit for each round: 0 where the node may move.
    turns = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(max_rounds)), lambda turn: F.pmod(F.xxhash64("id", turn), F.lit(2)).cast("string")), "")
    near = degrees.join(ids.select(F.col("node").alias("u"), turns.alias("turns")), "u").withColumnRenamed("n", "n_u")
    weighted = both.join(near, "u").join(degrees.select(F.col("u").alias("v"), F.col("n").alias("n_v")), "v")
    weighted = weighted.select("u", "v", "turns", F.ceil(WEIGHT / F.sqrt(F.col("n_u") * F.col("n_v"))).alias("weight"))
    with _bucketed(weighted, "v") as links:
        nodes = _settled(links, max_rounds)
    nodes = nodes.join(ids, "node").select("id", "community")
    names = nodes.groupBy("community").agg(F.min("id").alias("name"))
    return nodes.join(names, "community").select("id", F.col("name").alias("community"))


def _settled(links: DataFrame, max_rounds: int) -> DataFrame:
    """The rounds of :func:`communities`: every ``node`` with its ``community``, both as numbers."""
    # Written tables, since a checkpoint hands on what the optimizer inferred and that would grow with every round.
    nodes = links.groupBy(F.col("u").alias("node"), "turns").agg(F.sum("weight").alias("strength"))
    nodes = staged(nodes.select("node", "turns", "strength", F.col("node").alias("community")), "communities")
    total = nodes.agg(F.sum("strength")).first()[0] or 1
    for turn in range(max_rounds):
        may_move = F.substring("turns", turn + 1, 1) == "0"
        moved = _preferred_groups(links, nodes, total, may_move).unionByName(nodes.where(~may_move).withColumn("restless", F.lit(False)))
        moved = staged(moved, "communities")
        # The other half is asked only once this half is content.
        if moved.where("restless").isEmpty() and _preferred_groups(links, nodes, total, ~may_move).where("restless").isEmpty():
            break
        nodes = moved.drop("restless")
    return nodes
