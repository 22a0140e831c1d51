"""Connected components and PageRank, implemented as iterative joins over edge tables.

Each pass materializes its result to shared storage, which truncates the lineage and means that a
lost executor costs at most the current pass.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.operators.joins import lookup_join
from tillstream.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 8
_SALTS_PER_CORE = 16
_PASSES_ORDERED_BY_NAME = 2

# Spark estimates a node id table from its file size, but broadcasting it takes ten times as much
# memory, in every pass.
_MAX_BROADCAST_EDGES = 10_000


def build_group_edges(df: DataFrame, group: str, member: str) -> DataFrame:
    """Build ``source, target`` edges connecting each group's members: one per row, not all pairs.

    Groups are salted to spread a large one across tasks. Each row is linked to the minimum member
    of its salt bucket, and one row per bucket is linked to the minimum of the whole group.
    """
    num_salts = _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted_window = Window.partitionBy(group, "salt").orderBy(member)
    min_member = F.min(member).over(salted_window)
    next_salt = when(row_number().over(salted_window) > 1, col("salt"))
    return (
        df.withColumn("salt", pmod(xxhash64(*df.columns), lit(num_salts)))
        .select(group, member, min_member.alias("target"), next_salt.alias("next_salt"))
        .withColumnRenamed("next_salt", "salt")
        .select(
            col(member).alias("source"), least("target", min_member).alias("target")
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with a ``source, target`` edge to another node.

    Each component is labelled with one of its node ids. In each pass every node merges into the
    neighbour, itself included, with the lowest hash. Rehashing per pass removes a constant fraction
    of the nodes regardless of topology, so even a long chain needs only O(log n) passes
    (randomised contraction: Boegeholz, Brand and Todor, ICDE 2020). The first passes order by node
    id instead, which immediately contracts the star graphs from :func:`build_group_edges`.
    """
    mappings, is_large = [], False
    for pass_no in count():
        edges = _normalize_edges(edges)
        edges, metrics = materialize_with_metrics(
            edges, "component-edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mapping = materialize(_find_min_neighbours(edges, pass_no), "component-merges")
        if metrics["edges"] > _MAX_BROADCAST_EDGES:
            mapping, is_large = mapping.hint("merge"), True
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping), "target", mapping
        )

    components = edges.select(
        col("source").alias("node"), col("target").alias("component")
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    components = materialize(components, "components")
    return components.hint("merge") if is_large else components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("source") != col("target"))
        .select(least("source", "target"), greatest("source", "target"))
        .toDF("source", "target")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = (
            lit(0)
            if pass_no < _PASSES_ORDERED_BY_NAME
            else xxhash64(lit(pass_no), endpoint)
        )
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    return (
        edges.withColumn(
            "lower", least(build_sort_key("source"), build_sort_key("target"))
        )
        .withColumn("node", explode(array("source", "target")))
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        col("node").alias(column), col("component").alias("merged_into")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank as ``node, score`` from ``node`` rows and ``source, target, weight`` edges.

    Teleportation and the scores of dangling nodes are distributed uniformly. The scores sum to 1,
    and each is within the relative ``tolerance`` of its converged value.

    At convergence every node has the same residual: its score minus its incoming contributions.
    The ratio of the largest residual to the smallest bounds the error of every score, which gives
    a provable stopping criterion instead of a fixed iteration count.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transition_weight = (damping * col("weight") / col("leaving")).alias("share")
    links = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", transition_weight
    )
    # Null-weight self-loops retain the nodes that have no incoming edges.
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(None)
    )
    links = materialize(links.union(self_loops), "rank-links")

    scores = nodes.select("node", lit(1.0).alias("score"))
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(scores, links, jump=1 - damping)
        scores, metrics = materialize_with_metrics(
            scores,
            "rank-scores",
            least=F.min("extra"),
            most=F.max("extra"),
            total=F.sum("checked_score"),
        )
        if metrics["total"] is None or metrics["most"] <= metrics["least"] * (
            1 + tolerance
        ):
            score = col("checked_score") / metrics["total"]
            return scores.select("node", score.alias("score"))


def _propagate_scores(scores: DataFrame, links: DataFrame, jump: float) -> DataFrame:
    """Run one iteration. ``checked_score`` is the previous score and ``extra`` is its residual."""
    incoming_score = zeroifnull(F.sum(col("score") * col("share")))
    old_score = F.max(when(col("share").isNull(), col("score")))
    return (
        links.join(scores.select(col("node").alias("source"), "score"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            (incoming_score + jump).alias("score"),
            old_score.alias("checked_score"),
            (old_score - incoming_score).alias("extra"),
        )
    )
