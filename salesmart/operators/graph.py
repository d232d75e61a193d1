"""Connected components and PageRank over an edge list with the columns ``src`` and ``dst``."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators import flows
from salesmart.operators.grouping import get_rows_per_task
from salesmart.operators.joins import SALT_BUCKETS_PER_PARTITION, join_lookup
from salesmart.operators.stars import as_stars
from salesmart.session import create_local_dataframe
from salesmart.workspace import materialize

EDGES_PER_TASK = 1_000_000
ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def connected_components(
    edges: DataFrame,
    sort_key: Callable[[str], Sequence[Column]] = lambda node_col: [F.col(node_col)],
) -> DataFrame:
    """Return ``node``, ``component`` and ``component_size`` for each node of an undirected graph.

    Each component is labelled with its first node according to ``sort_key``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash until no edges remain. The graph never grows, and the number of
    passes is logarithmic even for a long chain. Before each pass, every task converts its local
    edges into star graphs, which contract in a single step.
    """
    leader_mappings = []
    remaining_edges = materialize(edges.select("src", "dst").dropna())
    while not leader_mappings or not remaining_edges.isEmpty():
        star_edges = materialize(
            _shorten_paths(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(
            materialize(_choose_leaders(star_edges, seed=len(leader_mappings)))
        )
        remaining_edges = materialize(_contract_edges(star_edges, leader_mappings[-1]))

    members = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = members.toDF("leader", "_final")
        members = mapping.join(final_leaders, "leader", "left").select(
            "node", F.coalesce("_final", "leader").alias("leader")
        )
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min_by("node", F.struct(*sort_key("node"))).alias("component"),
        F.count("*").alias("component_size"),
    )
    return join_lookup(members, components, ["leader"]).drop("leader")


def _shorten_paths(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    return edges.withColumns(hash_cols).mapInArrow(
        partial(as_stars, EDGES_PER_TASK), edges.schema
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.min(F.least(build_priority("src"), build_priority("dst")))["node"].alias(
                "leader"
            )
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    leader_cols = ("src_leader", "dst_leader")
    return (
        edges.filter(F.col("src_leader") != F.col("dst_leader"))
        .select(
            F.least(*leader_cols).alias("src"), F.greatest(*leader_cols).alias("dst")
        )
        .distinct()
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``degree`` and PageRank ``score`` for a weighted undirected graph.

    Each edge must appear once, with a ``weight``. Scores start uniform and always sum to 1.

    The directed edges are partitioned once into blocks of bounded size, with those of high-degree
    nodes split across several blocks. Each iteration then shuffles only the aggregated
    contributions between blocks.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst", "weight"))
    # Iterate on numeric IDs, which are much cheaper to hash and shuffle than node names.
    nodes = materialize(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    node_count, arc_count = nodes.agg(F.count("*"), F.sum("degree")).first()
    base_score = uniform_score = 1.0 / max(node_count, 1)
    if iterations < 1 or not node_count:
        return nodes.select("node", "degree", F.lit(uniform_score).alias("score"))

    num_blocks = max(
        math.ceil(arc_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    replica_count = F.ceil(
        F.col("degree") * (SALT_BUCKETS_PER_PARTITION * num_blocks / arc_count)
    )
    nodes_with_replicas = nodes.withColumn(
        "copies", F.least(replica_count, F.lit(num_blocks))
    )
    blocks = materialize(
        _build_edge_blocks(edges, nodes_with_replicas, num_blocks, damping)
    )

    messages = create_local_dataframe(
        spark, [], StructType.fromDDL(flows.MESSAGE_SCHEMA)
    )
    for iteration in range(1, iterations + 1):
        cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
        propagate_scores = partial(flows.passed_on, num_blocks, base_score)
        messages = cogrouped.applyInArrow(propagate_scores, flows.MESSAGE_SCHEMA)
        base_score = (1 - damping) * uniform_score
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            messages = materialize(messages)
    contributions = messages.groupBy("block").applyInArrow(
        flows.received, flows.RECEIVED_SCHEMA
    )
    primary_replicas = contributions.filter(F.col("id") % num_blocks == F.col("block"))
    score = base_score + F.col("sum")
    return nodes.join(primary_replicas, "id").select(
        "node", "degree", score.alias("score")
    )


def _build_edge_blocks(
    edges: DataFrame, nodes: DataFrame, num_blocks: int, damping: float
) -> DataFrame:
    node_attributes = nodes.select("node", F.struct("id", "copies", "strength"))
    for endpoint in ("src", "dst"):
        edges = join_lookup(edges, node_attributes.toDF(endpoint, "_node"), [endpoint])
        edges = edges.withColumn(endpoint, F.col("_node")).drop("_node")
    replica_index = F.pmod(F.xxhash64("dst.id"), F.col("src.copies"))
    return (
        symmetrize_edges(edges)
        .select(
            ((F.col("src.id") + replica_index) % num_blocks).alias("block"),
            F.col("src.id").alias("source"),
            F.col("dst.id").alias("target"),
            "dst.copies",
            (F.col("weight") / F.col("src.strength") * damping).alias("share"),
        )
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(flows.as_block, flows.BLOCK_SCHEMA)
    )
