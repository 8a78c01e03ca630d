"""Multi-source shortest paths for road-like networks."""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from streetpulse.operators.components import factorize_nodes
from streetpulse.settings import ROWS_PER_KEY
from streetpulse.workspace import write_scratch_table


def distances_to_sources(links: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``distance`` to the nearest source, null if none is reachable.

    ``links`` is a materialised, undirected edge list with ``src``, ``dst``, ``length`` and a
    ``locality`` key that sorts nearby links together. ``sources_df`` has distinct ``node`` values.

    Links are range-partitioned into blocks of roughly equal, bounded size, which cover less area
    where the network is dense. Each iteration runs Dijkstra's algorithm in the blocks with updated
    distances, then propagates the distances of nodes shared between blocks. The number of
    iterations scales with the number of blocks on a path, not the number of links.
    """
    node_type = links.schema["src"].dataType.simpleString()
    block_count = links.count() // ROWS_PER_KEY.of(links.sparkSession) + 1
    blocks_df = write_scratch_table(
        links.repartitionByRange(
            block_count, "locality", "src", "dst", "length"
        ).select(
            spark_partition_id().cast("bigint").alias("block"), "src", "dst", "length"
        )
    )
    members_df = blocks_df.selectExpr(
        "block", "explode(array(src, dst)) AS node"
    ).distinct()
    state_df = write_scratch_table(
        members_df.join(
            sources_df.selectExpr("node", "0D AS distance"), "node", "left"
        ).selectExpr("block", "node", "distance", "distance IS NOT NULL AS is_news")
    )
    min_distance = F.min("distance").over(Window.partitionBy("node"))
    while not (updated_df := state_df.filter("is_news")).isEmpty():
        active_blocks_df = updated_df.select("block").distinct()
        relaxed_df = (
            blocks_df.join(active_blocks_df, "block", "left_semi")
            .groupBy("block")
            .cogroup(
                state_df.join(active_blocks_df, "block", "left_semi").groupBy("block")
            )
            .applyInArrow(
                _relax_block, f"block bigint, node {node_type}, distance double"
            )
        )
        inactive_df = state_df.join(active_blocks_df, "block", "left_anti").drop(
            "is_news"
        )
        state_df = write_scratch_table(
            relaxed_df.unionByName(inactive_df).withColumns(
                {
                    "distance": min_distance,
                    "is_news": ~min_distance.eqNullSafe(col("distance")),
                }
            )
        )
    return state_df.select("node", "distance").distinct()


def _relax_block(links: pa.Table, members: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one block, seeded with all currently known distances."""
    nodes, (member_idx, src, dst) = factorize_nodes(
        [members["node"], links["src"], links["dst"]]
    )
    adjacency = [[] for _ in range(len(nodes))]
    for u, v, length in zip(src.tolist(), dst.tolist(), links["length"].to_pylist()):
        adjacency[u].append((v, length))
        adjacency[v].append((u, length))

    initial_distances = zip(members["distance"].to_pylist(), member_idx.tolist())
    frontier = sorted(
        (distance, node) for distance, node in initial_distances if distance is not None
    )
    settled = {}
    while frontier:
        distance, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = distance
            for neighbour, length in adjacency[node]:
                if neighbour not in settled:
                    heapq.heappush(frontier, (distance + length, neighbour))

    distances = pa.array(
        [settled.get(node) for node in member_idx.tolist()], pa.float64()
    )
    return members.select(["block", "node"]).append_column("distance", distances)
