"""Find the shortest detour around each closed link in a road-like network.

Most detours are short, so a bidirectional search first runs within the bounded block (graph
partition) that contains the link. If it reaches the block boundary, it falls back to a distributed
search over the surrounding links, expanding the radius until the result is known to be exact.
"""

import heapq
from collections import defaultdict
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, pmod, substring_index

from streetpulse.operators.proximity import Within
from streetpulse.operators.shortest_paths import distances_to_sources
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.operators.spaces import GRID
from streetpulse.operators.unions import union_all
from streetpulse.settings import ROWS_PER_KEY
from streetpulse.workspace import write_scratch_table

# Number of salt buckets used to spread each block's periods across tasks.
_NUM_SALT_BUCKETS = 8
_INITIAL_RADIUS_M = 500.0
_DETOUR_ARROW_SCHEMA = pa.schema(
    {
        "period": pa.int64(),
        "link": pa.string(),
        "detour": pa.float64(),
        "is_certain": pa.bool_(),
    }
)


def find_detours(links: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the ``detour`` length per ``period`` and closed ``link``, or null if no path exists.

    ``links`` has a unique ``link``, end nodes ``src`` and ``dst`` with grid points ``src_at`` and
    ``dst_at``, a ``length`` that applies in both directions, and a ``locality`` sort key that keeps
    nearby links together. ``closures`` must have no duplicates. Both should be materialised.
    """
    detours = write_scratch_table(_search_in_blocks(links, closures))
    results, radius_m = [detours], _INITIAL_RADIUS_M
    while not (
        unresolved := detours.filter("NOT is_certain").select("period", "link")
    ).isEmpty():
        detours = write_scratch_table(
            _search_within_radius(links, closures, unresolved, radius_m)
        )
        results.append(detours)
        radius_m *= 4
    return union_all(results).filter("is_certain").drop("is_certain")


def _search_in_blocks(links: DataFrame, closures: DataFrame) -> DataFrame:
    num_blocks = links.count() // ROWS_PER_KEY.of(links.sparkSession) + 1
    partitioned = links.repartitionByRange(num_blocks, "locality", "link")
    blocks = write_scratch_table(
        partitioned.selectExpr(
            "spark_partition_id() AS block", "link", "src", "dst", "length"
        )
    )
    out_edges = blocks.selectExpr(
        "block", "link", "length", "stack(2, src, dst, dst, src) AS (node, to)"
    )
    block_range = {"first_block": F.min("block"), "last_block": F.max("block")}
    out_edges = SkewAwareGroups(out_edges, ["node"]).with_totals(out_edges, block_range)

    closed = closures.join(blocks, "link").withColumn(
        "lot", pmod("period", _NUM_SALT_BUCKETS)
    )
    replicated = out_edges.join(
        write_scratch_table(closed.select("block", "lot").distinct()), "block"
    )
    cogrouped = (
        write_scratch_table(closed)
        .groupBy("block", "lot")
        .cogroup(replicated.groupBy("block", "lot"))
    )
    return cogrouped.applyInArrow(
        _search_block, "period long, link string, detour double, is_certain boolean"
    )


def _search_block(closed: pa.Table, exits: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    boundary = set()
    closed_by_period = defaultdict(set)
    for edge in exits.to_pylist():
        adjacency[edge["node"]].append((edge["link"], edge["to"], edge["length"]))
        if edge["first_block"] != edge["last_block"]:
            boundary.add(edge["node"])
    closures = closed.to_pylist()
    for row in closures:
        closed_by_period[row["period"]].add(row["link"])
    for row in closures:
        length = _bidirectional_dijkstra(
            adjacency,
            boundary,
            closed_by_period[row["period"]],
            (row["src"], row["dst"]),
        )
        row.update(
            detour=None if length == inf else length, is_certain=length is not None
        )
    return pa.Table.from_pylist(closures, _DETOUR_ARROW_SCHEMA)


def _bidirectional_dijkstra(
    adjacency: dict, boundary: set, closed: set, endpoints: tuple[str, str]
) -> float | None:
    """Return the shortest distance between ``endpoints``, or None if a boundary node is expanded.

    Each step expands the side that has discovered fewer nodes, so the cost of exploring a dead end
    is bounded by its size. Returns ``inf`` if no path exists.
    """
    distances = [{end: 0.0} for end in endpoints]
    heaps = [[(0.0, end)] for end in endpoints]
    shortest = 0.0 if endpoints[0] == endpoints[1] else inf
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] < shortest:
        side = len(distances[1]) < len(distances[0])
        distance, node = heapq.heappop(heaps[side])
        if node in boundary:
            return None
        for link, neighbour, length in adjacency[node]:
            if link not in closed and distance + length < distances[side].get(
                neighbour, inf
            ):
                distances[side][neighbour] = distance + length
                shortest = min(
                    shortest,
                    distance + length + distances[not side].get(neighbour, inf),
                )
                heapq.heappush(heaps[side], (distance + length, neighbour))
    return shortest


def _search_within_radius(
    links: DataFrame, closures: DataFrame, unresolved: DataFrame, radius_m: float
) -> DataFrame:
    """Run a distributed search from each endpoint of the ``unresolved`` closures.

    Each search uses its own copy of the open links within ``radius_m``. No link is much shorter
    than the straight line between its endpoints, so any path of up to 90% of the radius stays
    inside the search area.
    """
    both_directions = (
        "stack(2, src, src_at, dst, dst, dst_at, src) AS (origin, at, goal)"
    )
    origins = write_scratch_table(
        unresolved.join(links, "link").selectExpr(
            "period", "link AS closed", both_directions
        )
    )
    endpoints = links.selectExpr(
        "* EXCEPT (src_at, dst_at)", "explode(array(src_at, dst_at)) AS to"
    )
    nearby_links = Within(radius_m, GRID).pairs(
        origins.select("period", "origin", "at").distinct(), endpoints
    )

    def qualify_node(column: str, alias: str) -> str:
        return f"concat_ws(' ', period, origin, {column}) AS {alias}"

    network = nearby_links.join(closures, ["period", "link"], "left_anti").selectExpr(
        qualify_node("src", "src"),
        qualify_node("dst", "dst"),
        "length",
        "struct(period, origin, locality) AS locality",
    )
    sources = origins.selectExpr(qualify_node("origin", "node")).distinct()
    distances = distances_to_sources(write_scratch_table(network.distinct()), sources)
    search_id = substring_index("node", " ", 2).alias("search")
    max_distances = distances.groupBy(search_id).agg(
        F.max("distance").alias("farthest")
    )
    targets = origins.selectExpr(
        "period", "closed AS link", qualify_node("goal", "node")
    ).select("*", search_id)
    results = targets.join(distances, "node", "left").join(
        max_distances, "search", "left"
    )
    is_certain = coalesce("distance", "farthest", lit(0.0)) <= 0.9 * radius_m
    return results.groupBy("period", "link").agg(
        F.min("distance").alias("detour"), bool_or(is_certain).alias("is_certain")
    )
