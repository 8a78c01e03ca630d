"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, collect_set, count, min_by

from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.settings import ROWS_PER_KEY
from streetpulse.workspace import materialise, write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges ``src`` to ``dst``.

    A component is labelled with an arbitrary one of its nodes. In each iteration, tasks contract
    bounded chunks of edges to one root per local component. When a node gets different roots in
    different chunks, edges between those roots form the next, smaller graph. Roots are selected by
    a hash that is reseeded every iteration, so even a long chain shrinks by a constant factor each
    time. If node ids sort by location, neighbours share a chunk and two or three iterations are
    enough. The final iteration runs once the edges fit in a single chunk.

    ``edges`` is read several times, so it should be materialised.
    """
    mappings = []
    chunk_rows = ROWS_PER_KEY.of(edges.sparkSession)
    while edges.count() > chunk_rows:
        contracted = _contract_local_components(
            edges.repartitionByRange("dst", "src"), len(mappings)
        )
        roots = write_scratch_table(_select_best_roots(contracted))
        mappings.append(roots.select("node", "component"))
        root_edges = roots.selectExpr("explode(others) AS src", "component AS dst")
        edges = write_scratch_table(root_edges.distinct())
    final_roots = _contract_local_components(edges.coalesce(1), len(mappings))
    mappings.append(
        write_scratch_table(final_roots.selectExpr("node", "root AS component"))
    )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = labels.selectExpr("node AS component", "component AS merged")
        joined = SkewAwareGroups(mapping, ["component"]).join(mapping, merged)
        relabelled = joined.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
        labels = write_scratch_table(relabelled)
    return labels


def with_networks(lines: DataFrame) -> DataFrame:
    """Group lines with ``id``, end nodes ``src`` and ``dst``, and ``length_m`` into networks.

    Adds each line's ``network_id`` (the network's smallest ``id``), ``network_lines`` and
    ``network_length_m``.
    """
    lines = materialise(lines)
    labels = connected_components(lines).withColumnRenamed("node", "src")
    labelled = materialise(lines.join(labels, "src"))
    totals = {
        "network_id": F.min("id"),
        "network_lines": count("*"),
        "network_length_m": F.sum("length_m"),
    }
    return (
        SkewAwareGroups(labelled, ["component"])
        .with_totals(labelled, totals)
        .drop("component")
    )


def factorize_nodes(
    columns: Sequence[pa.ChunkedArray],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode ``columns`` together; return the distinct nodes and per-column indices."""
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode()
    split_offsets = np.cumsum([len(column) for column in columns[:-1]])
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), split_offsets)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src`` to ``dst``."""
    parent = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``root`` within each chunk, along with that root's hash (``draw``)."""
    node_type = edges.schema["src"].dataType.simpleString()
    # Sort to make the chunks deterministic, so a retried task produces the same roots.
    hashed_edges = (
        edges.select("src", "dst")
        .sortWithinPartitions("dst", "src")
        .selectExpr(
            "*",
            f"xxhash64(src, {seed}) AS src_draw",
            f"xxhash64(dst, {seed}) AS dst_draw",
        )
    )
    return hashed_edges.mapInArrow(
        partial(_contract_chunks, chunk_rows=ROWS_PER_KEY.of(edges.sparkSession)),
        f"node {node_type}, root {node_type}, draw bigint",
    )


def _select_best_roots(contracted: DataFrame) -> DataFrame:
    """Select each node's lowest-hash root and collect the ``others`` (at most one per chunk)."""
    return (
        contracted.groupBy("node")
        .agg(
            min_by("root", "draw").alias("component"),
            collect_set("root").alias("others"),
        )
        .withColumn("others", array_remove("others", col("component")))
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= chunk_rows:
            yield _contract_chunk(buffer[:chunk_rows])
            buffer = buffer[chunk_rows:]
    if buffer:
        yield _contract_chunk(buffer)


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to its root, the lowest-hash node in its local component."""
    nodes, (src, dst) = factorize_nodes([edges["src"], edges["dst"]])
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[src], hashes[dst] = (
        edges["src_draw"].to_numpy(),
        edges["dst_draw"].to_numpy(),
    )
    hash_order = np.argsort(hashes)
    rank = np.argsort(hash_order)
    root = hash_order[find_component_roots(len(nodes), rank[src], rank[dst])[rank]]
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "draw": hashes[root]}
    )
