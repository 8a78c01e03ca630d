"""Match sites that have a surplus (sources) with nearby sites that have a deficit (sinks)."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, rint, xxhash64

from streetpulse.operators.proximity import Within
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.operators.spaces import GLOBE
from streetpulse.operators.unions import union_all
from streetpulse.settings import SITES_PER_BLOCK
from streetpulse.workspace import write_scratch_table

_TILE_SIZE_FACTOR = 16

# At least one of four diagonal tile shifts keeps a site clear of the tile boundaries on all axes.
_NUM_TILE_SHIFTS = 4


def match_balances(
    sites_df: DataFrame, max_distance_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Compute moves from sources to sinks until no such pair remains within ``max_distance_m``.

    Each site has an ``id``, a globe position ``at``, an integer ``balance`` and a positive
    ``appeal``. Sites are only paired if they match on the ``same`` columns. The result has those
    columns, ``from_id``, ``to_id``, ``amount`` and ``distance_m``. Short moves between high-appeal
    sites come first. Every move zeroes at least one balance, so there are fewer moves than sites.

    Each iteration matches within tiles, splitting hot tiles into blocks of bounded size. A site
    is finished when its balance is zero or its block contained every site within its radius. The
    remaining sites go to the next iteration, with shifted tiles and rehashed blocks.
    """
    radius = GLOBE.gap_for(max_distance_m)
    columns = [*same, "id", "at", "balance", "appeal"]
    pending_df = write_scratch_table(
        sites_df.filter("balance <> 0 AND at IS NOT NULL").select(*columns)
    )
    move_dfs = []
    for iteration in count():
        result_df = write_scratch_table(
            _match_in_tiles(pending_df, radius, same, iteration)
        )
        move_dfs.append(result_df.filter("to_id IS NOT NULL"))
        pending_df = result_df.filter("to_id IS NULL AND NOT saw_all").select(*columns)
        if iteration + 1 >= _NUM_TILE_SHIFTS and _has_both_signs(pending_df):
            pending_df = write_scratch_table(
                _filter_matchable_sites(pending_df, Within(max_distance_m, GLOBE, same))
            )
        if not _has_both_signs(pending_df):
            break
    return union_all(move_dfs).select(
        *same,
        col("id").alias("from_id"),
        "to_id",
        col("balance").alias("amount"),
        GLOBE.metres(col("gap")).alias("distance_m"),
    )


def _match_in_tiles(
    sites_df: DataFrame, radius: float, same: Sequence[str], iteration: int
) -> DataFrame:
    """Return one row per move, plus a row with null ``to_id`` per site with a remaining balance."""
    shift = iteration % _NUM_TILE_SHIFTS / _NUM_TILE_SHIFTS
    margin = 1 / _TILE_SIZE_FACTOR
    tile_coords = [
        col("at")[i] / (radius * _TILE_SIZE_FACTOR) + shift for i in GLOBE.axes
    ]
    boundary_distance = least(*(F.abs(coord - rint(coord)) for coord in tile_coords))
    tiled_df = sites_df.withColumn(
        "tile", xxhash64(*(floor(coord) for coord in tile_coords))
    )
    tiles = SkewAwareGroups(
        tiled_df, [*same, "tile"], SITES_PER_BLOCK.of(sites_df.sparkSession)
    )
    blocks_df = tiles.with_shard(tiled_df, seed=iteration).withColumn(
        "saw_all", (col("shard") == 0) & (boundary_distance > margin)
    )
    schema = blocks_df.selectExpr("*", "id AS to_id", "0D AS gap").schema.toNullable()

    def match(block: pa.Table) -> pa.Table:
        return _match_block(block, radius)

    return blocks_df.groupBy(*same, "tile", "shard").applyInArrow(match, schema)


def _has_both_signs(sites_df: DataFrame) -> bool:
    return bool(sites_df.selectExpr("min(balance) < 0 AND max(balance) > 0").first()[0])


def _filter_matchable_sites(sites_df: DataFrame, search: Within) -> DataFrame:
    candidates_df = sites_df.selectExpr(
        *search.same, "at AS to", "balance > 0 AS gives"
    )
    return (
        search.kinds(sites_df, candidates_df, "gives")
        .filter("gives <> (balance > 0)")
        .drop("gives")
    )


def _match_block(block: pa.Table, radius: float) -> pa.Table:
    block = block.sort_by("id").combine_chunks()
    coords = block["at"].chunk(0).flatten().to_numpy().reshape(len(block), -1)
    balance = block["balance"].to_numpy().copy()
    appeal = block["appeal"].to_numpy()

    sources = np.flatnonzero(balance > 0)
    sinks = np.flatnonzero(balance < 0)
    distance_matrix = np.sqrt(
        sum((axis[sources, None] - axis[sinks]) ** 2 for axis in coords.T)
    )
    rows, columns = np.nonzero(distance_matrix <= radius)
    source_idx = sources[rows]
    sink_idx = sinks[columns]
    distances = distance_matrix[rows, columns]
    order = np.argsort(
        distances / np.sqrt(appeal[source_idx] * appeal[sink_idx]), kind="stable"
    )
    transfers = np.array(
        list(_allocate_transfers(balance, source_idx, sink_idx, order)), dtype=np.int64
    )
    pair_idx, amounts = transfers.reshape(-1, 2).T

    residual_idx = np.flatnonzero(balance)
    is_residual = np.arange(len(pair_idx) + len(residual_idx)) >= len(pair_idx)
    result = block.take(np.append(source_idx[pair_idx], residual_idx)).drop_columns(
        "balance"
    )
    to_idx = pa.array(np.append(sink_idx[pair_idx], residual_idx), mask=is_residual)
    return (
        result.append_column(
            "balance", pa.array(np.append(amounts, balance[residual_idx]))
        )
        .append_column("to_id", block["id"].take(to_idx))
        .append_column(
            "gap", pa.array(np.append(distances[pair_idx], np.zeros(len(residual_idx))))
        )
    )


def _allocate_transfers(
    balance: np.ndarray, source_idx: np.ndarray, sink_idx: np.ndarray, order: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield each transfer's pair index and amount in ``order``, updating ``balance`` in place."""
    for chunk in np.array_split(order, len(order) // 256 + 1):
        for pair in chunk[
            (balance[source_idx[chunk]] > 0) & (balance[sink_idx[chunk]] < 0)
        ]:
            amount = min(balance[source_idx[pair]], -balance[sink_idx[pair]])
            if amount:
                balance[source_idx[pair]] -= amount
                balance[sink_idx[pair]] += amount
                yield pair, amount
