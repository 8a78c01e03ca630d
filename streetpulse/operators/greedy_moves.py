"""Greedy matching of sites in strict cost order, with results independent of partitioning.

All pairs of a source (positive balance) and a sink (negative balance) within the search radius are
sorted by cost, source and sink. Each pair in turn moves as much as both remaining balances allow.
Sites only interact within a *region*, a connected component of occupied grid cells, so a region
that fits in one block is solved by a single task.

Larger regions are solved iteratively. A pair that is the best remaining one for both of its sites
is always safe to apply. In addition, a block of the sites with the cheapest pairs is matched locally
for as long as no external site could affect the result, which shortens long dependency chains.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from streetpulse.operators.components import connected_components
from streetpulse.operators.ranking import top_n_per_group
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.operators.spaces import GLOBE
from streetpulse.operators.unions import union_all
from streetpulse.settings import SITES_PER_BLOCK
from streetpulse.workspace import write_scratch_table

_PAIR_SORT_COLUMNS = ["cost", "from_id", "to_id"]
_PAIR_FIELDS = "cost double, from_id string, to_id string, amount bigint, gap double"


def compute_greedy_moves(
    sites_df: DataFrame, max_distance_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return each move's ``same`` columns, ``from_id``, ``to_id``, ``amount`` and ``distance_m``.

    Each site has a string ``id``, a globe position ``at``, an integer ``balance`` (positive for a
    surplus) and a positive ``appeal``. Sites can be paired if they match on ``same`` and are within
    ``max_distance_m``. A pair's cost is its distance divided by the geometric mean of its appeals.
    """
    radius = GLOBE.gap_for(max_distance_m)
    block_size = SITES_PER_BLOCK.of(sites_df.sparkSession)
    valid_df = sites_df.filter("balance <> 0 AND at IS NOT NULL")
    valid_df = write_scratch_table(
        valid_df.select(*same, "id", "at", "balance", "appeal")
    )
    pending_df = write_scratch_table(_with_regions(valid_df, radius, same))
    move_dfs = []
    while (regions := SkewAwareGroups(pending_df, ["region"], block_size)).hot_count:
        sharded_df = regions.with_shard(pending_df)
        move_dfs.append(_match_within_regions(sharded_df.filter("shard = 0"), radius))
        hot_df = sharded_df.filter("shard > 0").drop("shard")
        hot_df = write_scratch_table(
            hot_df.join(_find_best_pairs(hot_df, radius, block_size), ["region", "id"])
        )
        move_dfs.append(
            write_scratch_table(_find_safe_moves(hot_df, radius, block_size))
        )
        pending_df = write_scratch_table(
            _apply_moves(hot_df.drop("best"), move_dfs[-1])
        )
    return union_all([*move_dfs, _match_within_regions(pending_df, radius)]).select(
        *(f"region.{name}" for name in same),
        "from_id",
        "to_id",
        "amount",
        GLOBE.metres(col("gap")).alias("distance_m"),
    )


def _with_regions(sites_df: DataFrame, radius: float, same: Sequence[str]) -> DataFrame:
    """Assign each site a ``region``. Sites within ``radius`` lie in cubes that share a corner."""
    cube = transform("at", lambda coord: floor(coord / (radius + 1)))
    corners = (
        xxhash64(
            array(*(col("cube")[axis] + (corner >> axis & 1) for axis in GLOBE.axes))
        )
        for corner in range(8)
    )
    cubes_df = sites_df.select(cube.alias("cube")).distinct()
    links_df = cubes_df.select(
        xxhash64("cube").alias("src"), explode(array(*corners)).alias("dst")
    )
    indexed_df = sites_df.withColumn("node", xxhash64(cube))
    labelled_df = SkewAwareGroups(indexed_df, ["node"]).join(
        indexed_df, connected_components(write_scratch_table(links_df))
    )
    region = struct(*same, "component").alias("region")
    return labelled_df.select(region, "id", "at", "balance", "appeal")


def _find_safe_moves(sites_df: DataFrame, radius: float, block_size: int) -> DataFrame:
    """Return mutually ``best`` pairs, plus the moves resolvable within the top-ranked block."""
    mutual_df = (
        sites_df.groupBy("region", "best")
        .count()
        .filter("count = 2")
        .select("region", "best.*")
    )
    flagged_df = sites_df.withColumn("gives", col("balance") > 0)
    top_df = top_n_per_group(flagged_df, ["region", "gives"], ["best"], block_size // 2)
    ranks_df = top_df.select("region", "id", "place")
    ranked_df = write_scratch_table(
        flagged_df.join(ranks_df, ["region", "id"], "left").drop("best")
    )
    # Pair the block's sources only with external sinks, and its sinks only with external sources.
    cross_block_df = ranked_df.withColumn(
        "region", expr("struct(region, gives = (place IS NULL) AS side)")
    )
    external_df = _find_best_pairs(cross_block_df, radius, block_size).selectExpr(
        "region.region", "id", "best AS outside"
    )
    block_df = ranked_df.filter("place IS NOT NULL").join(
        external_df, ["region", "id"], "left"
    )
    return mutual_df.unionByName(_match_within_regions(block_df, radius)).distinct()


def _apply_moves(sites_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    deltas_df = moves_df.selectExpr(
        "region", "stack(2, from_id, -amount, to_id, amount) AS (id, change)"
    )
    net_deltas_df = deltas_df.groupBy("region", "id").agg(
        F.sum("change").alias("change")
    )
    balance = col("balance") + zeroifnull("change")
    updated_df = sites_df.join(net_deltas_df, ["region", "id"], "left").withColumn(
        "balance", balance
    )
    return updated_df.filter("balance <> 0").drop("change")


def _find_best_pairs(sites_df: DataFrame, radius: float, block_size: int) -> DataFrame:
    """Find each site's ``best`` pair, if any, by comparing source and sink buckets in each cell."""
    cell_size = 2 * radius
    cell_keys = ["region", "_cell"]
    sites_df = sites_df.select("region", "id", "at", "balance", "appeal")
    cell_index = transform("at", lambda coord: floor(coord / cell_size))
    sources_df = sites_df.filter("balance > 0").withColumn("_cell", cell_index)
    sinks_df = sites_df.filter("balance < 0").withColumn("to", col("at"))
    indexed_df = sources_df.unionByName(
        GLOBE.cover(sinks_df, cell_size, radius + 0.001).drop("to")
    )
    sides = {"giving": "balance > 0", "taking": "balance < 0"}
    bucket_counts = (
        expr(f"ceil(count_if({predicate}) / {block_size // 2}) AS {side}")
        for side, predicate in sides.items()
    )
    cells_df = write_scratch_table(
        indexed_df.groupBy(cell_keys).agg(*bucket_counts).filter("giving * taking > 0")
    )
    bucketed_df = indexed_df.join(cells_df, cell_keys)
    for side, predicate in sides.items():
        bucket_ids = f"if({predicate}, array(pmod(xxhash64(id), {side})), sequence(0L, {side} - 1))"
        bucketed_df = bucketed_df.withColumn(side, explode(expr(bucket_ids)))

    def find_best_in_block(block: pa.Table) -> pa.Table:
        pairs = _CandidatePairs(block, radius)
        first_occurrences = [
            np.unique(endpoint, return_index=True)
            for endpoint in (pairs.giver, pairs.taker)
        ]
        site_idx, pair_idx = map(np.concatenate, zip(*first_occurrences))
        amounts = np.minimum(
            pairs.balance[pairs.giver[pair_idx]], -pairs.balance[pairs.taker[pair_idx]]
        )
        return pairs.rows(pair_idx, amounts).append_column(
            "id", pairs.sites["id"].take(site_idx)
        )

    candidates_df = bucketed_df.groupBy(*cell_keys, *sides).applyInArrow(
        find_best_in_block, f"{_pair_schema(sites_df)}, id string"
    )
    best_pair = struct(*candidates_df.drop("region", "id").columns).alias("best")
    return top_n_per_group(
        candidates_df, ["region", "id"], _PAIR_SORT_COLUMNS, 1
    ).select("region", "id", best_pair)


def _match_within_regions(sites_df: DataFrame, radius: float) -> DataFrame:
    def match_region(region: pa.Table) -> pa.Table:
        return _CandidatePairs(region, radius).play()

    return sites_df.groupBy("region").applyInArrow(match_region, _pair_schema(sites_df))


def _pair_schema(sites_df: DataFrame) -> str:
    return f"region {sites_df.schema['region'].dataType.simpleString()}, {_PAIR_FIELDS}"


class _CandidatePairs:
    """A block's source (``giver``) and sink (``taker``) pairs within the radius, sorted by cost."""

    def __init__(self, sites: pa.Table, radius: float) -> None:
        self.sites = sites.sort_by("id").combine_chunks()
        self.balance, appeal = (
            self.sites[name].to_numpy() for name in ("balance", "appeal")
        )
        coords = self.sites["at"].chunk(0).flatten().to_numpy().reshape(len(sites), -1)
        sources = np.flatnonzero(self.balance > 0)
        sinks = np.flatnonzero(self.balance < 0)
        distance_matrix = np.sqrt(
            sum((axis[sources, None] - axis[sinks]) ** 2 for axis in coords.T)
        )
        rows, columns = np.nonzero(distance_matrix <= radius)
        source_idx = sources[rows]
        sink_idx = sinks[columns]
        distances = distance_matrix[rows, columns]
        costs = distances / np.sqrt(appeal[source_idx] * appeal[sink_idx])
        order = np.argsort(costs, kind="stable")
        self.giver, self.taker, self._gap, self._cost = (
            values[order] for values in (source_idx, sink_idx, distances, costs)
        )

    def rows(self, pair_idx: np.ndarray, amounts: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "region": self.sites["region"].take(self.giver[pair_idx]),
                "cost": self._cost[pair_idx],
                "from_id": self.sites["id"].take(self.giver[pair_idx]),
                "to_id": self.sites["id"].take(self.taker[pair_idx]),
                "amount": amounts,
                "gap": self._gap[pair_idx],
            }
        )

    def play(self) -> pa.Table:
        """Run greedy matching and return the moves that no external site can affect.

        A site's balance becomes uncertain once the sort order passes its best external pair
        (``outside``). The uncertainty propagates to every site it would be matched with afterwards.
        """
        ids = self.sites["id"].to_pylist()
        remaining = abs(self.balance)
        is_uncertain = np.zeros(len(ids), dtype=bool)
        external_pairs = (
            self.sites["outside"].to_pylist()
            if "outside" in self.sites.column_names
            else []
        )
        cutoffs = {
            site: [pair[name] for name in _PAIR_SORT_COLUMNS]
            for site, pair in enumerate(external_pairs)
            if pair
        }
        moves = []
        for chunk in np.array_split(
            np.arange(len(self.giver)), len(self.giver) // 256 + 1
        ):
            chunk_sites = np.stack([self.giver[chunk], self.taker[chunk]])
            for pair in chunk[
                remaining[chunk_sites].all(axis=0)
                & ~is_uncertain[chunk_sites].all(axis=0)
            ]:
                pair_sites = [self.giver[pair], self.taker[pair]]
                if not (
                    amount := min(remaining[pair_sites[0]], remaining[pair_sites[1]])
                ):
                    continue
                sort_key = [self._cost[pair], ids[pair_sites[0]], ids[pair_sites[1]]]
                if any(
                    is_uncertain[site] or sort_key > cutoffs.get(site, sort_key)
                    for site in pair_sites
                ):
                    is_uncertain[pair_sites] = True
                else:
                    remaining[pair_sites] -= amount
                    moves.append((pair, amount))
        return self.rows(*np.array(moves, dtype=np.int64).reshape(-1, 2).T)
