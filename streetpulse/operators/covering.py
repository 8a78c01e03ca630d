"""Select a small subset of points that covers all points within a given radius.

Runs greedy set cover per tile, repeatedly selecting the point that covers the most uncovered
points. Tiles are processed in four phases following a 2x2 colouring, so adjacent tiles never run
concurrently, and each tile reads a margin that includes earlier selections. Points are first
aggregated into small cells, which bounds the work per tile regardless of point density.
"""

import heapq
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, greatest, lit, min_by

from streetpulse.workspace import write_scratch_table

# Lengths are multiples of the coverage radius.
_CELL_SIZE_RATIO = 1 / 32
_TILE_SIZE = 16
_TILE_MARGIN = 3


def select_covering_points(points: DataFrame, radius_m: float) -> DataFrame:
    """Return ``id`` and grid point ``at`` for a subset covering ``points`` within ``radius_m``."""
    coords = [col("at")[axis] for axis in (0, 1)]
    cell = array(*(floor(coord / (_CELL_SIZE_RATIO * radius_m)) for coord in coords))
    cells = points.groupBy(cell.alias("cell")).agg(
        F.min("id").alias("id"),
        min_by(array(*coords), "id").alias("at"),
        array(*map(F.min, coords)).alias("low"),
        array(*map(F.max, coords)).alias("high"),
        count("*").alias("points"),
    )
    cells = write_scratch_table(cells.drop("cell"))

    def cover_tile(tile_cells: pa.Table) -> pa.Table:
        ordered = tile_cells.sort_by("id").combine_chunks()
        return ordered.select(["id"]).take(
            pa.array(_select_greedy_cover(ordered, radius_m), pa.int64())
        )

    selected = points.sparkSession.createDataFrame([], cells.select("id").schema)
    tile_coords = [coord / (_TILE_SIZE * radius_m) for coord in coords]
    for phase in product((0, 1), repeat=2):
        # Find the nearest tile active in this phase, and the cell's distance outside it.
        tile = [
            2 * floor((pos - parity + 0.5) / 2) + parity
            for pos, parity in zip(tile_coords, phase)
        ]
        distance = (
            greatest(*(F.abs(pos - low - 0.5) for pos, low in zip(tile_coords, tile)))
            - 0.5
        )
        candidates = cells.filter(distance <= _TILE_MARGIN / _TILE_SIZE)
        candidates = candidates.withColumns(
            {"tile": array(*tile), "is_own": distance <= 0}
        )
        flagged = candidates.join(
            selected.withColumn("is_chosen", lit(True)), "id", "left"
        )
        selected = selected.union(
            write_scratch_table(
                flagged.groupBy("tile").applyInArrow(cover_tile, selected.schema)
            )
        )
    return cells.join(selected, "id").select("id", "at")


def _select_greedy_cover(cells: pa.Table, radius_m: float) -> list[int]:
    """Run greedy set cover and return the indices of selections that cover cells inside the tile.

    Ties are broken by the lowest index.
    """
    positions, bbox_min, bbox_max = (
        cells[name].chunk(0).flatten().to_numpy().reshape(-1, 2)
        for name in ("at", "low", "high")
    )
    in_tile = cells["is_own"].to_numpy()
    uncovered = cells["points"].to_numpy().copy()
    squares = (positions // radius_m).astype(int).tolist()
    grid = defaultdict(list)
    for index, square in enumerate(squares):
        grid[tuple(square)].append(index)
    neighbours = {}
    for x, y in grid:
        adjacent = product(range(x - 1, x + 2), range(y - 1, y + 2))
        neighbours[x, y] = np.concatenate(
            [grid[square] for square in adjacent if square in grid]
        )

    def find_covered_cells(index: int) -> np.ndarray:
        nearby = neighbours[tuple(squares[index])]
        max_deltas = np.maximum(
            positions[index] - bbox_min[nearby], bbox_max[nearby] - positions[index]
        )
        return nearby[np.sqrt((max_deltas**2).sum(axis=1)) <= radius_m]

    for index in np.flatnonzero(cells["is_chosen"].is_valid()):
        uncovered[find_covered_cells(index)] = 0
    # Lazy greedy: gains never increase, so a stale gain only needs recomputing when it is popped.
    heap = [(-np.inf, index) for index in range(len(cells))]
    selected = []
    while heap:
        priority, index = heapq.heappop(heap)
        covered = find_covered_cells(index)
        if (gain := uncovered[covered].sum()) == -priority:
            if uncovered[covered[in_tile[covered]]].any():
                selected.append(index)
            uncovered[covered] = 0
        elif gain:
            heapq.heappush(heap, (-gain, index))
    return selected
