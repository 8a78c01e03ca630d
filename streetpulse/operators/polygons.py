"""Point-in-polygon joins.

Polygons range in size from a street corner to a whole town, so each is indexed on a grid whose
resolution limits it to at most 9 by 9 cells. A point is joined to its cell at every resolution in
use, then tested only against the edges that cross its row of cells.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit, md5, to_json

from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.workspace import write_scratch_table

# Cell sizes in degrees are powers of four, to limit the number of grids. The finest is about 100 m.
_CELL_SIZE = (
    "pow(4, greatest(ceil(log(4, greatest(east - west, north - south) / 8)), -5))"
)

_EDGES = """
    zip_with(outline, array_append(slice(outline, 2, size(outline)), outline[0]),
             (a, b) -> struct(a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2))
"""
_EDGES_IN_ROW = """
    filter(edges, e -> greatest(e.y1, e.y2) >= cell_y * size
                       AND least(e.y1, e.y2) <= cell_y * size + size)
"""

# The even-odd rule: a point is inside if a ray cast east from it crosses an odd number of edges.
_INSIDE = """
    size(filter(edges, e -> (e.y1 > lat) <> (e.y2 > lat)
        AND lon < e.x1 + (e.x2 - e.x1) * try_divide(lat - e.y1, e.y2 - e.y1))) % 2 = 1
"""


def filter_valid_areas(areas_df: DataFrame) -> DataFrame:
    """Keep areas whose ``outline`` has at least three vertices and no null coordinates.

    Adds ``outline_id``, a hash of the outline, so that duplicate outlines are tested only once.
    """
    return areas_df.filter(
        "size(outline) >= 3 AND forall(outline, v -> v.lon IS NOT NULL AND v.lat IS NOT NULL)"
    ).withColumn("outline_id", md5(to_json("outline")))


@dataclass(frozen=True)
class OutlineGrid:
    """A multi-resolution grid index of polygon outlines, built once and reused across joins."""

    cells: DataFrame
    sizes: tuple[float, ...]

    @classmethod
    def of(cls, areas_df: DataFrame) -> Self:
        """Index the distinct outlines from ``filter_valid_areas``. Outlines are implicitly closed.

        An outline matches no points if a coordinate is non-finite or so large that sums overflow.
        """
        parallelism = areas_df.sparkSession.sparkContext.defaultParallelism
        outlines_df = (
            areas_df.select("outline_id", "outline").distinct().repartition(parallelism)
        )
        bounds_df = outlines_df.selectExpr(
            "outline_id",
            f"{_EDGES} AS edges",
            "array_min(outline.lon) AS west",
            "array_max(outline.lon) AS east",
            "array_min(outline.lat) AS south",
            "array_max(outline.lat) AS north",
        )
        cells_df = write_scratch_table(
            bounds_df.filter("east - west + north - south < 1e300")
            .withColumn("size", expr(_CELL_SIZE))
            .selectExpr("*", f"{_explode_cell_range('south', 'north')} AS cell_y")
            .withColumn("edges", expr(_EDGES_IN_ROW))
            .selectExpr("*", f"{_explode_cell_range('west', 'east')} AS cell_x")
        )
        # Safe to collect: a double can represent only a few hundred of these powers of four.
        return cls(cells_df, tuple(cells_df.agg(collect_set("size")).first()[0]))

    def locate(self, points_df: DataFrame) -> DataFrame:
        """Join each point (``lat``, ``lon``) to the ``outline_id`` of every polygon containing it.

        Even a town-wide polygon has few cells, so hot ones are salted. ``points_df`` is read twice.
        """
        cell_sizes = lit(list(self.sizes)).cast("array<double>")
        indexed_df = points_df.dropna(subset=["lat", "lon"]).withColumn(
            "size", explode(cell_sizes)
        )
        indexed_df = indexed_df.selectExpr(
            "*", "floor(lat / size) AS cell_y", "floor(lon / size) AS cell_x"
        )
        # Avoid a broadcast: repeated edges compress so well that the size estimate is unreliable.
        cell_groups = SkewAwareGroups(indexed_df, ["size", "cell_y", "cell_x"])
        candidates_df = cell_groups.join(indexed_df, self.cells.hint("merge"))
        in_bbox = "lon BETWEEN west AND east AND lat BETWEEN south AND north"
        return candidates_df.filter(f"{in_bbox} AND {_INSIDE}").select(
            "outline_id", *points_df.columns
        )


def _explode_cell_range(low: str, high: str) -> str:
    return f"explode(sequence(floor({low} / size), floor({high} / size)))"
