"""Split polylines into edges and map the edges to the grid cells they intersect.

An edge is an array ``[x1, y1, x2, y2]`` in grid metres. Returned strings are SQL expressions.
"""

from pyspark.sql import DataFrame


def explode_edges(df: DataFrame, output_col: str = "edge") -> DataFrame:
    """Explode the ``line`` column into one row per pair of consecutive vertices, and drop it."""
    edges = """transform(slice(line, 2, size(line)),
                         (v, i) -> array(line[i][0], line[i][1], v[0], v[1]))"""
    return df.selectExpr("* EXCEPT (line)", f"explode({edges}) AS {output_col}")


def with_squares(
    df: DataFrame, edge_col: str, cell_size: float, margin: float = 0.0
) -> DataFrame:
    """Emit one row per grid cell (``square_x``, ``square_y``) within ``margin`` of each edge.

    The edge is traversed one grid column at a time, so the cost of a long diagonal scales with
    its length rather than the area of its bounding box.
    """
    size_m = f"{float(cell_size)!r}D"
    margin_m = f"{float(margin)!r}D"

    def explode_cells(a: str, b: str) -> str:
        return f"""explode(sequence(floor((least({a}, {b}) - {margin_m}) / {size_m}),
                                    floor((greatest({a}, {b}) + {margin_m}) / {size_m})))"""

    west = f"square_x * {size_m} - {margin_m}"
    east = f"(square_x + 1) * {size_m} + {margin_m}"
    t_in, t_out = _clip_edge_to_band(edge_col, 0, west, east)
    y_bounds = (
        f"{edge_col}[1] + {t} * ({edge_col}[3] - {edge_col}[1])" for t in (t_in, t_out)
    )
    x_cells_df = df.selectExpr(
        "*", f"{explode_cells(f'{edge_col}[0]', f'{edge_col}[2]')} AS square_x"
    )
    return x_cells_df.selectExpr("*", f"{explode_cells(*y_bounds)} AS square_y")


def length_in_square(edge_col: str, cell_size: float) -> str:
    """Return SQL for an edge's length in metres within a cell from ``with_squares`` (no margin)."""
    size_m = f"{float(cell_size)!r}D"
    x_in, x_out = _clip_edge_to_band(
        edge_col, 0, f"square_x * {size_m}", f"(square_x + 1) * {size_m}"
    )
    y_in, y_out = _clip_edge_to_band(
        edge_col, 1, f"square_y * {size_m}", f"(square_y + 1) * {size_m}"
    )
    fraction = f"greatest(least({x_out}, {y_out}) - greatest({x_in}, {y_in}), 0D)"
    return f"{fraction} * hypot({edge_col}[2] - {edge_col}[0], {edge_col}[3] - {edge_col}[1])"


def _clip_edge_to_band(
    edge_col: str, axis: int, low: str, high: str
) -> tuple[str, str]:
    """Return the fractions along an edge where it enters and exits a band it must intersect."""
    start = f"{edge_col}[{axis}]"
    delta = f"{edge_col}[{axis + 2}] - {edge_col}[{axis}]"
    crossings = (
        f"try_divide({low} - {start}, {delta}), try_divide({high} - {start}, {delta})"
    )
    # An edge parallel to the band has null crossings, which least and greatest ignore.
    return f"greatest(least({crossings}), 0D)", f"least(greatest({crossings}), 1D)"
