"""Column expressions for coordinates in degrees: geo points, grid cells and geohashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, floor, least, lit, lpad, translate

MAP_CELL_DEGREES = 0.005

# The base-32 digits produced by Spark's conv, and the standard geohash alphabet.
_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geo_point(lat: Column, lon: Column) -> Column:
    """Format a point as ``lat,lon`` without rounding; null if either coordinate is null."""
    return concat(lat.cast("string"), lit(","), lon.cast("string"))


def map_cell(degrees: float = MAP_CELL_DEGREES) -> dict[str, Column]:
    """Bin ``lat`` and ``lon`` into ``cell_y`` and ``cell_x`` using a cell size of ``degrees``."""
    if degrees <= 0:
        raise ValueError(f"a map cell must have a positive size, not {degrees}")
    return {
        "cell_y": floor(col("lat") / degrees),
        "cell_x": floor(col("lon") / degrees),
    }


def geohash_cell(lat: Column, lon: Column, precision: int) -> tuple[Column, Column]:
    """Return the row and column index of a point's geohash cell at the given ``precision``.

    Points on a boundary fall in the cell to the north or east, except at the grid's outer edge.
    """
    lat_bits, lon_bits = _geohash_bit_counts(precision)
    return _cell_index(lat, 180, lat_bits), _cell_index(lon, 360, lon_bits)


def encode_geohash(y_col: str, x_col: str, precision: int) -> Column:
    """Encode the ``geohash_cell`` indices in ``y_col`` and ``x_col`` as a geohash."""
    lat_bits, lon_bits = _geohash_bit_counts(precision)
    # A geohash starts with a longitude bit, so its precision decides which axis has the lowest bit.
    low, high = (x_col, y_col) if lon_bits > lat_bits else (y_col, x_col)
    digits = lpad(conv(z_order(low, high, lon_bits), 10, 32), precision, "0")
    return translate(digits, _BASE32_ALPHABET, _GEOHASH_ALPHABET)


def z_order(low: str, high: str, bits: int) -> Column:
    """Interleave the bits of two integer SQL expressions so nearby cells get nearby values."""
    shifted_bits = (
        f"shiftleft(bigint(getbit({expr}, {bit})), {2 * bit + offset})"
        for bit in range(bits)
        for offset, expr in enumerate((low, high))
    )
    return F.expr(" | ".join(shifted_bits))


def _geohash_bit_counts(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {precision}")
    return 5 * precision // 2, (5 * precision + 1) // 2


def _cell_index(degrees: Column, extent: int, bits: int) -> Column:
    num_cells = 2**bits
    return least(
        floor(degrees / (extent / num_cells)) + num_cells // 2, lit(num_cells - 1)
    )
