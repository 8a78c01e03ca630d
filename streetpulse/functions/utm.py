"""Convert UTM grid coordinates to WGS84 degrees.

Uses the fourth-order Krueger series, which is accurate to well under a millimetre across a
zone (C. F. F. Karney, "Transverse Mercator with an accuracy of a few nanometers", Journal of
Geodesy 85, 2011). Each stage references the previous stage's results many times, so the stages
are kept as separate projections instead of being nested into one huge expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

# WGS84 ellipsoid and UTM grid constants.
_SEMI_MAJOR_AXIS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING = 500_000
_SOUTHERN_FALSE_NORTHING = 10_000_000

_N = _FLATTENING / (2 - _FLATTENING)
_GRID_RADIUS = (
    _CENTRAL_SCALE * _SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Series coefficients: grid to conformal sphere, then conformal to geodetic latitude.
_TO_SPHERE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_LATITUDE_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


@dataclass(frozen=True)
class UtmZone:
    """A UTM zone. Only the hemisphere matters to the projection, not the latitude band."""

    number: int
    northern: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 60:
            raise ValueError(f"UTM zones run from 1 to 60, not {self.number}")

    @property
    def central_meridian(self) -> int:
        return 6 * self.number - 183

    @property
    def false_northing(self) -> int:
        return 0 if self.northern else _SOUTHERN_FALSE_NORTHING


FEED_ZONE = UtmZone(30, northern=True)


def is_grid_point(point: Column) -> Column:
    """Return whether an array starts with an in-range UTM easting and northing. Never null."""
    easting = get(point, 0)
    northing = get(point, 1)
    in_bounds = (
        (easting >= 100_000) & (easting < 1_000_000) & northing.between(0, 10_000_000)
    )
    return in_bounds.eqNullSafe(True)


def with_lat_lon_from_utm(
    df: DataFrame, point: Column, zone: UtmZone = FEED_ZONE
) -> DataFrame:
    """Add ``lat`` and ``lon`` columns from an ``[easting, northing]`` array. Nulls propagate."""
    staged_df = df.withColumn("_utm", point)
    for stage in _inverse_projection_stages(zone, "_utm"):
        staged_df = staged_df.withColumn("_utm", expr(stage))
    return staged_df.selectExpr("* EXCEPT (_utm)", "inline(array(_utm))")


def line_to_lon_lat(line_expr: str, zone: UtmZone = FEED_ZONE) -> Column:
    """Convert each ``[easting, northing]`` vertex in ``line_expr`` to ``[lon, lat]``."""
    for stage in _inverse_projection_stages(zone, "v"):
        line_expr = f"transform({line_expr}, v -> {stage})"
    return expr(f"transform({line_expr}, v -> array(v.lon, v.lat))")


def _inverse_projection_stages(zone: UtmZone, input_name: str) -> list[str]:
    """Return the SQL for each stage. ``input_name`` refers to the grid point or previous result."""
    xi, eta, chi, lon = (f"{input_name}.{name}" for name in ("xi", "eta", "chi", "lon"))
    return [
        _named_struct_sql(
            xi=f"({input_name}[1] - {zone.false_northing}D) / {_GRID_RADIUS!r}D",
            eta=f"({input_name}[0] - {_FALSE_EASTING}D) / {_GRID_RADIUS!r}D",
        ),
        _named_struct_sql(
            xi=f"{xi} - {_series_sql(_TO_SPHERE_COEFFICIENTS, sin=xi, cosh=eta)}",
            eta=f"{eta} - {_series_sql(_TO_SPHERE_COEFFICIENTS, cos=xi, sinh=eta)}",
        ),
        _named_struct_sql(
            chi=f"asin(sin({xi}) / cosh({eta}))",
            lon=f"{zone.central_meridian}D + degrees(atan2(sinh({eta}), cos({xi})))",
        ),
        _named_struct_sql(
            lat=f"degrees({chi} + {_series_sql(_TO_LATITUDE_COEFFICIENTS, sin=chi)})",
            lon=f"{lon} - 360D * rint({lon} / 360D)",
        ),
    ]


def _named_struct_sql(**fields: str) -> str:
    return (
        f"named_struct({', '.join(f'{name!r}, {sql}' for name, sql in fields.items())})"
    )


def _series_sql(coefficients: tuple[float, ...], **factors: str) -> str:
    """Build SQL summing the j-th coefficient times each ``function(2j * angle)`` in ``factors``."""
    terms = (
        " * ".join(
            [
                f"{c!r}D",
                *(f"{name}({2 * j}D * {angle})" for name, angle in factors.items()),
            ]
        )
        for j, c in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"
