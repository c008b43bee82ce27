"""Map projection and planar distance.

Coordinates are in metres in EPSG:25830 (UTM zone 30N on GRS80). The projection uses Krüger's series to
sixth order, as given by Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, sqrt

# The GRS80 ellipsoid and UTM zone 30N.
_SEMI_MAJOR_M = 6378137.0
_FLATTENING = 1 / 298.257222101
_CENTRAL_MERIDIAN = -3.0
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING_M = 500000.0

# Coordinates beyond these limits are treated as data entry errors and project to null.
_MAX_LONGITUDE = 30
_MAX_LATITUDE = 80

# Row j holds the coefficients of n, n**2, ... n**6 in Krüger's alpha_j.
_ALPHA_POLYNOMIALS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (0, 0, 0, 49561 / 161280, -179 / 168, 6601661 / 7257600),
    (0, 0, 0, 0, 34729 / 80640, -3418889 / 1995840),
    (0, 0, 0, 0, 0, 212378941 / 319334400),
)

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_RADIUS_M = (
    _CENTRAL_SCALE
    * _SEMI_MAJOR_M
    / (1 + _N)
    * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)
_ALPHAS = [
    sum(coeff * _N**power for power, coeff in enumerate(row, 1))
    for row in _ALPHA_POLYNOMIALS
]


def with_utm_coordinates(df: DataFrame) -> DataFrame:
    """Project ``longitud`` and ``latitud`` (degrees) to new ``st_x`` and ``st_y`` columns; null if out of range."""
    in_range = f"abs(longitud) <= {_MAX_LONGITUDE} AND abs(latitud) <= {_MAX_LATITUDE}"
    sin_lat = "sin(radians(latitud))"
    tan_conformal_lat = f"sinh(atanh({sin_lat}) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * {sin_lat}))"

    def build_series_sql(xi_func: str, eta_func: str) -> str:
        return " + ".join(
            f"{alpha}D * {xi_func}({2 * j} * _xi) * {eta_func}({2 * j} * _eta)"
            for j, alpha in enumerate(_ALPHAS, 1)
        )

    return (
        df.selectExpr(
            "*",
            f"if({in_range}, {tan_conformal_lat}, NULL) AS _t",
            f"radians(longitud - {_CENTRAL_MERIDIAN}D) AS _l",
        )
        .selectExpr(
            "*",
            "atan2(_t, cos(_l)) AS _xi",
            "atanh(sin(_l) / sqrt(1 + _t * _t)) AS _eta",
        )
        .selectExpr(
            "*",
            f"{_FALSE_EASTING_M}D + {_RADIUS_M}D * (_eta + {build_series_sql('cos', 'sinh')}) AS st_x",
            f"{_RADIUS_M}D * (_xi + {build_series_sql('sin', 'cosh')}) AS st_y",
        )
        .drop("_t", "_l", "_xi", "_eta")
    )


def euclidean_distance(dx: Column, dy: Column) -> Column:
    """Return the Euclidean distance for offsets ``dx`` and ``dy``, in metres."""
    return sqrt(dx * dx + dy * dy)


def decay_weight(distance_m: Column, scale_m: float) -> Column:
    """Return an exponential decay weight: 1 at distance 0, falling by a factor of e every ``scale_m`` metres."""
    return exp(-distance_m / scale_m)
