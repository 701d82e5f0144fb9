"""Distance calculations on a spherical Earth.

Positions are converted to Earth-centred Cartesian coordinates (x, y, z) in kilometres. This avoids
special cases at the poles and the antimeridian, and chord length increases monotonically with
great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_lon_lat(lon: str = "lon", lat: str = "lat") -> Column:
    return F.expr(f"{lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90")


def position(prefix: str = "", lon: str = "lon", lat: str = "lat") -> list[Column]:
    """Return the Cartesian columns x, y and z, with `prefix` prepended to each name."""
    unit_vector = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    return [
        F.expr(f"{EARTH_RADIUS_KM}d * {component} AS {prefix}{axis}")
        for axis, component in unit_vector.items()
    ]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_sql(left_prefix: str, right_prefix: str) -> str:
    """Return SQL for the Euclidean distance between two positions, given their column prefixes."""
    deltas = [f"({left_prefix}{axis} - {right_prefix}{axis})" for axis in "xyz"]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def arc_km(chord: str) -> Column:
    """Convert a chord length to a great-circle distance."""
    diameter = f"{2 * EARTH_RADIUS_KM}d"
    return F.expr(
        f"{diameter} * asin(if({chord} > {diameter}, 1, {chord} / {diameter}))"
    )
