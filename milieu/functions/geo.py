"""Geospatial helpers using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""
    return F.expr(f"""2 * {EARTH_RADIUS_KM}D * asin(sqrt(greatest(0D, least(1D,
              pow(sin(radians({other_lat} - {lat}) / 2), 2)
              + cos(radians({lat})) * cos(radians({other_lat}))
                * pow(sin(radians({other_lon} - {lon}) / 2), 2)))))""")


def to_cartesian_km(lat: str, lon: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
