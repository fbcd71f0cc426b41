"""Spherical web-Mercator projection (EPSG:3857) as column expressions.

Longitude always gives x and latitude y. Distances in these units are "projected metres":
about 1.32 ground metres per unit at New York's latitude, which is what the co-location
radii and the map viewport are measured in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of EPSG:3857, in metres.
EARTH_RADIUS = 6378137.0
# Latitudes beyond this bound (degrees) are outside the projection's square and give null.
MAX_LATITUDE = 85.06


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_x(lon: Column | str) -> Column:
    """x = R * radians(lon)."""
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """y = R * ln(tan(pi/4 + radians(lat)/2)); null where |lat| exceeds the bound."""
    lat = _col(lat)
    y = F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.when(F.abs(lat) <= F.lit(MAX_LATITUDE), y)
