"""Great-circle geometry on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding may lift opposite points above 1; a missing coordinate stays null.
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """(x, y, z) of the point on the unit sphere."""
    p, lam = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)]


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2 * math.sin(min(km / radius_km, math.pi) / 2)
