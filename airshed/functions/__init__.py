"""Column expressions shared by the operators (all JVM-side built-ins)."""
from airshed.functions.dates import iso_date, month_start, utc_day_start_micros
from airshed.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from airshed.functions.noise import keyed_normal, keyed_uniform
from airshed.functions.rounding import exact_mean_r1, r1

__all__ = [
     "iso_date",
    "month_start", "utc_day_start_micros", "EARTH_RADIUS_KM", "haversine_km",
    "unit_vector", "keyed_normal", "keyed_uniform", "exact_mean_r1", "r1",
]
