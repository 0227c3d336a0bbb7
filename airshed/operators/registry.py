"""The station registry: registrations, first rows, moves and city texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import haversine_km

_WS_EDGES = r"(?U)^\s+|\s+$"


def station_registry(station_meta: DataFrame) -> DataFrame:
    """One row per ``station_id``: its lowest-``src_order`` registration.

    ``min_by`` over a struct is a single hash aggregate with map-side
    combine; repeated rows are identical, so the pick is deterministic.
    """
    first = F.min_by(F.struct("city", "lat", "lon", "src_order"), "src_order")
    return (station_meta.groupBy("station_id").agg(first.alias("r"))
            .select("station_id", "r.city", "r.lat", "r.lon", "r.src_order"))


def registry_with_checks(station_meta: DataFrame) -> DataFrame:
    """The registry plus ``n_registrations`` (distinct ``src_order`` values)
    and ``moved`` (some registration differs from the first in city text,
    lat or lon, nulls compared as values)."""
    first = F.min_by(F.struct("city", "lat", "lon", "src_order"), "src_order")
    places = F.count_distinct(F.struct("city", "lat", "lon"))
    return (station_meta.groupBy("station_id")
            .agg(first.alias("r"), F.count_distinct("src_order").alias("n_registrations"),
                 places.alias("n_places"))
            .select("station_id", "r.city", "r.lat", "r.lon", "r.src_order",
                    "n_registrations", (F.col("n_places") > 1).alias("moved")))


def station_relocations(station_meta: DataFrame) -> DataFrame:
    """Later registrations that differ from a station's first one, with the
    distance moved in km (null when a coordinate is missing)."""
    rows = station_meta.dropDuplicates()
    first = station_registry(station_meta).select(
        "station_id", F.col("city").alias("from_city"), F.col("lat").alias("lat0"),
        F.col("lon").alias("lon0"), F.col("src_order").alias("first_order"))
    later = rows.join(first, "station_id").where(F.col("src_order") > F.col("first_order"))
    same = (F.col("city").eqNullSafe(F.col("from_city"))
            & F.col("lat").eqNullSafe(F.col("lat0")) & F.col("lon").eqNullSafe(F.col("lon0")))
    return later.where(~same).select(
        "station_id", "src_order", "from_city", F.col("city").alias("to_city"),
        haversine_km(F.col("lat0"), F.col("lon0"), F.col("lat"), F.col("lon")).alias("km"))


def first_station_per_city(station_meta: DataFrame) -> DataFrame:
    """Per non-null city text, the registration with the lowest ``src_order``."""
    first = F.min_by(F.struct("station_id", "lat", "lon", "src_order"), "src_order")
    return (station_meta.where(F.col("city").isNotNull()).groupBy("city")
            .agg(first.alias("r"))
            .select("city", "r.station_id", "r.lat", "r.lon", "r.src_order"))


def city_key(city: str = "city"):
    """Case- and edge-space-insensitive key of a city text (Unicode-aware)."""
    return F.lower(F.regexp_replace(F.col(city), _WS_EDGES, ""))


def city_name_variants(station_meta: DataFrame) -> DataFrame:
    """City keys written in more than one way, with the first-registered text
    as canonical and the others as sorted variants."""
    named = station_meta.where(F.col("city").isNotNull()).withColumn("key", city_key())
    grouped = named.groupBy("key").agg(
        F.min_by("city", "src_order").alias("canonical"),
        F.collect_set("city").alias("texts"),
        F.count_distinct("station_id").alias("n_stations"))
    return (grouped.where(F.size("texts") > 1)
            .select("key", "canonical",
                    F.array_sort(F.array_remove("texts", F.col("canonical"))).alias("variants"),
                    "n_stations"))


def city_bounding_boxes(station_meta: DataFrame) -> DataFrame:
    """Extent and centroid of each city's registered stations."""
    reg = station_registry(station_meta).where(F.col("city").isNotNull())
    has = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    lat, lon = F.when(has, F.col("lat")), F.when(has, F.col("lon"))
    return reg.groupBy("city").agg(
        F.count("*").alias("n_stations"),
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
        F.avg(lat).alias("centroid_lat"), F.avg(lon).alias("centroid_lon"))
