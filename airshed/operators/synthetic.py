"""Stand-in station, reading and energy tables generated from city profiles.

Used to seed a fresh environment and to test the report at any size.  Every
draw is keyed on the row it belongs to (city, station, day) through
``keyed_uniform`` / ``keyed_normal``, so the tables repeat for a seed however
Spark partitions the work.  Rows are produced with ``explode(sequence(...))``
per input row, a generator rather than a join, so the work spreads over the
partitions of the cities and stations tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.noise import keyed_between, keyed_normal
from airshed.functions.rounding import r1
from airshed.sources.stored import StoredTable

DEFAULT_SEED = 42
STATIONS_PER_CITY = 3
#: Largest offset of a stand-in station from its city centre, in degrees.
STATION_JITTER_DEG = 0.05
YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
AQI_SD = 15.0
AQI_FLOOR = 10
CO2_RANGE = (380.0, 460.0)
TREND_RANGE = (-0.2, 0.5)
ENERGY_NOISE = 2.0
ENERGY_CLAMP = (5.0, 95.0)


def _stations_with_base(city_profiles: DataFrame, seed: int, per_city: int) -> DataFrame:
    """Stations plus their city's ``base_aqi``.

    ``src_order`` numbers stations by city then slot.  Cities are numbered
    within ranges of their first letters, and each range starts after the
    cities before it, so no task has to hold all of them.
    """
    centres = city_profiles.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    centres = centres.withColumn("letters", F.substring("city", 1, 2))
    before = Window.orderBy("letters").rowsBetween(Window.unboundedPreceding, -1)
    starts = (centres.groupBy("letters").count()
              .select("letters", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("letters").orderBy("city"))
    numbered = centres.withColumn("place", place).join(starts, "letters")
    slots = numbered.select("city", "lat", "lon", "base_aqi", (F.col("start") + F.col("place") - 1).alias("number"),
                            F.explode(F.sequence(F.lit(0), F.lit(per_city - 1))).alias("k"))
    order = (F.col("number") * per_city + F.col("k") + 1).cast("long")
    jitter = STATION_JITTER_DEG
    return slots.select(
        F.format_string("ST%09d", order).alias("station_id"),
        "city",
        (F.col("lat") + keyed_between(seed, "station-lat", -jitter, jitter,
                                      F.col("city"), F.col("k"))).alias("lat"),
        (F.col("lon") + keyed_between(seed, "station-lon", -jitter, jitter,
                                      F.col("city"), F.col("k"))).alias("lon"),
        order.alias("src_order"), "base_aqi")


def synthetic_stations(city_profiles: DataFrame, seed: int = DEFAULT_SEED,
                       per_city: int = STATIONS_PER_CITY) -> DataFrame:
    """``per_city`` stations around each profiled city centre."""
    return _stations_with_base(city_profiles, seed, per_city).drop("base_aqi")


def synthetic_readings(city_profiles: DataFrame, seed: int = DEFAULT_SEED,
                       start: str = YEAR_START, end: str = YEAR_END,
                       per_city: int = STATIONS_PER_CITY) -> DataFrame:
    """One reading per stand-in station and day: AQI around the city's base
    level (never below the floor) and CO2 uniform in its range."""
    # Each station becomes a year of rows, so the few stations are spread out first.
    tasks = int(city_profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stations = _stations_with_base(city_profiles, seed, per_city).repartition(tasks, "station_id")
    days = stations.select("station_id", "base_aqi",
                           F.explode(F.sequence(F.to_date(F.lit(start)),
                                                F.to_date(F.lit(end)))).alias("date"))
    key = (F.col("station_id"), F.col("date"))
    draw = keyed_normal(seed, "aqi", *key, mean=0.0, sd=AQI_SD) + F.col("base_aqi")
    co2 = keyed_between(seed, "co2", CO2_RANGE[0], CO2_RANGE[1], *key)
    return days.select("station_id", "date",
                       F.greatest(F.lit(AQI_FLOOR).cast("long"), draw.cast("long")).alias("aqi"),
                       r1(co2).alias("co2_ppm"))


def synthetic_energy(city_profiles: DataFrame, seed: int = DEFAULT_SEED,
                     start: str = YEAR_START, end: str = YEAR_END) -> DataFrame:
    """Daily renewable share per profiled city: base level plus one per-city
    trend per day plus daily noise, clamped and rounded to one decimal."""
    days = city_profiles.select(
        "city", "base_renewable_pct",
        F.posexplode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .alias("i", "date"))
    trend = keyed_between(seed, "trend", TREND_RANGE[0], TREND_RANGE[1], F.col("city"))
    noise = keyed_between(seed, "energy", -ENERGY_NOISE, ENERGY_NOISE, F.col("city"), F.col("date"))
    raw = F.col("base_renewable_pct") + trend * F.col("i") + noise
    low, high = ENERGY_CLAMP
    return days.select("city", "date",
                       r1(F.least(F.greatest(raw, F.lit(low)), F.lit(high))).alias("renewable_pct"))


def seed_env_tables(spark: SparkSession, city_profiles: DataFrame, folder: str,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Store the stand-in ``station_meta``, ``air_quality`` and ``energy``
    tables under ``folder`` (each replacing the old one) and return the row
    count of each."""
    tables = {"station_meta": synthetic_stations(city_profiles, seed),
              "air_quality": synthetic_readings(city_profiles, seed),
              "energy": synthetic_energy(city_profiles, seed)}
    counts = []
    for name, df in tables.items():
        stored = StoredTable(spark, f"{folder.rstrip('/')}/{name}").replace(df)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("name"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
