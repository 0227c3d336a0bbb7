"""Stand-in tables: sizes, bounds and repeatability under repartitioning."""

import math

from pyspark.sql import functions as F

from airshed.operators import synthetic as sy
from airshed.operators.weather import offline_weather
from airshed.sources.tables import read_table


def _rows(df, key):
    return sorted(df.collect(), key=lambda r: tuple(r[k] for k in key))


def test_generated_tables_repeat_and_stay_in_bounds(spark, data_dir):
    profiles = read_table(spark, f"{data_dir}/sf0.01", "city_profiles")
    k = profiles.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).count()
    p = profiles.count()
    stations = sy.synthetic_stations(profiles)
    readings = sy.synthetic_readings(profiles)
    energy = sy.synthetic_energy(profiles)
    assert stations.count() == 3 * k == stations.select("station_id").distinct().count()
    assert readings.count() == 3 * k * 366
    assert energy.count() == p * 366
    shuffled = profiles.repartition(7, "base_aqi")
    assert _rows(sy.synthetic_readings(shuffled), ["station_id", "date"]) == \
        _rows(readings, ["station_id", "date"])
    assert _rows(sy.synthetic_energy(shuffled), ["city", "date"]) == _rows(energy, ["city", "date"])
    centre = stations.join(profiles.select("city", F.col("lat").alias("clat"),
                                           F.col("lon").alias("clon")), "city")
    far = centre.where((F.abs(F.col("lat") - F.col("clat")) > 0.05)
                       | (F.abs(F.col("lon") - F.col("clon")) > 0.05))
    assert far.count() == 0
    bad = readings.where((F.col("aqi") < 10) | ~F.col("co2_ppm").between(380, 460))
    assert bad.count() == 0
    assert energy.where(~F.col("renewable_pct").between(5, 95)).count() == 0


def test_synthetic_weather_keeps_its_bounds_and_means(spark, data_dir):
    profiles = read_table(spark, f"{data_dir}/sf0.01", "city_profiles")
    weather = offline_weather(profiles)
    assert weather.count() == profiles.count() * 366
    curve = F.lit(18.0) + 10 * F.sin(2 * math.pi * F.datediff("date", F.lit("2024-01-01")) / 365)
    tenths = lambda c: F.abs(F.col(c) * 10 - F.rint(F.col(c) * 10)) < 1e-9
    found = weather.agg(
        F.avg(F.col("t2m_mean") - curve).alias("t2m"), F.avg("rh_mean").alias("rh"), F.avg("wind_mean").alias("wind"),
        F.count_if(~(tenths("t2m_mean") & tenths("wind_mean") & (F.col("wind_mean") >= 0) & F.col("rh_mean").between(20, 100)
                     & (F.col("rh_mean") == F.floor("rh_mean")))).alias("bad"),
        F.stddev(F.col("t2m_mean") - curve).alias("noise")).first()
    assert found.bad == 0 and abs(found.t2m) < 0.25 and abs(found.rh - 59.5) < 1 and abs(found.wind - 4) < 0.2
    assert abs(found.noise - 2) < 0.2
    # A city's days do not depend on the other cities or on how they are dealt out.
    city = profiles.first().city
    alone = offline_weather(profiles.where(F.col("city") == city).repartition(3))
    assert _rows(alone, ["date"]) == _rows(weather.where(F.col("city") == city), ["date"])
