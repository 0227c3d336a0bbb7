"""Daily-series operators on small rows built here, against brute force."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airshed.functions.dates import iso_date
from airshed.functions.rounding import exact_mean_r1
from airshed.operators import daily as dy
from airshed.operators import readings as rd

D = dt.date


@pytest.fixture()
def series(spark):
    # Made-up daily means: a gap (Jan 4-5), a null AQI and a second city.
    rows = [("A", D(2024, 1, 1), 40.0, 400.0), ("A", D(2024, 1, 2), 120.0, 410.0),
            ("A", D(2024, 1, 3), 130.5, None), ("A", D(2024, 1, 6), None, 420.0),
            ("A", D(2024, 1, 7), 101.0, 430.0), ("A", D(2024, 1, 8), 55.0, 400.0),
            ("b ", D(2024, 1, 1), 50.3, 401.0)]
    return spark.createDataFrame(rows, "city string, date date, aqi_mean double, co2_mean double")


def test_smoothing_follows_the_recursion(series):
    got = {(r.city, r.date): r.smoothed for r in dy.daily_aqi_smoothing(series).collect()}
    s, want = None, {}
    for day, v in [(1, 40.0), (2, 120.0), (3, 130.5), (6, None), (7, 101.0), (8, 55.0)]:
        if v is not None:
            s = v if s is None else 0.3 * v + 0.7 * s
        want[("A", D(2024, 1, day))] = s
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-12)
    assert got[("b ", D(2024, 1, 1))] == 50.3


def test_interpolation_fills_missing_days(series):
    rows = {r.date: r for r in dy.city_series_interpolation(series).where("city = 'A'").collect()}
    assert len(rows) == 8
    assert rows[D(2024, 1, 4)].filled and rows[D(2024, 1, 5)].filled
    # AQI line from 130.5 on Jan 3 to 101.0 on Jan 7 (Jan 6 is null).
    assert math.isclose(rows[D(2024, 1, 4)].aqi_mean, 130.5 + (101.0 - 130.5) / 4)
    # CO2 line from 410 on Jan 2 (Jan 3 is null) to 420 on Jan 6.
    assert math.isclose(rows[D(2024, 1, 5)].co2_mean, 410.0 + 10.0 * 3 / 4)
    assert rows[D(2024, 1, 6)].aqi_mean is None and not rows[D(2024, 1, 6)].filled


def test_transitions_skip_missing_days(series):
    got = {(r.from_category, r.to_category): r.n
           for r in dy.aqi_category_transitions(series).where("city = 'A'").collect()}
    assert got == {("Good", "Unhealthy for Sensitive Groups"): 1,
                   ("Unhealthy for Sensitive Groups", "Unhealthy for Sensitive Groups"): 1,
                   ("Out of Range", "Unhealthy for Sensitive Groups"): 1,
                   ("Unhealthy for Sensitive Groups", "Moderate"): 1}


def test_streaks_break_on_missing_days(series):
    got = sorted((r.start_date, r.end_date, r.n_days, r.max_aqi_mean)
                 for r in dy.exceedance_streaks(series).collect())
    assert got == [(D(2024, 1, 2), D(2024, 1, 3), 2, 130.5), (D(2024, 1, 7), D(2024, 1, 7), 1, 101.0)]


def test_exact_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5, 2), (15, 2), (-5, 2), (7, 4), (1, 0)], "s long, n long")
    got = [r.m for r in df.select(exact_mean_r1(F.col("s"), F.col("n"), 10).alias("m")).collect()]
    # 0.25 -> 0.2, 0.75 -> 0.8, -0.25 -> -0.2, 0.175 -> 0.2, n = 0 -> null
    assert got == [0.2, 0.8, -0.2, 0.2, None]


def test_iso_date_is_strict(spark):
    texts = ["2024-02-29", "2024-02-30", " 2024-01-01", "2024/03/05", "05-03-2024", "",
             "n/a", "2024-13-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(iso_date("t").alias("d")).collect()]
    assert got == [D(2024, 2, 29)] + [None] * 8


def test_approximate_aggregates_stay_within_bounds(spark, data_dir):
    from airshed.sources.tables import read_tables

    t = read_tables(spark, f"{data_dir}/sf0.001")
    used = rd.city_readings(t.air_quality, t.station_meta).cache()
    values = {}
    for r in used.where(F.col("aqi").isNotNull()).select("city", "aqi").collect():
        values.setdefault(r.city, []).append(r.aqi)
    for r in rd.approx_city_aqi_quantiles(t.air_quality, t.station_meta).collect():
        xs = sorted(values[r.city])
        n = len(xs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    exact = {(r.city, r.date): r.c for r in
             used.groupBy("city", "date").agg(F.countDistinct("station_id").alias("c")).collect()}
    for r in rd.approx_distinct_stations_per_city_day(t.air_quality, t.station_meta).collect():
        c = exact[(r.city, r.date)]
        assert abs(r.n_stations - c) <= (1 if c < 20 else 0.05 * c)


def test_ranks_trends_and_differences(spark, series):
    monthly = spark.createDataFrame([(D(2024, 1, 1), c, v) for c, v in [("A", 9.0), ("B", 9.0), ("C", 5.0), ("N", None)]],
                                    "month_start date, city string, aqi_avg double")
    assert sorted(tuple(r)[1:] for r in dy.city_rank_by_month(monthly).collect()) == [
        ("A", 9.0, 1, 0.0), ("B", 9.0, 1, 0.0), ("C", 5.0, 2, 1.0)]
    stations = series.where("city = 'A'").select(F.lit("S").alias("station_id"), "date", (F.col("aqi_mean") - 2).alias("aqi_mean"))
    registry = spark.createDataFrame([("S", "A"), ("T", None)], "station_id string, city string")
    assert [tuple(r) for r in dy.station_bias(stations, series, registry).collect()] == [("S", "A", 5, -2.0, 2.0, 2.0)]
