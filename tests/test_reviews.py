"""Reviews of the daily series, on rows made up here."""

import datetime as dt
import random

import numpy as np
import pytest

from airshed.operators import reviews
from airshed.sources.tables import SCHEMAS

DAILY = "city string, date date, aqi_mean double, co2_mean double"
FETCHED = "response_id long, pos int, city string, date date, t2m_mean double, rh_mean double, wind_mean double"


def test_weeks_run_over_the_end_of_a_year(spark):
    daily = spark.createDataFrame([
        ("X", dt.date(2024, 12, 29), 50.0, None), ("X", dt.date(2024, 12, 30), 100.1, 400.0),
        ("X", dt.date(2025, 1, 5), 100.0, 400.1), ("X", dt.date(2027, 1, 3), None, None)], DAILY)
    rows = reviews.city_weekly_summary(daily).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (dt.date(2024, 12, 23), 2024, 52, 1, 50.0, 50.0, 50.0, None, None, None, 0),
        (dt.date(2024, 12, 30), 2025, 1, 2, 100.0, 100.1, 100.0, 400.0, 400.1, 400.0, 1),
        (dt.date(2026, 12, 28), 2026, 53, 1, None, None, None, None, None, None, 0)]


def test_revisions_compare_with_what_was_known_on_the_second_day(spark):
    early, late = dt.datetime(2024, 1, 2, 23, 59), dt.datetime(2024, 1, 3)
    readings = spark.createDataFrame([
        ("S", "2024-01-01", 50, 400.0, early), ("S", "2024-01-01", 60, None, late), ("S", "2024-01-02", 70, 1.0, dt.datetime(2024, 2, 1))],
        SCHEMAS["air_quality"])
    meta = spark.createDataFrame([("S", "X", None, None, 1)], SCHEMAS["station_meta"])
    first, second = reviews.city_day_revisions(readings, meta).orderBy("date").collect()
    assert tuple(first)[2:] == (1, 2, 50.0, 55.0, 5.0, 400.0, 400.0, 0.0, True)
    assert tuple(second)[2:] == (0, 1, None, 70.0, None, None, 1.0, None, None)


def test_backfill_plan_lists_runs_without_weather(spark):
    day = dt.date(2024, 1, 1)
    daily = spark.createDataFrame([("X", day, 1.0, 1.0), ("X", day + dt.timedelta(6), 1.0, 1.0), ("Y", day, 1.0, 1.0)], DAILY)
    fetched = spark.createDataFrame([(1, i, c, day + dt.timedelta(i), None, None, None)
                                     for c, i in (("X", 2), ("X", 3), ("Y", 0))], FETCHED)
    meta = spark.createDataFrame([("S", "X", 1.0, 2.0, 1), ("R", "X", 3.0, 4.0, 2)], SCHEMAS["station_meta"])
    rows = reviews.weather_backfill_plan(daily, fetched, meta).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.n_days, r.lat, r.lon) for r in rows] == [(1, 2, 2, 1, 2), (5, 7, 3, 1, 2)]


def test_weather_is_taken_out_like_least_squares_does(spark):
    """Among the cities: one with two days, one with constant wind, one whose wind repeats its temperature."""
    draw = random.Random(3)
    daily, fetched, want = [], [], {}
    for city, n, wind in (("Full", 40, None), ("Short", 2, None), ("Calm", 30, 0.1), ("Tied", 30, "t")):
        days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(n)]
        t, rh, noise = ([round(draw.gauss(m, s), 1) for _ in days] for m, s in ((15, 8), (60, 10), (0, 5)))
        w = [round(draw.uniform(0, 9), 1) for _ in days] if wind is None else [3 * v + 1 for v in t] if wind == "t" else [wind] * n
        y = [80 + 2 * a - b / 2 + c for a, b, c in zip(t, rh, noise)]
        daily += [(city, d, v, None) for d, v in zip(days, y)]
        fetched += [(5, i, city, d, *m) for i, (d, *m) in enumerate(zip(days, t, rh, w))]
        fetched += [(4, 0, city, days[0], 999.0, 999.0, 999.0)]
        x = np.column_stack([np.ones(n), t, rh, w])
        fitted = x @ np.linalg.lstsq(x, np.array(y), rcond=1e-10)[0]
        want |= {(city, d): (f, v - f + np.mean(y)) for d, f, v in zip(days, fitted, y)}
    found = reviews.weather_adjusted_aqi(spark.createDataFrame(daily, DAILY), spark.createDataFrame(fetched, FETCHED)).collect()
    assert len(found) == len(want)
    for r in found:
        assert (r.expected_aqi, r.adjusted_aqi) == pytest.approx(want[r.city, r.date], abs=1e-6)
