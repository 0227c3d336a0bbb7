"""Forecasts over made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.forecast import (fit_next_day, next_day_examples, predict_next_day,
                                        renewable_share_forecast)
from airshed.sources.tables import SCHEMAS, read_tables

FIRST, LOADED = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1)


def test_trend_goes_on_within_bounds(spark):
    day = lambda i: str(FIRST + dt.timedelta(i))
    rows = [("Line", day(i), 20 + 0.5 * i, LOADED) for i in range(40)]
    rows += [("Line", day(3), 99.0, LOADED - dt.timedelta(1)), ("Line", day(60), 101.0, LOADED), ("Line", "soon", 1.0, LOADED)]
    rows += [("Full", day(2 * i), min(100.0, 70.0 + i), LOADED) for i in range(31)]
    rows += [("Short", day(i), 50.0, LOADED) for i in range(29)] + [("Short", day(30), None, LOADED)]
    found = {}
    for r in renewable_share_forecast(spark.createDataFrame(rows, SCHEMAS["energy"])).orderBy("date").collect():
        found.setdefault(r.city, []).append(r)
    assert found.keys() == {"Line", "Full"}
    assert [r.date for r in found["Line"]] == [FIRST + dt.timedelta(40 + i) for i in range(14)]
    assert [r.forecast for r in found["Line"]] == pytest.approx([40 + 0.5 * i for i in range(14)])
    assert found["Line"][0].holdout_mae == pytest.approx(0, abs=1e-9)
    assert {r.forecast for r in found["Full"]} == {100.0}


def test_error_is_below_that_of_repeating_the_last_value(spark, data_dir):
    energy = read_tables(spark, f"{data_dir}/sf0.01").energy
    errors = {r.city: r.holdout_mae for r in renewable_share_forecast(energy).collect()}
    known = energy.where("renewable_pct between 0 and 100").toPandas().sort_values("published_at")
    known = known.drop_duplicates(["city", "date"], keep="last").sort_values("date")
    repeated = [np.abs(g["renewable_pct"].iloc[-14:] - g["renewable_pct"].iloc[-15]).mean()
                for city, g in known.groupby("city") if city in errors]
    assert np.mean(list(errors.values())) < np.mean(repeated)


def test_next_day_forecast_covers_gaps_and_keeps_to_known_days(spark):
    day = lambda i: FIRST + dt.timedelta(i)
    # Every high day is followed by a low one; day 41 is missing, and N never has a value.
    rows = [("A", day(i), 60.0 if i % 2 else 40.0, 50.0) for i in range(60) if i != 41]
    rows += [("A", day(0), 40.0, 50.0), ("N", day(50), None, None)]
    report = spark.createDataFrame(rows, "city string, date date, aqi_mean double, aqi_7d_avg double")
    for name in ("co2_mean", "renewable_pct", "t2m_mean", "rh_mean", "wind_mean"):
        report = report.withColumn(name, F.lit(None).cast("double"))
    examples = next_day_examples(report)
    following = {(r.city, r.date): r.next_aqi for r in examples.collect()}
    assert len(following) == 60
    assert following["A", day(0)] == 60.0 and following["A", day(40)] is None and following["A", day(59)] is None
    model = fit_next_day(examples.where(F.col("date") < day(45)))
    found = {(r.city, r.date): r.predicted_aqi for r in predict_next_day(examples, model).collect()}
    assert found["A", day(50)] > 50 > found["A", day(51)]
    assert found["N", day(50)] == pytest.approx(model[1])
    assert fit_next_day(examples.limit(0)) == ([0.0] * 7, None)
