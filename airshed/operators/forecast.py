"""Forecasts of the daily series."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.energy import energy_latest

#: Days ahead, days of history that a trend is fitted to, and days a city needs at least.
HORIZON_DAYS, HISTORY_DAYS, LEAST_DAYS = 14, 90, 30


def renewable_share_forecast(energy: DataFrame) -> DataFrame:
    """Each city's renewable share for the two weeks after its last published day.

    The forecast continues the straight line through the city's last 90 days
    with a usable share, kept within 0 to 100.  ``holdout_mae`` is the mean
    absolute error of the same method on the last 14 of those days, fitted
    without them.  Cities with fewer than 30 usable days are left out.
    """
    share = F.col("renewable_pct")
    city = Window.partitionBy("city")
    series = (energy_latest(energy).where(share.between(0, 100))
              .select("city", "date", share,
                      F.row_number().over(city.orderBy(F.col("date").desc())).alias("back"),
                      F.max("date").over(city).alias("last")))
    day = F.date_diff("date", "last")  # 0 on the last day, negative before

    def line(first: int) -> F.Column:
        known = F.when(F.col("back").between(first, first + HISTORY_DAYS - 1), share)
        return F.struct(F.regr_slope(known, day).alias("slope"), F.regr_intercept(known, day).alias("level"))

    def at(fitted: str, ahead: F.Column) -> F.Column:
        value = F.col(f"{fitted}.level") + F.col(f"{fitted}.slope") * ahead
        return F.greatest(F.lit(0.0), F.least(F.lit(100.0), value))

    held = F.when(F.col("back") <= HORIZON_DAYS, F.struct(day.alias("day"), share.alias("share")))
    cities = (series.groupBy("city", "last")
              .agg(F.count("*").alias("days"), line(1).alias("now"), line(HORIZON_DAYS + 1).alias("before"),
                   F.array_sort(F.collect_list(held)).alias("held"))
              .where(F.col("days") >= LEAST_DAYS))
    errors = F.transform("held", lambda h: F.abs(h["share"] - at("before", h["day"])))
    total = F.aggregate(errors, F.lit(0.0), lambda done, error: done + error)
    return (cities.withColumn("holdout_mae", total / HORIZON_DAYS)
            .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
            .select("city", F.date_add("last", F.col("ahead")).alias("date"),
                    at("now", F.col("ahead")).alias("forecast"), "holdout_mae"))


#: What the next day's AQI is learnt from: how far each stands from the city's last 30 days.
SIGNALS = ("aqi_7d_avg", "aqi_mean", "co2_mean", "renewable_pct", "t2m_mean", "rh_mean", "wind_mean")
#: Ridge penalty: days differ mostly by chance, so signals may move a forecast only a little.
RESTRAINT = 25.0


def next_day_examples(report: DataFrame) -> DataFrame:
    """One row per city and day of the enriched report, with what is known and what came next.

    ``usual`` is the 7-day average, or that of the last 30 days where it is
    missing.  ``next_aqi`` is the mean AQI of the next calendar day, null if
    unknown.  A missing signal counts as no deviation.
    """
    days = (report.groupBy("city", "date").agg(F.min(F.struct(*SIGNALS)).alias("day"))
            .select("city", "date", "day.*"))
    ordered = Window.partitionBy("city").orderBy("date")
    month = ordered.rowsBetween(-29, 0)
    follows = F.lead("date").over(ordered) == F.date_add("date", 1)
    usual = F.coalesce("aqi_7d_avg", F.avg("aqi_mean").over(month))
    return days.select(
        "city", "date", "aqi_7d_avg", usual.alias("usual"),
        F.when(follows, F.lead("aqi_mean").over(ordered)).alias("next_aqi"),
        *[F.coalesce(F.col(c) - F.avg("aqi_mean" if c == "aqi_7d_avg" else c).over(month), F.lit(0.0))
          .alias(f"{c}_off") for c in SIGNALS])


def fit_next_day(examples: DataFrame) -> tuple[list[float], float | None]:
    """Weights of the signals and the mean AQI, fitted to the days with a known next one."""
    known = examples.where("next_aqi is not null and usual is not null")
    mean = known.agg(F.avg("next_aqi")).first()[0]
    if mean is None:
        return [0.0] * len(SIGNALS), None
    rows = VectorAssembler(inputCols=[f"{c}_off" for c in SIGNALS], outputCol="signals").transform(
        known.withColumn("change", F.col("next_aqi") - F.col("usual")))
    fitted = LinearRegression(featuresCol="signals", labelCol="change", fitIntercept=False,
                              regParam=RESTRAINT, solver="normal").fit(rows)
    return fitted.coefficients.toArray().tolist(), mean


def predict_next_day(examples: DataFrame, model: tuple[list[float], float | None]) -> DataFrame:
    """Add ``predicted_aqi``; without any AQI in the last 30 days it is the mean of the fit."""
    weights, mean = model
    change = sum((F.col(f"{c}_off") * w for c, w in zip(SIGNALS, weights)), F.lit(0.0))
    return examples.withColumn("predicted_aqi", F.greatest(
        F.lit(0.0), F.coalesce(F.col("usual") + change, F.lit(mean).cast("double"))))
