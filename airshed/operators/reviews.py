"""Reviews of the daily series: weekly bulletins, revisions, missing weather and
AQI without the influence of the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import aqi_category
from airshed.functions.dates import utc_day_start_micros
from airshed.functions.rounding import UNIT_SCALE, exact_mean_r1, exact_units, r1
from airshed.operators.daily import EXCEEDANCE_AQI, WEATHER_METRICS
from airshed.operators.readings import exact_sums, usable_readings, with_city
from airshed.operators.registry import first_station_per_city, station_registry

#: A day is first published at 00:00 UTC this many days after its date.
PUBLISHED_AFTER_DAYS = 2


def city_weekly_summary(daily: DataFrame) -> DataFrame:
    """Per city and ISO week (Monday to Sunday, never cut at a year's end): days,
    mean, largest and smallest AQI and CO2, and days over 100."""
    week = F.to_date(F.date_trunc("week", "date"))
    measures = ("aqi", "co2")
    sums = [s for m in measures for s in (
        F.sum(exact_units(f"{m}_mean", 10)).alias(f"{m}_units"), F.count(f"{m}_mean").alias(f"{m}_n"),
        F.max(f"{m}_mean").alias(f"{m}_max"), F.min(f"{m}_mean").alias(f"{m}_min"))]
    weeks = daily.groupBy("city", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_days"), *sums,
        F.count_if(F.col("aqi_mean") > EXCEEDANCE_AQI).alias("days_over_100"))
    # A week belongs to the year of its Thursday.
    return weeks.select(
        "city", "week_start", F.year(F.date_add("week_start", 3)).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"), "n_days",
        *[c for m in measures for c in (
            exact_mean_r1(F.col(f"{m}_units"), F.col(f"{m}_n"), 10).alias(f"{m}_avg"), f"{m}_max", f"{m}_min")],
        "days_over_100")


def city_day_revisions(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """How each city-day's means and AQI category changed after first publication.

    Early and late readings are summed apart in one pass, so both versions of a
    day come from the same small partial sums.
    """
    early = F.unix_micros("loaded_at") < utc_day_start_micros("date", PUBLISHED_AFTER_DAYS)
    # Told before the readings move, which then leave their load time behind.
    readings = usable_readings(air_quality).withColumn("early", early)
    partials = exact_sums(with_city(readings, station_registry(station_meta)), "city", "date", "early")
    columns = ("aqi_units", "aqi_n", "co2_units", "co2_n", "n_readings")
    sums = partials.groupBy("city", "date").agg(
        *[F.sum(c).alias(f"final_{c}") for c in columns],
        *[F.sum(F.when(F.col("early"), F.col(c))).alias(f"first_{c}") for c in columns])

    def mean(version: str, measure: str, scale: int):
        return exact_mean_r1(F.col(f"{version}_{measure}_units"), F.col(f"{version}_{measure}_n"),
                             scale).alias(f"{version}_{measure}")

    means = sums.select(
        "city", "date", F.coalesce("first_n_readings", F.lit(0)).alias("n_first"), F.col("final_n_readings").alias("n_final"),
        *[mean(v, m, s) for m, s in (("aqi", 1), ("co2", UNIT_SCALE)) for v in ("first", "final")])
    both = F.col("first_aqi").isNotNull() & F.col("final_aqi").isNotNull()
    return means.select(
        "city", "date", "n_first", "n_final",
        "first_aqi", "final_aqi", r1(F.col("final_aqi") - F.col("first_aqi")).alias("aqi_change"),
        "first_co2", "final_co2", r1(F.col("final_co2") - F.col("first_co2")).alias("co2_change"),
        F.when(both, aqi_category("first_aqi") != aqi_category("final_aqi")).alias("category_changed"))


def weather_backfill_plan(daily: DataFrame, fetched: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Runs of days in each city's span that lack fetched weather, with the
    coordinates to ask for: the input of ``fetch_weather``."""
    span = daily.groupBy("city").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    missing = (span.select("city", F.explode(F.sequence("lo", "hi")).alias("date"))
               .join(fetched.select("city", "date"), ["city", "date"], "left_anti"))
    # Within a run, date minus the row number is constant.
    number = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    runs = (missing.select("city", "date", F.date_sub("date", number).alias("run")).groupBy("city", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days")))
    places = first_station_per_city(station_meta).select("city", "lat", "lon")
    return runs.join(places, "city", "left").select("city", "start_date", "end_date", "n_days", "lat", "lon")


def weather_adjusted_aqi(daily: DataFrame, fetched: DataFrame) -> DataFrame:
    """Daily AQI per city less what temperature, humidity and wind explain.

    The fit is ordinary least squares over the city's days.  The measures are made
    independent of each other one after the other, and one that adds nothing
    (constant, or given by the others) is left out, so every city has a fit.
    """
    latest = F.max_by(F.struct(*WEATHER_METRICS), F.struct("response_id", "pos"))
    weather = fetched.groupBy("city", "date").agg(latest.alias("w")).select("city", "date", "w.*")
    city = Window.partitionBy("city")
    rows = daily.select("city", "date", "aqi_mean").join(weather, ["city", "date"]).dropna()
    rows = rows.select(
        "city", "date", "aqi_mean", F.avg("aqi_mean").over(city).alias("mean"),
        *[(F.col(m) - F.avg(m).over(city)).alias(m) for m in WEATHER_METRICS],
        *[F.sum(F.col(m) * F.col(m)).over(city).alias(f"{m}_size") for m in WEATHER_METRICS])
    rows = rows.withColumn("rest", F.col("aqi_mean") - F.col("mean"))
    for i, m in enumerate(WEATHER_METRICS):
        size = F.sum(F.col(m) * F.col(m)).over(city)

        def without(column: str):
            """The column less its part along this measure; rounding errors are no measure."""
            share = F.sum(F.col(column) * F.col(m)).over(city) / size
            return F.col(column) - F.when(size > F.col(f"{m}_size") * 1e-20, share * F.col(m)).otherwise(0.0)

        rows = rows.withColumns({c: without(c) for c in (*WEATHER_METRICS[i + 1:], "rest")})
    return rows.select("city", "date", "aqi_mean", (F.col("aqi_mean") - F.col("rest")).alias("expected_aqi"),
                       (F.col("mean") + F.col("rest")).alias("adjusted_aqi"))
