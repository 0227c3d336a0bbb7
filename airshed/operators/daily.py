"""Analytics over the city daily series (one row per city and day).

Every function here takes the small city-day table (``city_daily_means``,
at most cities x days rows whatever the number of readings) and derives
reports from it with grouped aggregates and windows partitioned by city.
A city's daily series is bounded by the calendar, not by how many stations
or readings it has, so a window over one city stays small even when that
city sends a third of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import aqi_category
from airshed.functions.dates import iso_date, month_start
from airshed.functions.rounding import UNIT_SCALE, exact_mean_r1, exact_units
from airshed.operators.readings import STATION_GROUPS, dealt_by_day, met_by_day

#: AQI above this marks an exceedance day.
EXCEEDANCE_AQI = 100.0


def _mean_r1_of_r1(col: str) -> tuple:
    """Exact sum and count of a one-decimal column, for an exact r1 mean."""
    return (F.sum(exact_units(col, 10)).alias(f"{col}_units"),
            F.count(col).alias(f"{col}_n"))


def city_monthly_summary(daily: DataFrame) -> DataFrame:
    """Per city and month: days, mean / max / min AQI, mean CO2 and days over 100."""
    agg = daily.groupBy("city", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        *_mean_r1_of_r1("aqi_mean"), *_mean_r1_of_r1("co2_mean"),
        F.max("aqi_mean").alias("aqi_max"), F.min("aqi_mean").alias("aqi_min"),
        F.count(F.when(F.col("aqi_mean") > EXCEEDANCE_AQI, 1)).alias("days_over_100"))
    return agg.select(
        "city", "month_start", "n_days",
        exact_mean_r1(F.col("aqi_mean_units"), F.col("aqi_mean_n"), 10).alias("aqi_avg"),
        "aqi_max", "aqi_min",
        exact_mean_r1(F.col("co2_mean_units"), F.col("co2_mean_n"), 10).alias("co2_avg"),
        "days_over_100")


def aqi_category_day_counts(daily: DataFrame) -> DataFrame:
    """Days per city and AQI category, with the share of the city's days."""
    counts = daily.groupBy("city", aqi_category("aqi_mean").alias("aqi_category")) \
        .agg(F.count(F.lit(1)).alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy("city"))
    return counts.select("city", "aqi_category", "n_days",
                         (F.col("n_days") / total).alias("share"))


def worst_days_per_city(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-AQI days per city, ties broken by the earlier date."""
    w = Window.partitionBy("city").orderBy(F.col("aqi_mean").desc(), F.col("date").asc())
    return (daily.where(F.col("aqi_mean").isNotNull())
            .select("city", F.row_number().over(w).alias("rank"), "date", "aqi_mean")
            .where(F.col("rank") <= n))


def exceedance_streaks(daily: DataFrame, threshold: float = EXCEEDANCE_AQI) -> DataFrame:
    """Maximal runs of consecutive days with ``aqi_mean`` above ``threshold``.

    Gaps and islands: within a run, date minus the row number is constant.
    """
    over = daily.where(F.col("aqi_mean") > threshold)
    w = Window.partitionBy("city").orderBy("date")
    island = F.date_sub("date", F.row_number().over(w).cast("int"))
    return (over.select("city", "date", "aqi_mean", island.alias("island"))
            .groupBy("city", "island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"), F.max("aqi_mean").alias("max_aqi_mean"))
            .select("city", "start_date", "end_date", "n_days", "max_aqi_mean"))


def city_series_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing days between each city's first and last day."""
    w = Window.partitionBy("city").orderBy("date")
    prev = F.lag("date").over(w)
    steps = daily.select("city", "date", prev.alias("prev"))
    return (steps.where(F.datediff("date", "prev") > 1)
            .select("city", F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end"),
                    (F.datediff("date", "prev") - 1).cast("long").alias("n_days")))


def date_spine(air_quality: DataFrame, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (default: the valid reading
    span), with ``i`` counting days from ``start``.

    The bounds are one global min/max aggregate; the days are generated by
    ``sequence`` on a single row, so nothing is collected to the driver.
    """
    dates = air_quality.select(iso_date("date").alias("d"))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    lo = F.to_date(F.lit(start)) if start else F.col("lo")
    hi = F.to_date(F.lit(end)) if end else F.col("hi")
    span = bounds.select(lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    return span.select(
        F.posexplode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("i", "date")
    ).select(F.col("i").cast("int"), "date")


def city_rank_by_month(monthly: DataFrame) -> DataFrame:
    """Cities ranked per month by mean AQI, worst first (dense rank) with the
    share of cities that were strictly worse."""
    w = Window.partitionBy("month_start").orderBy(F.col("aqi_avg").desc())
    return (monthly.where(F.col("aqi_avg").isNotNull())
            .select("month_start", "city", "aqi_avg",
                    F.dense_rank().over(w).cast("long").alias("rank"),
                    F.percent_rank().over(w).alias("pct_rank")))


def aqi_category_transitions(daily: DataFrame) -> DataFrame:
    """Counts of day-to-next-day AQI category changes per city."""
    w = Window.partitionBy("city").orderBy("date")
    cat = aqi_category("aqi_mean")
    pairs = daily.select(
        "city", cat.alias("from_category"),
        F.lead(cat).over(w).alias("to_category"),
        F.datediff(F.lead("date").over(w), "date").alias("step"))
    counts = (pairs.where(F.col("step") == 1)
              .groupBy("city", "from_category", "to_category")
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("city", "from_category"))
    return counts.select("city", "from_category", "to_category", "n",
                         (F.col("n") / total).alias("share"))


def co2_trend_per_city(daily: DataFrame, origin: str = "2024-01-01") -> DataFrame:
    """Least-squares slope per day of daily CO2 and AQI for each city."""
    x = F.datediff("date", F.to_date(F.lit(origin))).cast("double")
    rows = daily.select("city", x.alias("x"), "co2_mean", "aqi_mean")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("co2_mean", "x").alias("co2_slope"),
        F.regr_slope("aqi_mean", "x").alias("aqi_slope"))


def _constant(column: str):
    """Whether all values are equal; a variance may miss that by a rounding error."""
    return F.min(column) == F.max(column)


def co2_renewable_regression(daily: DataFrame, energy_latest: DataFrame,
                             min_pairs: int = 3) -> DataFrame:
    """Per city OLS line of daily CO2 on renewable share, with r2."""
    pairs = (daily.select("city", "date", "co2_mean")
             .join(energy_latest.select("city", "date", "renewable_pct"), ["city", "date"])
             .where(F.col("co2_mean").isNotNull() & F.col("renewable_pct").between(0, 100)))
    fit = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.var_pop("renewable_pct").alias("vx"),
        F.var_pop("co2_mean").alias("vy"),
        F.covar_pop("co2_mean", "renewable_pct").alias("cov"),
        F.avg("renewable_pct").alias("mx"), F.avg("co2_mean").alias("my"),
        _constant("renewable_pct").alias("flat_x"), _constant("co2_mean").alias("flat_y"))
    slope = F.try_divide("cov", "vx")
    return (fit.where((F.col("n_pairs") >= min_pairs) & ~F.col("flat_x"))
            .select("city", "n_pairs", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(~F.col("flat_y"), F.try_divide(F.col("cov") * F.col("cov"),
                                                          F.col("vx") * F.col("vy"))).alias("r2")))


WEATHER_METRICS = ("t2m_mean", "rh_mean", "wind_mean")


def aqi_weather_correlation(daily: DataFrame, weather: DataFrame,
                            min_pairs: int = 3) -> DataFrame:
    """Pearson r of daily AQI with each fetched weather measure, per city."""
    joined = daily.select("city", "date", "aqi_mean").join(
        weather.select("city", "date", *WEATHER_METRICS), ["city", "date"])
    # One row per (city, date, metric): a stack, not a join, so the pairs
    # are read once.
    stacked = joined.select(
        "city", "aqi_mean",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                            for m in WEATHER_METRICS])).alias("m")
    ).select("city", "aqi_mean", "m.metric", "m.v")
    pairs = stacked.where(F.col("aqi_mean").isNotNull() & F.col("v").isNotNull())
    agg = pairs.groupBy("city", "metric").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.covar_pop("aqi_mean", "v").alias("cov"),
        (F.stddev_pop("aqi_mean") * F.stddev_pop("v")).alias("spread"),
        _constant("aqi_mean").alias("flat_x"), _constant("v").alias("flat_y"))
    usable = (F.col("n_pairs") >= min_pairs) & ~F.col("flat_x") & ~F.col("flat_y")
    return agg.select("city", "metric", "n_pairs",
                      F.when(usable, F.try_divide("cov", "spread")).alias("r"))


def station_bias(station_daily: DataFrame, daily: DataFrame, registry: DataFrame) -> DataFrame:
    """How far each registered station's daily AQI sits from its city's mean.

    The stations' days stay where they met their city; the city's means, which are
    few, are repeated for every group of stations and come to them.
    """
    stations = met_by_day(station_daily.where(F.col("aqi_mean").isNotNull()).select(
        "station_id", "date", F.col("aqi_mean").alias("s")), registry)
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STATION_GROUPS - 1).cast("long")))
    means = dealt_by_day(daily.where(F.col("aqi_mean").isNotNull()).select(
        "city", "date", F.col("aqi_mean").alias("c"), groups.alias("station_group")), F.col("station_group"))
    pairs = (stations.join(means.drop("station_group").hint("shuffle_hash"), ["turn", "group", "city", "date"])
             .select("station_id", "city", (F.col("s") - F.col("c")).alias("d")))

    def mean(d):
        """From an exact sum, which does not depend on the order of the days."""
        return F.sum(exact_units(d)) / F.lit(float(UNIT_SCALE)) / F.count(F.lit(1))

    return pairs.groupBy("station_id", "city").agg(
        F.count(F.lit(1)).alias("n_days"), mean("d").alias("mean_diff"),
        mean(F.abs("d")).alias("mean_abs_diff"), F.max(F.abs("d")).alias("max_abs_diff"))


SMOOTHING_ALPHA = 0.3


def daily_aqi_smoothing(daily: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Exponentially smoothed daily AQI per city.

    Each value depends on the one before, so a city's days are folded in order;
    they are few, however many readings lie behind them.
    """
    def step(done, day):
        last, value = F.element_at(done, -1)["smoothed"], day["aqi_mean"]
        smoothed = F.coalesce(F.lit(alpha) * value + F.lit(1 - alpha) * last, value, last)
        return F.concat(done, F.array(F.struct(day["date"].alias("date"), value.alias("aqi_mean"),
                                               smoothed.alias("smoothed"))))

    start = F.expr("array(struct(cast(null as date) as date, cast(null as double) as aqi_mean, "
                   "cast(null as double) as smoothed))")
    days = daily.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("date", "aqi_mean"))).alias("days"))
    return (days.select("city", F.inline(F.aggregate("days", start, step)))
            .where(F.col("date").isNotNull()))


def city_series_interpolation(daily: DataFrame) -> DataFrame:
    """Each city's series over every day from its first to last day, missing
    days filled on the straight line between the nearest known values."""
    # Each day brings the missing ones after it, so the daily means are computed once.
    until = F.date_sub(F.lead("date").over(Window.partitionBy("city").orderBy("date")), 1)
    days = daily.select("city", F.col("date").alias("day"), "aqi_mean", "co2_mean", until.alias("until")).withColumn(
        "date", F.explode(F.sequence("day", F.greatest("day", "until"))))
    known = F.col("date") == F.col("day")
    full = days.select("city", "date", F.when(known, F.col("aqi_mean")).alias("aqi_mean"),
                       F.when(known, F.col("co2_mean")).alias("co2_mean"), known.alias("known"))
    before = Window.partitionBy("city").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("city").orderBy("date") \
        .rowsBetween(1, Window.unboundedFollowing)

    def line(col: str):
        d = F.unix_date("date")
        known_day = F.when(F.col(col).isNotNull(), d)
        d0 = F.last(known_day, ignorenulls=True).over(before)
        v0 = F.last(col, ignorenulls=True).over(before)
        d1 = F.first(known_day, ignorenulls=True).over(after)
        v1 = F.first(col, ignorenulls=True).over(after)
        return v0 + (v1 - v0) * (d - d0) / (d1 - d0)

    filled = ~F.col("known")
    return full.select(
        "city", "date",
        F.when(filled, line("aqi_mean")).otherwise(F.col("aqi_mean")).alias("aqi_mean"),
        F.when(filled, line("co2_mean")).otherwise(F.col("co2_mean")).alias("co2_mean"),
        filled.alias("filled"))


def energy_coverage(daily: DataFrame, energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Per city: report days, and how many have energy (once or repeated) and weather."""
    e = (energy.select("city", iso_date("date").alias("date"))
         .where(F.col("date").isNotNull())
         .groupBy("city", "date").agg(F.count(F.lit(1)).alias("n_energy")))
    w = weather.select("city", "date").distinct().withColumn("has_weather", F.lit(True))
    per_day = (daily.select("city", "date")
               .join(e, ["city", "date"], "left").join(w, ["city", "date"], "left"))
    covered = per_day.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("n_energy").alias("n_with_energy"),
        F.count("has_weather").alias("n_with_weather"),
        F.count(F.when(F.col("n_energy") > 1, 1)).alias("n_energy_repeats"))
    energy_only = (energy.select("city").distinct()
                   .join(daily.select("city").distinct(), "city", "left_anti")
                   .select("city", *[F.lit(0).cast("long").alias(c) for c in
                                     ("n_days", "n_with_energy", "n_with_weather",
                                      "n_energy_repeats")]))
    return covered.unionByName(energy_only)


def city_day_availability(city_profiles: DataFrame, daily: DataFrame, energy: DataFrame,
                          fetched_weather: DataFrame, responses: DataFrame,
                          start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Every profiled city and day of the period, flagging which inputs exist.

    The grid is generated per city row; each input contributes a distinct
    (city, date) key set joined on the grid, so no side is ever paired row
    by row with another.
    """
    grid = city_profiles.select(
        "city", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .alias("date"))

    def flag(keys: DataFrame, name: str) -> DataFrame:
        return keys.select("city", "date").distinct().withColumn(name, F.lit(True))

    energy_keys = energy.select("city", iso_date("date").alias("date")) \
        .where(F.col("date").isNotNull())
    ranges = (responses.select("city", iso_date("start_date").alias("s"),
                               iso_date("end_date").alias("e"))
              .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
              .distinct())
    requested = ranges.select("city", F.explode(F.sequence("s", "e")).alias("date"))
    out = grid
    for keys, name in ((daily, "has_readings"), (energy_keys, "has_energy"),
                       (fetched_weather, "has_fetched_weather"),
                       (requested, "weather_requested")):
        out = out.join(flag(keys, name), ["city", "date"], "left")
    return out.select("city", "date", *[F.coalesce(c, F.lit(False)).alias(c) for c in
                                        ("has_readings", "has_energy", "has_fetched_weather",
                                         "weather_requested")])


#: Reference SQL (DuckDB dialect) for the reports above that SQL states
#: directly; each reads a view ``city_daily_means`` holding the base table.
CITY_MONTHLY_SUMMARY_SQL = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) AS n_days,
       round_even(sum(round(aqi_mean * 10)) * 1.0 / count(aqi_mean), 0) / 10 + 0.0 AS aqi_avg,
       max(aqi_mean) AS aqi_max, min(aqi_mean) AS aqi_min,
       round_even(sum(round(co2_mean * 10)) * 1.0 / count(co2_mean), 0) / 10 + 0.0 AS co2_avg,
       count(*) FILTER (WHERE aqi_mean > 100) AS days_over_100
FROM city_daily_means GROUP BY 1, 2
"""

WORST_DAYS_PER_CITY_SQL = """
SELECT city, rank, date, aqi_mean FROM (
    SELECT city, date, aqi_mean,
           row_number() OVER (PARTITION BY city ORDER BY aqi_mean DESC, date) AS rank
    FROM city_daily_means WHERE aqi_mean IS NOT NULL)
WHERE rank <= 10
"""

EXCEEDANCE_STREAKS_SQL = """
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       max(aqi_mean) AS max_aqi_mean
FROM (SELECT city, date, aqi_mean,
             date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g
      FROM city_daily_means WHERE aqi_mean > 100)
GROUP BY city, g
"""

CITY_SERIES_GAPS_SQL = """
SELECT city, prev + 1 AS gap_start, date - 1 AS gap_end, (date - prev) - 1 AS n_days
FROM (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev
      FROM city_daily_means)
WHERE date - prev > 1
"""

AQI_CATEGORY_DAY_COUNTS_SQL = """
SELECT city, aqi_category, count(*) AS n_days,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY city) AS share
FROM (SELECT city, CASE
        WHEN aqi_mean BETWEEN 0 AND 50 THEN 'Good'
        WHEN aqi_mean BETWEEN 51 AND 100 THEN 'Moderate'
        WHEN aqi_mean BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
        WHEN aqi_mean BETWEEN 151 AND 200 THEN 'Unhealthy'
        WHEN aqi_mean BETWEEN 201 AND 300 THEN 'Very Unhealthy'
        WHEN aqi_mean BETWEEN 301 AND 500 THEN 'Hazardous'
        ELSE 'Out of Range' END AS aqi_category
      FROM city_daily_means)
GROUP BY city, aqi_category
"""
