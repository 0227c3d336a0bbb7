"""Station readings: typing, quarantine, daily means and reading-level checks.

The readings table is the only large input.  Means come from exact integer sums,
which combine map-side.  Readings that need their station's city are moved once,
to meet it, and then leave only sums per city and day; a station that sends a
large share of all rows is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.dates import hours_after, iso_date, utc_day_start_micros
from airshed.functions.rounding import UNIT_SCALE, exact_mean_r1, exact_units
from airshed.operators.registry import station_registry
from airshed.session import job_folder


def typed_readings(air_quality: DataFrame) -> DataFrame:
    """Readings with ``date_text`` kept, ``date`` parsed strictly and NaN CO2 as null."""
    return air_quality.select(
        "station_id", iso_date("date").alias("date"), F.col("date").alias("date_text"),
        "aqi", F.nanvl("co2_ppm", F.lit(None).cast("double")).alias("co2_ppm"),
        "loaded_at")


def known_station_ids(station_meta: DataFrame) -> DataFrame:
    """Distinct registered ids, flagged ``registered = true`` for left joins."""
    return station_meta.select("station_id").distinct().withColumn("registered", F.lit(True))


#: Every task gets the list of unregistered stations if it is no longer than this.
LISTED_STATIONS = 1_000_000


def unregistered_stations(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored ids, flagged ``unregistered = true``, of stations that send readings but are not in ``registry``.

    They are few as a rule, so that readings can be told apart where they are,
    while meeting the whole registry would move and sort them all.  Only a list
    longer than ``LISTED_STATIONS`` is left to Spark to join as it sees fit.
    """
    path = job_folder(readings.sparkSession, "unregistered_stations")
    # An anti join would be moved ahead of the distinct, and so take every reading.
    (readings.where(F.col("station_id").isNotNull()).select("station_id").distinct()
     .join(known_station_ids(registry), "station_id", "left").where(F.col("registered").isNull())
     .select("station_id", F.lit(True).alias("unregistered")).write.parquet(path))
    found = readings.sparkSession.read.parquet(path)
    return F.broadcast(found) if found.count() <= LISTED_STATIONS else found


def ingest_air_quality(air_quality: DataFrame, registry: DataFrame) -> DataFrame:
    """Every reading with a ``reason``: null for valid rows, else the first of
    ``null_station``, ``unknown_station`` and ``bad_date`` that applies.

    ``registry`` has one row per station.
    """
    typed = typed_readings(air_quality).join(unregistered_stations(air_quality, registry), "station_id", "left")
    reason = (F.when(F.col("station_id").isNull(), "null_station")
              .when(F.col("unregistered"), "unknown_station")
              .when(F.col("date").isNull(), "bad_date"))
    return typed.select("station_id", "date", "date_text", "aqi", "co2_ppm", "loaded_at",
                        reason.alias("reason"))


def usable_readings(air_quality: DataFrame) -> DataFrame:
    """Readings with a station id and a valid date (repeats kept)."""
    return (typed_readings(air_quality)
            .where(F.col("station_id").isNotNull() & F.col("date").isNotNull()))


def exact_sums(readings: DataFrame, *keys: str) -> DataFrame:
    """Exact sums and counts of usable readings per ``keys``."""
    return readings.groupBy(*keys).agg(
        F.sum("aqi").alias("aqi_units"),
        F.count("aqi").alias("aqi_n"),
        F.sum(exact_units("co2_ppm")).alias("co2_units"),
        F.count("co2_ppm").alias("co2_n"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("loaded_at").alias("last_loaded_at"))


def finish_means(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Turn summed units and counts into the r1 exact means."""
    return agg.select(
        *keys,
        exact_mean_r1(F.col("aqi_units"), F.col("aqi_n"), 1).alias("aqi_mean"),
        exact_mean_r1(F.col("co2_units"), F.col("co2_n"), UNIT_SCALE).alias("co2_mean"),
        F.col("n_readings").cast("long").alias("n_readings"),
        "last_loaded_at")


#: Readings meet their cities by the day, in this many turns, and by this many groups of stations.
DAY_TURNS = 32
STATION_GROUPS = 8


def dealt_by_day(rows: DataFrame, station_group) -> DataFrame:
    """Rows with a ``date`` dealt out by its ``turn`` and by their ``group`` of stations."""
    # Otherwise a join moves rows again that were not dealt out by all of its keys.
    rows.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return rows.withColumns({"group": station_group, "turn": F.pmod(F.unix_date("date"), F.lit(DAY_TURNS))}).repartition(
        "turn", "group")


def met_by_day(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """``with_city`` with the ``turn`` and ``group`` that the rows are dealt out by."""
    group = F.pmod(F.xxhash64("station_id"), F.lit(STATION_GROUPS))
    named = cities.where(F.col("city").isNotNull()).select(
        "station_id", "city", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(DAY_TURNS - 1))).alias("turn"))
    return dealt_by_day(readings, group).join(
        named.repartition("turn", "group").hint("shuffle_hash"), ["turn", "group", "station_id"])


def with_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Dated readings tagged with the ``city`` of their station; those without one drop out.

    ``cities`` has one row per station.  Readings of one day meet in few tasks, so
    that sums per city and day shrink there and little is moved again; a busy
    station is spread over its days.  For this each station's city is repeated for
    every turn of days.  Its part of each task is small enough to be hashed, so
    readings are not sorted.
    """
    return met_by_day(readings, cities).drop("turn", "group")


def city_partials(partials: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Sums or counts per station tagged with the city of each station's first
    registration; unregistered stations and null cities drop out."""
    cities = station_registry(station_meta).where(F.col("city").isNotNull()) \
        .select("station_id", "city")
    return partials.join(cities, "station_id")


def city_daily_stats(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Per city and date: r1 exact means, ``n_readings`` and ``last_loaded_at``."""
    sums = exact_sums(city_readings(air_quality, station_meta), "city", "date")
    return finish_means(sums, ["city", "date"])


def city_daily_means(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Mean AQI and CO2 per city and day: the base table of every report."""
    return city_daily_stats(air_quality, station_meta).select(
        "city", "date", "aqi_mean", "co2_mean")


def station_daily_means(air_quality: DataFrame) -> DataFrame:
    """Mean AQI and CO2 per station and day, registered or not."""
    sums = exact_sums(usable_readings(air_quality), "station_id", "date")
    return finish_means(sums, ["station_id", "date"]).select(
        "station_id", "date", "aqi_mean", "co2_mean", "n_readings")


def station_completeness(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """First and last reported day per station, and how many days between
    them have at least one reading."""
    days = usable_readings(air_quality).groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("reported_days"))
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return (days.join(known_station_ids(station_meta), "station_id", "left")
            .select("station_id", F.coalesce("registered", F.lit(False)).alias("registered"),
                    "first_date", "last_date", expected.alias("expected_days"),
                    "reported_days",
                    (expected - F.col("reported_days")).alias("missing_days"),
                    (F.col("reported_days") / expected).alias("completeness")))


def unknown_station_readings(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Per unregistered station id: row counts, valid-date span and load span."""
    typed = typed_readings(air_quality).where(F.col("station_id").isNotNull())
    per_station = typed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("date").alias("n_valid_date"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    # An anti join would be moved ahead of the counting, and so take every reading.
    return per_station.join(known_station_ids(station_meta), "station_id", "left").where(
        F.col("registered").isNull()).drop("registered")


def late_arrival_summary(air_quality: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per reading day: rows, rows loaded over ``late_after_days`` days after
    the day ended, the largest and the lower-median lateness in whole hours."""
    typed = typed_readings(air_quality).where(F.col("date").isNotNull())
    day_end = utc_day_start_micros("date", 1)
    late_micros = F.unix_micros("loaded_at") - day_end
    hours = hours_after("loaded_at", day_end)
    rows = typed.select("date", late_micros.alias("late_micros"), hours.alias("hours"))
    # Lower median of whole hours: the smallest value whose cumulative count
    # reaches half, computed from an hours histogram per day (bounded size).
    hist = rows.groupBy("date", "hours").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("late_micros") > late_after_days * 86_400_000_000).alias("late"))
    w = Window.partitionBy("date").orderBy("hours")
    ranked = hist.select("date", "hours", "c", "late",
                         F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                         F.sum("c").over(Window.partitionBy("date")).alias("n"))
    return ranked.groupBy("date").agg(
        F.sum("c").alias("n_rows"), F.sum("late").alias("n_late"),
        F.max("hours").alias("max_hours_late"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("hours"))).alias("median_hours_late"))


#: A station's rows are compared with each other in this many parts.
STATION_PARTS = 32


def station_data_quality(air_quality: DataFrame) -> DataFrame:
    """Per station id: counts of bad dates, null and spiking AQI, null and NaN
    CO2, and repeated rows."""
    # A station's rows stay together, in a few parts if it is busy, so that they are moved once.
    part = F.pmod(F.xxhash64("loaded_at"), F.lit(STATION_PARTS))
    # Grouping treats null as equal to null and NaN as equal to NaN.
    distinct = (air_quality.where(F.col("station_id").isNotNull()).withColumn("part", part)
                .repartition("station_id", "part")
                .groupBy("station_id", "part", "date", "aqi", "co2_ppm", "loaded_at").count())

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return distinct.groupBy("station_id").agg(
        F.sum("count").alias("n_rows"),
        rows_where(iso_date("date").isNull()).alias("n_bad_date"),
        rows_where(F.col("aqi").isNull()).alias("n_null_aqi"),
        rows_where(F.col("aqi") > 500).alias("n_spike"),
        rows_where(F.col("co2_ppm").isNull()).alias("n_null_co2"),
        rows_where(F.isnan("co2_ppm")).alias("n_nan_co2"),
        (F.sum("count") - F.count(F.lit(1))).alias("n_repeats"))


def dedup_readings(air_quality: DataFrame) -> DataFrame:
    """One row per distinct (station_id, date text, aqi, co2_ppm), with the
    first and last load time and the number of copies.

    Most readings come once, so they are moved as they are and grouped afterwards.
    """
    return air_quality.repartition("station_id", "date").groupBy("station_id", "date", "aqi", "co2_ppm").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("n_copies"))


def city_readings(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Usable readings tagged with their station's registered city (null
    cities and unregistered stations drop out), repeats kept."""
    return with_city(usable_readings(air_quality), station_registry(station_meta))


def approx_city_aqi_quantiles(air_quality: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Median, p90 and p99 of single AQI readings per city.

    Readings become a histogram per station before they meet the registry, then
    one per city.  AQI takes few distinct values, so the histograms are smaller
    than a quantile sketch and their ranks are exact.
    """
    hist = (usable_readings(air_quality).where(F.col("aqi").isNotNull())
            .groupBy("station_id", "aqi").agg(F.count(F.lit(1)).alias("c")))
    per_city = city_partials(hist, station_meta).groupBy("city", "aqi").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("city")
    upto = w.orderBy("aqi").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_city.select("city", "aqi", "c", F.sum("c").over(upto).alias("cum"),
                             F.sum("c").over(w).alias("n"))

    def quantile(percent: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * percent, F.col("aqi"))).alias(f"p{percent}")

    return ranked.groupBy("city").agg(F.sum("c").alias("n_values"), *map(quantile, (50, 90, 99)))


def approx_distinct_stations_per_city_day(air_quality: DataFrame,
                                          station_meta: DataFrame) -> DataFrame:
    """Reporting stations per city and day, with the number of used readings.

    Readings are first counted per station and day, which leaves one row for
    each station to count; that is exact and smaller than a sketch per city.
    """
    per_day = usable_readings(air_quality).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("n"))
    return city_partials(per_day, station_meta).groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("n").alias("n_readings"))


#: The city daily means in plain SQL (DuckDB dialect, over views named like
#: the input tables), used to check the DataFrame plan on small data.  Means
#: are taken from integer sums in tenths, so the half-even rounding is exact.
CITY_DAILY_MEANS_SQL = r"""
WITH registry AS (
    SELECT station_id, arg_min(city, src_order) AS city
    FROM station_meta GROUP BY station_id
),
used AS (
    SELECT r.city, CAST(a.date AS DATE) AS date, a.aqi,
           CASE WHEN isnan(a.co2_ppm) THEN NULL ELSE a.co2_ppm END AS co2
    FROM air_quality a JOIN registry r ON a.station_id = r.station_id
    WHERE regexp_full_match(a.date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(a.date AS DATE) IS NOT NULL
      AND r.city IS NOT NULL
)
SELECT city, date,
       round_even(sum(aqi) * 10.0 / count(aqi), 0) / 10 + 0.0 AS aqi_mean,
       round_even(sum(round(co2 * 10)) * 1.0 / count(co2), 0) / 10 + 0.0 AS co2_mean
FROM used GROUP BY city, date
"""


def heavy_stations(air_quality: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations sending more than ``min_share`` of all rows with a station id.

    Per-station counts combine map-side, so the count is exact and cheap;
    the grand total is a one-row aggregate, broadcast to the counts.
    """
    rows = air_quality.where(F.col("station_id").isNotNull())
    counts = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("n_total")).withColumn("k", F.lit(1))
    joined = counts.withColumn("k", F.lit(1)).join(F.broadcast(total), "k")
    return (joined.where(F.col("est_rows") > F.col("n_total") * F.lit(min_share))
            .select("station_id", "est_rows",
                    (F.col("est_rows") / F.col("n_total")).alias("share")))


def _weighted_median(hist: DataFrame, key: str, value: str, count: str, name: str) -> DataFrame:
    """``hist`` with ``name``, the exact median per ``key`` of values given as (value, count)
    pairs: the middle value, or the mean of the two middle ones for an even total."""
    whole = Window.partitionBy(key)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumns({"cum": F.sum(count).over(upto), "n": F.sum(count).over(whole)})
    lo = F.min(F.when(F.col("cum") >= F.floor((F.col("n") + 1) / 2), F.col(value))).over(whole)
    hi = F.min(F.when(F.col("cum") >= F.floor(F.col("n") / 2) + 1, F.col(value))).over(whole)
    return ranked.withColumn(name, (lo + hi) / 2).drop("cum", "n")


#: Scales the median absolute deviation to a standard deviation under normality.
MAD_SCALE = 1.4826


def robust_reading_outliers(air_quality: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings whose AQI sits more than ``threshold`` robust deviations
    (|aqi - median| / (1.4826 * MAD)) from their station's median.

    Median and MAD are exact, computed from per-station histograms of AQI
    values (bounded by the number of distinct values, not by readings), so
    a station sending a large share of rows is never gathered in one task.
    """
    rows = usable_readings(air_quality).where(F.col("aqi").isNotNull())
    hist = rows.groupBy("station_id", "aqi").agg(F.count(F.lit(1)).alias("c"))
    # Both medians are added to the histogram where it is, so that it is made and moved to its station once.
    centred = _weighted_median(hist.withColumn("v", F.col("aqi").cast("double")), "station_id", "v", "c", "med")
    spread = _weighted_median(centred.withColumn("d", F.abs(F.col("aqi") - F.col("med"))), "station_id", "d", "c", "mad")
    score = F.col("d") / (F.lit(MAD_SCALE) * F.col("mad"))
    # The histogram is scored, not the readings, which then meet the few far values only and need no sorting.
    far = (spread.where(F.col("mad") != 0)
           .select("station_id", "aqi", score.alias("score")).where(F.col("score") > threshold))
    return rows.join(far.hint("shuffle_hash"), ["station_id", "aqi"]).select(
        "station_id", "date", "aqi", "loaded_at", "score")


_CLIPPED = "station_id string, n_kept long, n_removed long, rounds long, clipped_mean double"


def _clip(v, c, k: float) -> tuple:
    """(kept, removed, rounds, mean) of the values ``v`` that occur ``c`` times each."""
    import numpy as np

    keep = np.ones(len(v), dtype=bool)
    rounds = 0
    while True:
        rounds += 1
        w = c * keep
        n = w.sum()
        m = (v * w).sum() / n
        s = np.sqrt((w * (v - m) ** 2).sum() / n)
        if s == 0:
            break
        drop = keep & (np.abs(v - m) > k * s)
        if not drop.any():
            break
        keep &= ~drop
    return int((c * keep).sum()), int((c * ~keep).sum()), rounds, float(m)


def sigma_clipped_station_means(air_quality: DataFrame, k: float = 3.0) -> DataFrame:
    """Per station, the mean AQI after repeatedly dropping values more than
    ``k`` population standard deviations from the mean of those kept.

    Readings are first reduced map-side to a per-station histogram of AQI
    values; the iteration then runs on the histograms (at most the number of
    distinct AQI values each), many stations at a time, so no station's readings
    are ever gathered in one task.
    """
    import pandas as pd

    def clip(batches):
        for stations in batches:
            found = [_clip(v.astype("float64"), c.astype("float64"), k) for v, c in zip(stations["v"], stations["c"])]
            yield pd.DataFrame([(s, *f) for s, f in zip(stations["station_id"], found)],
                               columns=["station_id", "n_kept", "n_removed", "rounds", "clipped_mean"])

    rows = usable_readings(air_quality).where(F.col("aqi").isNotNull())
    hist = rows.groupBy("station_id", "aqi").agg(F.count(F.lit(1)).alias("c"))
    stations = hist.groupBy("station_id").agg(F.collect_list(F.struct("aqi", "c")).alias("h"))
    return stations.select("station_id", F.col("h.aqi").alias("v"), F.col("h.c").alias("c")).mapInPandas(clip, schema=_CLIPPED)
