"""Logged weather API responses: validity, flattening and the synthetic fallback.

A response body is JSON with an object ``daily`` of index-aligned arrays.
Bodies are parsed with ``from_json`` into string maps first, which keeps a
JSON ``null`` (key present, value null) apart from a missing key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.dates import iso_date
from airshed.functions.noise import keyed_normal
from airshed.functions.rounding import r1

#: API field -> output column, in output order.
METRICS = (("temperature_2m_mean", "t2m_mean"),
           ("relative_humidity_2m_mean", "rh_mean"),
           ("windspeed_10m_mean", "wind_mean"))

WEATHER_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("t2m_mean", T.DoubleType()), T.StructField("rh_mean", T.DoubleType()),
    T.StructField("wind_mean", T.DoubleType()),
    T.StructField("weather_source", T.StringType())])

DEFAULT_SEED = 42


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def is_json(text: str) -> Column:
    """Whether a column's whole text is one JSON value.

    Spark's parsers stop at the end of the first value.  Text after it breaks an
    object or a list that is built around the column, so both must parse.
    """
    wrapped = [F.concat(F.lit(before), F.col(text), F.lit(after)) for before, after in (('{"a":', ',"b":0}'), ("[", "]"))]
    return F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull()


def parse_attempts(responses: DataFrame) -> DataFrame:
    """One row per distinct attempt with parsed arrays and ``failure``: null
    for a usable attempt, else why it failed (``timeout``, ``http_error``,
    ``transport_error``, ``invalid_json``, ``null_daily``, ``null_time``,
    ``null_metric``, ``bad_metric``, ``missing_metric`` or ``short_metric``).
    A JSON value other than an object is usable and has no days."""
    top = F.from_json("body", "map<string,string>")
    base = responses.dropDuplicates(["response_id"]).withColumn("_top", top)
    t, d = F.col("_top"), F.col("_daily")
    base = base.withColumn("_daily", F.from_json(F.try_element_at(t, F.lit("daily")),
                                                 "map<string,string>"))
    cols = {"_time": F.from_json(F.try_element_at(d, F.lit("time")), "array<string>")}
    for api, out in METRICS:
        cols["_" + out] = F.from_json(F.try_element_at(d, F.lit(api)), "array<double>")
    parsed = base.withColumns(cols).withColumn(
        "_n", F.coalesce(F.size("_time"), F.lit(0)))
    n = F.col("_n")

    def raw(key: str) -> Column:
        return F.try_element_at(d, F.lit(key))

    daily_null = _has(t, "daily") & F.try_element_at(t, F.lit("daily")).isNull()
    time_null = _has(d, "time") & raw("time").isNull()
    metric_null = F.lit(False)
    metric_bad = F.lit(False)
    metric_missing = F.lit(False)
    metric_short = F.lit(False)
    for api, out in METRICS:
        present = _has(d, api)
        metric_null = metric_null | (present & raw(api).isNull())
        metric_bad = metric_bad | (present & raw(api).isNotNull() & F.col("_" + out).isNull())
        metric_missing = metric_missing | ((n > 1) & ~present)
        metric_short = metric_short | ((n > 1) & present & (F.size("_" + out) < n))
    status = F.col("status")
    failure = (F.when(status.isNull(), "timeout")
               .when((status < 200) | (status > 299), "http_error")
               .when(F.col("error").isNotNull(), "transport_error")
               .when(~is_json("body"), "invalid_json")
               .when(daily_null, "null_daily")
               .when(time_null, "null_time")
               .when(metric_null, "null_metric")
               .when(metric_bad, "bad_metric")
               .when(metric_missing, "missing_metric")
               .when(metric_short, "short_metric"))
    return parsed.withColumn("failure", failure)


def latest_usable_attempts(attempts: DataFrame) -> DataFrame:
    """Per requested (city, start_date, end_date): the usable attempt with
    the latest ``requested_at``, then the highest ``response_id``."""
    usable = attempts.where(F.col("failure").isNull())
    payload = F.struct("response_id", "_time", "_t2m_mean", "_rh_mean", "_wind_mean")
    order = F.struct("requested_at", "response_id")
    return (usable.groupBy("city", "start_date", "end_date")
            .agg(F.max_by(payload, order).alias("a"))
            .select("city", "start_date", "end_date", "a.*"))


def flatten_attempts(chosen: DataFrame) -> DataFrame:
    """One row per ``time`` item of each chosen attempt, metrics read by position."""
    rows = chosen.select("response_id", "city", "_t2m_mean", "_rh_mean", "_wind_mean",
                         F.posexplode("_time").alias("pos", "_day"))
    return rows.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "city",
        iso_date(F.col("_day")).alias("date"),
        *[F.get(F.col("_" + out), F.col("pos")).alias(out) for _, out in METRICS])


def weather_from_responses(responses: DataFrame) -> DataFrame:
    """Daily weather rows of each request range's latest usable attempt."""
    return flatten_attempts(latest_usable_attempts(parse_attempts(responses)))


def failed_ranges(attempts: DataFrame) -> DataFrame:
    """Requested ranges with no usable attempt, with the attempt count and
    the failure of the latest attempt as ``reason``."""
    last = F.max_by("failure", F.struct("requested_at", "response_id"))
    return (attempts.groupBy("city", "start_date", "end_date")
            .agg(F.count(F.when(F.col("failure").isNull(), 1)).alias("n_usable"),
                 F.count(F.lit(1)).alias("n_attempts"), last.alias("reason"))
            .where(F.col("n_usable") == 0).drop("n_usable"))


def synthetic_weather_days(days: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic daily weather for rows of ``days`` (city, date, i, n, plus key
    columns in ``_key``): a one-cycle sine over the n days plus keyed noise.

    t2m_mean = r1(18 + 10 sin(2 pi i / (n - 1)) + N(0, 2)), 18 + N(0, 2) when
    n = 1; rh_mean = integer part of N(60, 10) clamped to [20, 100];
    wind_mean = r1(|N(4, 1.5)|).
    """
    i, n, key = F.col("i").cast("double"), F.col("n"), F.col("_key")
    curve = F.when(n > 1, F.lit(18.0) + F.lit(10.0) * F.sin(
        F.lit(2 * math.pi) * i / (n - 1).cast("double"))).otherwise(F.lit(18.0))
    t2m = r1(curve + keyed_normal(seed, "t2m", key, mean=0.0, sd=2.0))
    rh = F.floor(F.least(F.greatest(keyed_normal(seed, "rh", key, mean=60.0, sd=10.0),
                                    F.lit(20.0)), F.lit(100.0))).cast("double")
    wind = r1(F.abs(keyed_normal(seed, "wind", key, mean=4.0, sd=1.5)))
    return days.select("city", "date", t2m.alias("t2m_mean"), rh.alias("rh_mean"),
                       wind.alias("wind_mean"))


def synthetic_for_ranges(ranges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic rows for every day of each (city, start_date, end_date) with
    valid ISO dates and start <= end."""
    s, e = iso_date("start_date"), iso_date("end_date")
    valid = ranges.select("city", "start_date", "end_date", s.alias("_s"), e.alias("_e")) \
        .where(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")))
    days = valid.select(
        "city", "start_date", "end_date",
        (F.datediff("_e", "_s") + 1).alias("n"),
        F.posexplode(F.sequence("_s", "_e")).alias("i", "date"))
    days = days.withColumn("_key", F.concat_ws("\u0001", "city", "start_date", "end_date",
                                                F.col("i").cast("string")))
    return synthetic_weather_days(days, seed)


def weather_with_fallback(responses: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fetched rows where a usable response exists, synthetic rows for every
    day of request ranges whose attempts all failed; ``weather_source`` tells
    which."""
    return weather_of_attempts(parse_attempts(responses), seed)


def weather_of_attempts(attempts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``weather_with_fallback`` from parsed attempts, which it reads more than once."""
    fetched = flatten_attempts(latest_usable_attempts(attempts)).select(
        "city", "date", "t2m_mean", "rh_mean", "wind_mean",
        F.lit("fetched").alias("weather_source"))
    synthetic = synthetic_for_ranges(failed_ranges(attempts), seed) \
        .withColumn("weather_source", F.lit("synthetic"))
    return fetched.unionByName(synthetic)


def offline_weather(city_profiles: DataFrame, start: str = "2024-01-01",
                    end: str = "2024-12-31", seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic weather for every profiled city and day from start to end;
    a city's values are keyed by its name and the date only."""
    days = city_profiles.select(
        "city", F.posexplode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .alias("i", "date"))
    n = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    days = days.withColumn("n", n).withColumn(
        "_key", F.concat_ws("\u0001", "city", F.col("date").cast("string")))
    return synthetic_weather_days(days, seed)


def weather_fetch_health(responses: DataFrame) -> DataFrame:
    """Per city: attempts by outcome, ranges requested, ranges never served
    and ranges that recovered after a failed first attempt."""
    a = parse_attempts(responses)
    f = F.col("failure")
    per_city = a.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(f.isNull(), 1)).alias("n_usable"),
        F.count(F.when(f == "http_error", 1)).alias("n_http_error"),
        F.count(F.when(f == "timeout", 1)).alias("n_timeout"),
        F.count(F.when(f.isNotNull() & ~f.isin("http_error", "timeout"), 1)).alias("n_bad_body"))
    first = F.min_by(F.struct(f.isNull().alias("ok")), F.struct("requested_at", "response_id"))
    ranges = (a.groupBy("city", "start_date", "end_date")
              .agg(F.count(F.when(f.isNull(), 1)).alias("u"), first.alias("first"))
              .groupBy("city").agg(
                  F.count(F.lit(1)).alias("n_ranges"),
                  F.count(F.when(F.col("u") == 0, 1)).alias("n_ranges_failed"),
                  F.count(F.when(~F.col("first.ok") & (F.col("u") > 0), 1)).alias("n_recovered")))
    return per_city.join(ranges, "city").select(
        "city", "n_attempts", "n_usable", "n_http_error", "n_timeout", "n_bad_body",
        F.col("n_ranges").cast("long"), F.col("n_ranges_failed").cast("long"),
        F.col("n_recovered").cast("long"))
