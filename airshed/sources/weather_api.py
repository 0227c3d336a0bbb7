"""Daily weather over HTTP, one logged row per request.

``fetch_missing_weather`` keeps a log of all attempts.  A later run asks only for
ranges without an answer so far, each after a pause that doubles with every
failure, so a service in trouble is left in peace.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENDPOINT = "https://api.open-meteo.com/v1/forecast"
MEASURES = "temperature_2m_mean,relative_humidity_2m_mean,windspeed_10m_mean"
_RANGE = ["city", "lat", "lon", "start_date", "end_date"]
_RESPONSE = "requested_at timestamp, status int, error string, body string"

#: Takes a URL and returns the HTTP status and the body; raises OSError without an answer.
Transport = Callable[[str], tuple[int, str]]


def http_get(url: str, timeout: float = 15.0) -> tuple[int, str]:
    """One request; an error status is an answer, not an exception."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


def fetch_weather(ranges: DataFrame, transport: Transport = http_get, endpoint: str = ENDPOINT,
                  tasks: int = 4, at_once: int = 4) -> DataFrame:
    """Ask for each row of ``ranges`` (city, lat, lon, start_date, end_date) once.

    Returns those columns with the time, status, error text and body of the
    attempt, in the layout that the weather jobs parse.  At most ``tasks`` times
    ``at_once`` requests are under way together.  Store the result before using
    it: every evaluation sends the requests again.
    """
    def ask(row) -> tuple:
        query = urllib.parse.urlencode({
            "latitude": row.lat, "longitude": row.lon, "daily": MEASURES, "timezone": "auto",
            "start_date": row.start_date, "end_date": row.end_date})
        asked = datetime.now(timezone.utc)
        try:
            status, body = transport(f"{endpoint}?{query}")
            return asked, status, None, body
        except OSError as error:
            return asked, None, str(error) or type(error).__name__, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for rows in batches:
                found = pd.DataFrame(list(pool.map(ask, rows.itertuples(index=False))),
                                     columns=["requested_at", "status", "error", "body"])
                found["status"] = found["status"].astype("Int32")
                yield pd.concat([rows.reset_index(drop=True), found], axis=1)

    asked = ranges.select(_RANGE).repartition(tasks)
    layout = ", ".join(f"{name} {kind}" for name, kind in asked.dtypes)
    return asked.mapInPandas(run, f"{layout}, {_RESPONSE}")


def due_ranges(ranges: DataFrame, log: DataFrame, now: datetime, pause: float = 60.0) -> DataFrame:
    """The ranges that no attempt in ``log`` has answered and whose pause is over.

    The first pause lasts ``pause`` seconds, each further one twice as long as the last.
    """
    same = ["city", "start_date", "end_date"]
    tried = log.groupBy(*same).agg(
        F.count_if(F.col("status") == 200).alias("answers"), F.count(F.lit(1)).alias("attempts"),
        F.max(F.unix_micros("requested_at") / 1e6).alias("last"))
    over = F.col("last") + F.lit(pause) * F.pow(F.lit(2.0), F.col("attempts") - 1) <= F.lit(now.timestamp())
    return (ranges.select(_RANGE).distinct().join(tried, same, "left")
            .where(F.col("attempts").isNull() | (F.col("answers") == 0) & over).select(_RANGE))


def fetch_missing_weather(ranges: DataFrame, folder: str, transport: Transport = http_get, now: datetime | None = None,
                          **settings) -> DataFrame:
    """Ask for every range that is due and return the log of all attempts under ``folder``.

    Each run adds its attempts in a folder of their own.  ``settings`` go to ``fetch_weather``.
    """
    spark, log = ranges.sparkSession, f"{folder}/attempts"
    layout = ", ".join([f"{name} {kind}" for name, kind in ranges.select(_RANGE).dtypes] + [_RESPONSE])
    # An empty first run gives the log its place.
    spark.createDataFrame([], layout).write.mode("ignore").parquet(f"{log}/run=0")
    read = lambda: spark.read.schema(layout).parquet(log).drop("run")
    due = due_ranges(ranges, read(), now or datetime.now(timezone.utc))
    fetch_weather(due, transport, **settings).write.parquet(f"{log}/run={uuid.uuid4().hex[:12]}")
    return read()
