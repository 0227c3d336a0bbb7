"""The raw input tables of the daily report, read from Parquet.

Each table is read with its declared schema, so a missing or retyped column
fails at once, and lazily, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever a job actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS = (T.StringType(), T.DoubleType(), T.LongType(),
                       T.IntegerType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per registration of a station; "first" is the lowest src_order.
    "station_meta": _schema(("station_id", _S), ("city", _S), ("lat", _D),
                            ("lon", _D), ("src_order", _L)),
    # Station readings; dates arrive as ISO text and may be malformed.
    "air_quality": _schema(("station_id", _S), ("date", _S), ("aqi", _L),
                           ("co2_ppm", _D), ("loaded_at", _TS)),
    # Renewable share per city and day, possibly restated later.
    "energy": _schema(("city", _S), ("date", _S), ("renewable_pct", _D),
                      ("published_at", _TS)),
    # One row per weather API attempt, with the raw response body.
    "weather_responses": _schema(("response_id", _L), ("city", _S), ("lat", _D),
                                 ("lon", _D), ("start_date", _S), ("end_date", _S),
                                 ("requested_at", _TS), ("status", _I),
                                 ("error", _S), ("body", _S)),
    # One row per city: centre, typical levels and fallback-list position.
    "city_profiles": _schema(("city", _S), ("lat", _D), ("lon", _D),
                             ("base_aqi", _L), ("base_renewable_pct", _D),
                             ("default_rank", _I)),
    # Stored report requests: a city list and an inclusive date range.
    "report_requests": _schema(("request_id", _L), ("cities", _S),
                               ("start_date", _S), ("end_date", _S),
                               ("requested_at", _TS)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` from a Parquet file or a folder in which files keep landing."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a plain path only if it is a folder; a pattern may match a file too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


@dataclass(frozen=True)
class Tables:
    """The six input tables of one data set."""

    station_meta: DataFrame
    air_quality: DataFrame
    energy: DataFrame
    weather_responses: DataFrame
    city_profiles: DataFrame
    report_requests: DataFrame


def read_tables(spark: SparkSession, root: str) -> Tables:
    """All input tables under ``root`` (nothing is read until an action runs)."""
    return Tables(**{name: read_table(spark, root, name) for name in SCHEMAS})
