"""City daily means kept current by merging each new load of readings.

A run finds the months that the readings since the last one touch, computes their
city-days anew from all readings loaded so far, and replaces those with news.  How
far it got is stored with the rows, so a run that is stopped either counts in
full or not at all.  Stations that moved to another city since the last run have
their days in both cities computed anew as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.dates import iso_date, month_start
from airshed.operators.readings import exact_sums, finish_means, usable_readings, with_city
from airshed.operators.registry import station_registry
from airshed.session import job_folder
from airshed.sources.stored import PartitionedTable, StoredTable

MEANS = ["city", "date", "aqi_mean", "co2_mean", "n_readings", "last_loaded_at"]
BATCH = dt.timedelta(days=184)


def merged_means(spark: SparkSession, folder: str) -> PartitionedTable:
    """The stored means, partitioned by month; the mark is the last load time merged, in UTC microseconds."""
    return PartitionedTable(spark, f"{folder}/means", T.StructType.fromDDL(
        "city string, date date, aqi_mean double, co2_mean double, n_readings long, last_loaded_at timestamp, month date"), ["month"])


def reading_days(readings: DataFrame) -> DataFrame:
    """Every ``date`` that usable readings have, and null for texts that are none.

    Readings share few date texts, so only those are parsed.
    """
    return readings.where(F.col("station_id").isNotNull()).select("date").distinct().select(iso_date("date").alias("date"))


def merge_load(readings: DataFrame, cities: DataFrame, table: PartitionedTable, upto: int,
               moved: DataFrame | None = None) -> None:
    """Merge the readings loaded after the last committed cutoff, up to ``upto`` (UTC microseconds).

    ``cities`` holds each station's city, ``moved`` the earlier city of stations
    whose city has changed.
    """
    spark, since = readings.sparkSession, table.mark()
    seen = usable_readings(readings.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto))))
    again = table.read().select("city", "date").limit(0)
    if moved is not None:
        moved_days = seen.join(moved, "station_id").select("station_id", "date", "old_city").distinct()
        again = moved_days.join(cities, "station_id").select("city", "date").unionByName(
            moved_days.where("old_city IS NOT NULL").select(F.col("old_city").alias("city"), "date")).distinct()
    folder = job_folder(spark, "touched_city_days")
    again.write.parquet(f"{folder}/again")
    again = spark.read.parquet(f"{folder}/again")
    fresh = readings.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto)))
    if since is not None:
        fresh = fresh.where(F.col("loaded_at") > F.timestamp_micros(F.lit(int(since))))
    days = reading_days(fresh).unionByName(again.select("date")).select(month_start("date").alias("month")).distinct()
    months = [r.month for r in days.collect() if r.month]  # few, whatever the number of readings
    # ISO days sort as text, so readings of other months can be skipped while the files are read.
    text = F.substring("date", 1, 7)
    near = readings.where((F.col("date") >= str(min(months, default=""))) & (text <= str(max(months, default=""))[:7]))
    seen = usable_readings(near.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto))))
    means = finish_means(exact_sums(with_city(seen, cities), "city", "date"), ["city", "date"])
    news = F.unix_micros("last_loaded_at") > int(since) if since is not None else F.lit(True)
    means.join(again.withColumn("again", F.lit(True)), ["city", "date"], "left").where(news | F.col("again")).drop(
        "again").withColumn("month", month_start("date")).write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    touched = new.select("city", "date").unionByName(again)
    kept = table.read().where(F.col("month").isin(months)).join(touched, ["city", "date"], "left_anti")
    table.replace_partitions(new.select(kept.columns).unionByName(kept),
                             covering=F.col("month").isin(months), mark=str(upto))


def merge_loads(readings: DataFrame, station_meta: DataFrame, folder: str, batch: dt.timedelta = BATCH) -> DataFrame:
    """Merge everything not merged yet in batches of load time; returns the current means."""
    spark = readings.sparkSession
    table, registry = merged_means(spark, folder), StoredTable(spark, f"{folder}/cities")
    current = station_registry(station_meta).where("city IS NOT NULL").select("station_id", "city")
    before = registry.read()
    before = (current.limit(0) if before is None else before).withColumnRenamed("city", "old_city")
    moved = before.join(current, "station_id", "full").where(~F.col("city").eqNullSafe(F.col("old_city"))).select(
        "station_id", "old_city")
    path = job_folder(spark, "moved_stations")
    moved.where(F.lit(registry.mark() is not None)).write.parquet(path)
    moved = spark.read.parquet(path)
    # Stored apart, so that the mark of the last finished run still names the cities it used.
    cities = StoredTable(spark, f"{folder}/next_cities").replace(current)
    first, last = readings.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    done = table.mark()
    upto = int(done) if done is not None else (first or 0) - 1
    if done is not None and not moved.isEmpty():
        merge_load(readings, cities, table, upto, moved)
    while upto < (last or 0):
        upto = min(upto + int(batch.total_seconds() * 1e6), last)
        merge_load(readings, cities, table, upto)
    registry.replace(cities, mark="finished")
    return table.read().select(MEANS)
