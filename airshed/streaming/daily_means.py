"""City daily means kept current from a stream of readings.

Readings arrive as Parquet files; each micro-batch is split into

* late readings – loaded more than three days after their day ended – which
  are appended to a side table and never counted, and
* on-time usable readings, reduced to exact per-(city, day) partial sums.

Each batch writes its output into its own ``batch_id=N`` folder with
overwrite, so a batch that is replayed after a failure replaces its earlier
attempt instead of adding to it: with the query's checkpoint this gives
exactly-once results across stops and restarts.  The current means are the
re-aggregation of all stored partials, which are city-day sized, not
reading sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import hours_after, utc_day_start_micros
from airshed.operators.readings import exact_sums, finish_means, usable_readings, with_city
from airshed.operators.registry import station_registry
from airshed.session import job_folder
from airshed.sources.stored import StoredTable
from airshed.sources.tables import stream_table

#: A reading is late when loaded after 00:00 UTC this many days after its date.
LATE_AFTER_DAYS = 4


def _split(batch: DataFrame, cities: DataFrame) -> DataFrame:
    """Sums of a batch's usable readings per city and day, with each late reading in a row of its own.

    Only late readings keep their ``station_id`` and ``loaded_at``; ``n_readings``
    counts a late one's copies.
    """
    used = usable_readings(batch).where(F.col("loaded_at").isNotNull())
    late = F.unix_micros("loaded_at") > utc_day_start_micros("date", LATE_AFTER_DAYS)
    found = with_city(used.withColumn("loaded_at", F.when(late, F.col("loaded_at"))), cities).withColumn(
        "station_id", F.when(F.col("loaded_at").isNotNull(), F.col("station_id")))
    return exact_sums(found, "city", "date", "station_id", "loaded_at").drop("last_loaded_at")


def start_city_daily_means_stream(spark: SparkSession, readings_dir: str,
                                  station_meta: DataFrame, out: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True):
    """Start the stream over the readings table ``readings_dir``, a Parquet file or a folder in
    which files keep landing; returns the ``StreamingQuery``.

    ``out`` receives ``partials/`` and ``late/`` folders, one sub-folder per
    batch, and the stations' cities.  ``checkpoint`` holds the stream's progress and must be on shared
    storage.
    """
    stream = stream_table(spark, readings_dir, "air_quality", max_files_per_trigger)
    cities = StoredTable(spark, f"{out}/cities").replace(
        station_registry(station_meta).where(F.col("city").isNotNull()).select("station_id", "city"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once: reading a batch twice would read and move its readings twice.
        split, folder = _split(batch, cities), job_folder(spark, "split_readings")
        split.write.parquet(folder)
        found = spark.read.schema(split.schema).parquet(folder)
        on_time = found.where(F.col("loaded_at").isNull()).drop("station_id", "loaded_at")
        on_time.write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}")
        late_rows = found.where(F.col("loaded_at").isNotNull()).select(
            "station_id", "date", "loaded_at", hours_after("loaded_at", utc_day_start_micros("date", 1)).alias("hours_late"),
            F.explode(F.sequence(F.lit(1).cast("long"), "n_readings"))).drop("col")
        late_rows.write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_city_daily_means(spark: SparkSession, out: str) -> DataFrame:
    """The means over every batch stored so far."""
    partials = spark.read.parquet(f"{out}/partials")
    agg = partials.groupBy("city", "date").agg(
        *[F.sum(c).alias(c) for c in ("aqi_units", "aqi_n", "co2_units", "co2_n", "n_readings")],
        F.lit(None).cast("timestamp").alias("last_loaded_at"))
    return finish_means(agg, ["city", "date"]).select(
        "city", "date", "aqi_mean", "co2_mean", "n_readings")


def late_readings(spark: SparkSession, out: str) -> DataFrame:
    """The append-only table of readings set aside as late."""
    return spark.read.parquet(f"{out}/late").select("station_id", "date", "loaded_at",
                                                    "hours_late")
