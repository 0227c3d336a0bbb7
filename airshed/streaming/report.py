"""The enriched report kept current while readings stream in.

Spark's state store holds the exact sums of each city and day, so a batch gives
the new means of just the days that it touches.  Only the report rows from a
city's earliest touched day on are computed anew, with the rows before it as
context for the rolling figures.  They replace their own partitions; the rest of
the report keeps its files.

A batch that is repeated after a stop finds the same means and the same rows, so
any division into batches and any number of restarts end in the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.dates import month_start
from airshed.functions.rounding import exact_units
from airshed.operators.kpis import default_order, with_kpis
from airshed.operators.readings import finish_means, usable_readings
from airshed.plans.report import JOINED_COLUMNS, REPORT_COLUMNS, join_city_days, report_schema
from airshed.sources.stored import PartitionedTable
from airshed.streaming.kept_tables import follow

#: Cities are dealt out to this many partitions of each month.
CITY_PARTS = 16
#: A busy station's readings are split this many ways before they meet its city.
SPREAD = 16
#: Rows before the first touched day that its rolling figures depend on: six for
#: a 7-row average, and one more for the average that the day's change compares with.
CONTEXT_ROWS = 7


def report_table(spark, path: str) -> PartitionedTable:
    """The stored report, partitioned by groups of cities and by month."""
    return PartitionedTable(spark, path, report_schema("part int", "month date"), ["part", "month"])


def _partitioned(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"part": F.pmod(F.xxhash64("city"), F.lit(CITY_PARTS)).cast("int"),
                             "month": month_start("date")})


def city_day_sums(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Exact sums per city and day of a stream of readings, all batches so far included.

    ``cities`` has one row per station with its city.  Spread out they are many
    times as large as Spark reckons, so they are hashed in parts and never broadcast.
    """
    way = F.pmod(F.xxhash64("loaded_at", "aqi", "co2_ppm"), F.lit(SPREAD)).cast("int")
    ways = cities.where("city IS NOT NULL").select(
        "station_id", "city", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("way")).hint("shuffle_hash")
    return (usable_readings(readings).withColumn("way", way).join(ways, ["station_id", "way"])
            .groupBy("city", "date").agg(
                F.sum("aqi").alias("aqi_units"), F.count("aqi").alias("aqi_n"),
                F.sum(exact_units("co2_ppm")).alias("co2_units"), F.count("co2_ppm").alias("co2_n"),
                F.count(F.lit(1)).alias("n_readings"), F.max("loaded_at").alias("last_loaded_at")))


def rows_to_replace(report: DataFrame, means: DataFrame, energy: DataFrame, weather: DataFrame) -> DataFrame:
    """The new content of every partition of ``report`` that changed daily ``means`` touch."""
    since = means.groupBy("city").agg(F.min("date").alias("since"))
    known = report.join(since, "city", "left")
    touched, later = F.col("since").isNotNull(), F.col("date") >= F.col("since")
    columns = [*JOINED_COLUMNS, "since"]
    newest_first = Window.partitionBy("city").orderBy(F.desc("date"), F.col("renewable_pct").desc_nulls_last())
    context = (known.where(touched & ~later).withColumn("back", F.row_number().over(newest_first))
               .where(F.col("back") <= CONTEXT_ROWS))
    unchanged = known.where(touched & later).join(means, ["city", "date"], "left_anti")
    changed = join_city_days(means, energy, weather).join(since, "city")
    series = changed.select(columns).unionByName(unchanged.select(columns)).unionByName(context.select(columns))
    new = _partitioned(with_kpis(series, order_by=default_order()).where(later).select(*REPORT_COLUMNS))
    # A partition holds other cities and earlier days too; they stay as they are.  The
    # months from a group's earliest touched day on are the ones that get new rows.
    groups = _partitioned(means.select("city", "date")).groupBy("part").agg(F.min("month").alias("from_month"))
    others = known.where(~touched | ~later).join(groups, "part").where(F.col("month") >= F.col("from_month"))
    return new.unionByName(others.select(new.columns))


def keep_report_current(readings: DataFrame, cities: DataFrame, energy: DataFrame, weather: DataFrame,
                        folder: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of readings and keep the report under ``folder``/report.

    ``cities`` (stored; one row per station), ``energy`` and ``weather`` are read as
    they stand when a batch needs them.  Progress is kept in ``folder``/checkpoint.
    """
    spark = readings.sparkSession
    table = report_table(spark, f"{folder}/report")

    def take(batch: DataFrame, batch_id: int) -> None:
        # Written once: reading a batch twice would run its aggregation twice.
        batch.write.mode("overwrite").parquet(f"{folder}/touched")
        means = finish_means(spark.read.schema(batch.schema).parquet(f"{folder}/touched"), ["city", "date"]).select(
            "city", "date", "aqi_mean", "co2_mean")
        parts = [r.part for r in _partitioned(means).select("part").distinct().collect()]  # CITY_PARTS at most
        if parts:
            stored = table.read().where(F.col("part").isin(parts))
            table.replace_partitions(rows_to_replace(stored, means, energy, weather), mark=str(batch_id))

    return follow(city_day_sums(readings, cities), folder, take, available_now, mode="update")
