"""One function per report query, each taking ``(spark, root)``.

``root`` is the folder holding the input tables as ``{name}.parquet``.  Jobs
that store results keep them in the session's shared ``spark.checkpoint.dir``,
one place for each data set and table; the next run replaces the table or
merges into it.  They return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import anomalies as an
from airshed.operators import daily as dy
from airshed.operators import energy as en
from airshed.operators import forecast as fc
from airshed.operators import readings as rd
from airshed.operators import regions as rn
from airshed.operators import registry as rg
from airshed.operators import requests as rq
from airshed.operators import reviews as rv
from airshed.operators import spatial as sp
from airshed.operators import synthetic as sy
from airshed.operators import weather as wx
from airshed.plans import loads as inc
from airshed.plans import publishing as pb
from airshed.plans import report as rp
from airshed.sources import weather_api as wa
from airshed.sources.stored import stored_table, table_path
from airshed.sources.tables import read_tables, stream_table
from airshed.streaming import daily_means as sdm
from airshed.streaming import kept_tables as kept
from airshed.streaming import report as sr


def _registry(spark: SparkSession, root: str) -> DataFrame:
    """The stored station registry, one row per station."""
    return stored_table(spark, root, "station_registry").replace(
        rg.registry_with_checks(read_tables(spark, root).station_meta))


def city_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean AQI and CO2 per city and day, stored as a table."""
    t = read_tables(spark, root)
    return stored_table(spark, root, "city_daily_means").replace(
        rd.city_daily_means(t.air_quality, t.station_meta))


def incremental_city_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    """The daily means kept current load by load, half a year at a time."""
    t = read_tables(spark, root)
    return inc.merge_loads(t.air_quality, t.station_meta,
                           table_path(spark, root, "incremental_city_daily"))


def enriched_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole report job: stages stored, counts recorded, report returned."""
    folder = stored_table(spark, root, "enriched_report").path
    return rp.run_enriched_report(spark, read_tables(spark, root), folder)["report"]


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of weather, daily means and report, from one report run."""
    folder = stored_table(spark, root, "enriched_report").path
    return rp.run_enriched_report(spark, read_tables(spark, root), folder)["stage_row_counts"]


def enriched_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """The report written as CSV, always at the same place, and read back with its schema."""
    path = table_path(spark, root, "enriched_report_csv")
    rp.write_report_csv(rp.enriched_report(read_tables(spark, root)), path)
    return rp.read_report_csv(spark, path)


def preview_top10(spark: SparkSession, root: str) -> DataFrame:
    """First ten report rows in output order."""
    return rp.preview_top10(rp.enriched_report(read_tables(spark, root)))


def request_reports(spark: SparkSession, root: str) -> DataFrame:
    """All stored requests' reports in one table keyed by request_id."""
    return stored_table(spark, root, "request_reports").replace(
        rp.request_reports(read_tables(spark, root)))


def city_kpis_latest_energy(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per city and day over the current energy values only."""
    return rp.city_kpis_latest_energy(read_tables(spark, root))


def enriched_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The report stored partitioned by month (all months), read back."""
    return rp.write_report_by_month(rp.enriched_report(read_tables(spark, root)),
                                    table_path(spark, root, "enriched_report_by_month"))


def weather_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather rows of each range's latest usable attempt."""
    return wx.weather_from_responses(read_tables(spark, root).weather_responses)


def weather_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Fetched weather plus synthetic days for ranges that only failed; the
    failed ranges are stored with their reason."""
    attempts = stored_table(spark, root, "weather_attempts").replace(
        wx.parse_attempts(read_tables(spark, root).weather_responses))
    stored_table(spark, root, "weather_failures").replace(wx.failed_ranges(attempts))
    return wx.weather_of_attempts(attempts)


def fetch_weather(spark: SparkSession, root: str, start_date: str = "2024-01-01", end_date: str = "2024-12-31",
                  transport: wa.Transport = wa.http_get) -> DataFrame:
    """Weather of the year for every city with coordinates, over HTTP; the log of all attempts so far.

    A city lies at its first station, or at its profile's centre if it has none.
    """
    t = read_tables(spark, root)
    stations = rg.first_station_per_city(t.station_meta).select(
        "city", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    ranges = t.city_profiles.select("city", "lat", "lon").join(stations, "city", "full").select(
        "city", F.coalesce("station_lat", "lat").alias("lat"), F.coalesce("station_lon", "lon").alias("lon"),
        F.lit(start_date).alias("start_date"), F.lit(end_date).alias("end_date"))
    return wa.fetch_missing_weather(ranges.where("lat IS NOT NULL AND lon IS NOT NULL"),
                                    table_path(spark, root, "fetched_weather"), transport)


def offline_weather(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic weather for every profiled city and day of 2024."""
    return wx.offline_weather(read_tables(spark, root).city_profiles)


def weather_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Per city outcome counts of weather API attempts."""
    return wx.weather_fetch_health(read_tables(spark, root).weather_responses)


def _ingest(spark: SparkSession, root: str, rows: DataFrame, name: str) -> DataFrame:
    """Store typed rows and quarantine apart, in one pass over the input."""
    marked = rows.withColumn("valid", F.col("reason").isNull())
    return stored_table(spark, root, name).replace(marked, "valid").drop("valid")


def ingest_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings and quarantine, stored apart, returned together."""
    t = read_tables(spark, root)
    return _ingest(spark, root, rd.ingest_air_quality(t.air_quality, _registry(spark, root)),
                   "ingest_air_quality")


def ingest_energy(spark: SparkSession, root: str) -> DataFrame:
    """Typed energy rows and quarantine, stored apart, returned together."""
    return _ingest(spark, root, en.ingest_energy(read_tables(spark, root).energy), "ingest_energy")


def ingest_station_meta(spark: SparkSession, root: str) -> DataFrame:
    """The station registry with registration checks, stored as a table."""
    return _registry(spark, root)


def station_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return rd.station_daily_means(read_tables(spark, root).air_quality)


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rd.station_completeness(t.air_quality, t.station_meta)


def unknown_station_readings(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rd.unknown_station_readings(t.air_quality, t.station_meta)


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    return rd.late_arrival_summary(read_tables(spark, root).air_quality)


def station_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return rd.station_data_quality(read_tables(spark, root).air_quality)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with load history, stored as a table."""
    return stored_table(spark, root, "dedup_readings").replace(
        rd.dedup_readings(read_tables(spark, root).air_quality))


def energy_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The energy feed merged into a stored latest-value table."""
    table = stored_table(spark, root, "energy_latest")
    merged = en.merge_latest_energy(table.read(), read_tables(spark, root).energy)
    return table.replace(merged).drop("versions")


def energy_restatements(spark: SparkSession, root: str) -> DataFrame:
    return en.energy_restatements(read_tables(spark, root).energy)


def renewable_share_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Two weeks of renewable share ahead of each city's last published day."""
    return fc.renewable_share_forecast(read_tables(spark, root).energy)


def aqi_next_day_forecast(spark: SparkSession, root: str, first_day: str = "2024-11-01") -> DataFrame:
    """Next day's mean AQI for every report day from ``first_day`` on, learnt from the days before.

    The model is stored with its mean absolute error and that of the 7-day average.
    """
    examples = stored_table(spark, root, "aqi_forecast_examples").replace(
        fc.next_day_examples(rp.enriched_report(read_tables(spark, root))))
    model = fc.fit_next_day(examples.where(F.col("date") < first_day))
    predicted = fc.predict_next_day(examples.where(F.col("date") >= first_day), model)
    error = lambda c: F.avg(F.when(F.col("aqi_7d_avg").isNotNull(), F.abs(F.col("next_aqi") - F.col(c))))
    stored_table(spark, root, "aqi_forecast_model").replace(predicted.agg(
        F.lit(model[0]).cast("array<double>").alias("weights"), error("predicted_aqi").alias("error"),
        error("aqi_7d_avg").alias("error_of_average")))
    return predicted.select("city", F.date_add("date", 1).alias("target_date"), "predicted_aqi")


def first_station_per_city(spark: SparkSession, root: str) -> DataFrame:
    return rg.first_station_per_city(read_tables(spark, root).station_meta)


def station_relocations(spark: SparkSession, root: str) -> DataFrame:
    return rg.station_relocations(read_tables(spark, root).station_meta)


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return rg.city_name_variants(read_tables(spark, root).station_meta)


def city_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    return rg.city_bounding_boxes(read_tables(spark, root).station_meta)


def parse_city_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_city_requests(read_tables(spark, root).report_requests)


def resolve_city_coords(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rq.resolve_city_coords(t.report_requests, t.station_meta, t.city_profiles)


def _daily(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rd.city_daily_means(t.air_quality, t.station_meta)


def city_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return dy.city_monthly_summary(_daily(spark, root))


def aqi_category_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return dy.aqi_category_day_counts(_daily(spark, root))


def worst_days_per_city(spark: SparkSession, root: str) -> DataFrame:
    return dy.worst_days_per_city(_daily(spark, root))


def exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return dy.exceedance_streaks(_daily(spark, root))


def city_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return dy.city_series_gaps(_daily(spark, root))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return dy.date_spine(read_tables(spark, root).air_quality)


def city_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    return dy.city_rank_by_month(dy.city_monthly_summary(_daily(spark, root)))


def aqi_category_transitions(spark: SparkSession, root: str) -> DataFrame:
    return dy.aqi_category_transitions(_daily(spark, root))


def co2_trend_per_city(spark: SparkSession, root: str) -> DataFrame:
    return dy.co2_trend_per_city(_daily(spark, root))


def co2_renewable_regression(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return dy.co2_renewable_regression(rd.city_daily_means(t.air_quality, t.station_meta),
                                       en.energy_latest(t.energy))


def aqi_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return dy.aqi_weather_correlation(rd.city_daily_means(t.air_quality, t.station_meta),
                                      wx.weather_from_responses(t.weather_responses))


def station_bias(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return dy.station_bias(rd.station_daily_means(t.air_quality),
                           rd.city_daily_means(t.air_quality, t.station_meta),
                           rg.station_registry(t.station_meta))


def daily_aqi_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return dy.daily_aqi_smoothing(_daily(spark, root))


def city_series_interpolation(spark: SparkSession, root: str) -> DataFrame:
    return dy.city_series_interpolation(_daily(spark, root))


def energy_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return dy.energy_coverage(rd.city_daily_means(t.air_quality, t.station_meta), t.energy,
                              wx.weather_from_responses(t.weather_responses))


def city_day_availability(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return dy.city_day_availability(t.city_profiles,
                                    rd.city_daily_means(t.air_quality, t.station_meta),
                                    t.energy, wx.weather_from_responses(t.weather_responses),
                                    t.weather_responses)


def approx_city_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rd.approx_city_aqi_quantiles(t.air_quality, t.station_meta)


def approx_distinct_stations_per_city_day(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rd.approx_distinct_stations_per_city_day(t.air_quality, t.station_meta)


def synthetic_stations(spark: SparkSession, root: str) -> DataFrame:
    return sy.synthetic_stations(read_tables(spark, root).city_profiles)


def synthetic_readings(spark: SparkSession, root: str) -> DataFrame:
    return sy.synthetic_readings(read_tables(spark, root).city_profiles)


def synthetic_energy(spark: SparkSession, root: str) -> DataFrame:
    return sy.synthetic_energy(read_tables(spark, root).city_profiles)


def seed_env_tables(spark: SparkSession, root: str) -> DataFrame:
    """Seed the stand-in tables in the shared folder."""
    return sy.seed_env_tables(spark, read_tables(spark, root).city_profiles,
                              stored_table(spark, root, "seeded_tables").path)


def _run_daily_means_stream(spark: SparkSession, root: str) -> str:
    out = stored_table(spark, root, "stream_city_daily_means").path
    query = sdm.start_city_daily_means_stream(
        spark, f"{root}/air_quality.parquet", read_tables(spark, root).station_meta,
        f"{out}/tables", f"{out}/checkpoint")
    query.awaitTermination()
    return f"{out}/tables"


def stream_city_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily means maintained by the readings stream, late readings set aside."""
    return sdm.current_city_daily_means(spark, _run_daily_means_stream(spark, root))


def stream_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """The late-reading side table of the daily means stream."""
    return sdm.late_readings(spark, _run_daily_means_stream(spark, root))


def approx_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    return rd.heavy_stations(read_tables(spark, root).air_quality)


def robust_reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    return rd.robust_reading_outliers(read_tables(spark, root).air_quality)


def reading_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its distance from its station's normal AQI and CO2."""
    readings = read_tables(spark, root).air_quality
    model = stored_table(spark, root, "station_models").replace(an.fit_station_models(readings))
    return an.score_readings(readings, model)


def station_kmeans_regions(spark: SparkSession, root: str) -> DataFrame:
    """Registered stations in eight regions by location."""
    return rn.station_regions(read_tables(spark, root).station_meta)


def sigma_clipped_station_means(spark: SparkSession, root: str) -> DataFrame:
    return rd.sigma_clipped_station_means(read_tables(spark, root).air_quality)


def publish_checked_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish a new report if it passes its checks; returns the checks."""
    folder = stored_table(spark, root, "checked_report").path
    return pb.publish_checked_report(spark, read_tables(spark, root), folder)


def report_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Write all requested reports and log what each run counted."""
    return pb.log_report_runs(spark, read_tables(spark, root), stored_table(spark, root, "report_runs").path)


def city_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    return rv.city_weekly_summary(_daily(spark, root))


def city_day_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rv.city_day_revisions(t.air_quality, t.station_meta)


def weather_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return rv.weather_backfill_plan(_daily(spark, root), wx.weather_from_responses(t.weather_responses),
                                    t.station_meta)


def weather_adjusted_aqi(spark: SparkSession, root: str) -> DataFrame:
    return rv.weather_adjusted_aqi(_daily(spark, root),
                                   wx.weather_from_responses(read_tables(spark, root).weather_responses))


def nearest_station_per_city(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return sp.nearest_station_per_city(t.city_profiles, t.station_meta)


def colocated_station_groups(spark: SparkSession, root: str) -> DataFrame:
    return sp.colocated_station_groups(read_tables(spark, root).station_meta)


def regional_aqi_idw(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return sp.regional_aqi_idw(t.city_profiles, t.station_meta, rd.station_daily_means(t.air_quality))


def nearby_city_aqi_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sp.nearby_city_aqi_correlation(read_tables(spark, root).city_profiles, _daily(spark, root))


def _follow(spark: SparkSession, root: str, job: str, merge: kept.Merge,
            batch_rows: kept.Merge | None = None, source: str = "air_quality"):
    """Stream a table into the job's stored table until all its files are read."""
    table = stored_table(spark, root, job)
    kept.follow(stream_table(spark, f"{root}/{source}.parquet", source), table.path,
                kept.merge_into(table, merge, batch_rows)).awaitTermination()
    return table


def stream_enriched_report(spark: SparkSession, root: str) -> DataFrame:
    """The enriched report kept current by the readings stream."""
    t, folder = read_tables(spark, root), table_path(spark, root, "stream_enriched_report")
    weather = stored_table(spark, root, "stream_report_weather").replace(wx.weather_with_fallback(t.weather_responses))
    sr.keep_report_current(stream_table(spark, f"{root}/air_quality.parquet", "air_quality"), _registry(spark, root),
                           t.energy, weather, folder).awaitTermination()
    return sr.report_table(spark, f"{folder}/report").read().select(*rp.REPORT_COLUMNS)


def stream_load_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings and unusable readings per hour of load time."""
    return _follow(spark, root, "stream_load_hour_counts", kept.load_hour_counts).read()


def stream_station_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of each station."""
    return _follow(spark, root, "stream_station_latest_reading", kept.latest_readings).read()


def stream_aqi_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Station-days above the unhealthy threshold, each raised once."""
    folder = table_path(spark, root, "stream_aqi_alerts")
    kept.keep_alerts(stream_table(spark, f"{root}/air_quality.parquet", "air_quality"), folder).awaitTermination()
    cities = rg.station_registry(read_tables(spark, root).station_meta).select("station_id", "city")
    return kept.alerts_table(spark, folder).read().join(cities, "station_id", "left").select(
        "station_id", "date", "city", "max_aqi", "first_loaded_at")


def stream_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings without deliveries repeated within eight days."""
    folder = table_path(spark, root, "stream_dedup_readings")
    kept.keep_first_deliveries(stream_table(spark, f"{root}/air_quality.parquet", "air_quality"), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/kept")


def stream_weather_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather of the latest usable attempt per range; failed attempts are logged."""
    return kept.attempt_days(_follow(spark, root, "stream_weather_upsert", kept.latest_attempts,
                                     kept.failed_attempts, "weather_responses"))


def stream_unknown_station_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Readings from missing or unregistered stations; all others are passed on."""
    folder = stored_table(spark, root, "stream_unknown_station_quarantine").path
    registry = _registry(spark, root)
    kept.follow(stream_table(spark, f"{root}/air_quality.parquet", "air_quality"), folder,
                kept.split_by_station(folder, registry)).awaitTermination()
    return kept.split_readings(registry, folder, quarantined=True)
