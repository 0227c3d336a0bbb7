"""The streaming daily means resume from their checkpoint without loss or
double counting, and match the batch means over on-time readings."""

import os

from pyspark.sql import functions as F

from airshed.functions.dates import iso_date, utc_day_start_micros
from airshed.operators import readings as rd
from airshed.sources.tables import read_table
from airshed.streaming import daily_means as sdm


def _run(spark, src, meta, out, ckpt):
    sdm.start_city_daily_means_stream(spark, src, meta, out, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    return {(r.city, r.date): (r.aqi_mean, r.co2_mean, r.n_readings)
            for r in sdm.current_city_daily_means(spark, out).collect()}


def test_stream_restarts_exactly_once(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/odd", "air_quality")
    meta = read_table(spark, f"{data_dir}/odd", "station_meta")
    land, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first = raw.where(F.col("loaded_at") < F.lit("2024-07-01").cast("timestamp"))
    second = raw.where(F.col("loaded_at") >= F.lit("2024-07-01").cast("timestamp"))
    os.makedirs(land)
    # Land the first file and run; then land the second and restart.
    first.coalesce(1).write.parquet(f"{land}-tmp/a")
    _move_parquet(f"{land}-tmp/a", land, "a")
    _run(spark, land, meta, out, ckpt)
    second.coalesce(1).write.parquet(f"{land}-tmp/b")
    _move_parquet(f"{land}-tmp/b", land, "b")
    resumed = _run(spark, land, meta, out, ckpt)
    again = _run(spark, land, meta, out, ckpt)
    assert resumed == again

    date = iso_date("date")
    late = date.isNotNull() & (F.unix_micros("loaded_at") > utc_day_start_micros(date, 4))
    batch = rd.city_daily_stats(raw.where(~late), meta)
    want = {(r.city, r.date): (r.aqi_mean, r.co2_mean, r.n_readings) for r in batch.collect()}
    assert resumed == want

    late_rows = sdm.late_readings(spark, out)
    assert late_rows.count() == rd.city_readings(raw.where(late), meta).count()


def _move_parquet(folder, landing, prefix):
    """Place the data file of a one-file Parquet folder into the landing folder."""
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.replace(os.path.join(folder, name), os.path.join(landing, f"{prefix}.parquet"))
