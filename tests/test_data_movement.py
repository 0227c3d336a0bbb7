"""How often readings and stations are moved and compared, which decides how jobs grow."""

import re

import pytest
from pyspark.sql import functions as F

from airshed.operators import daily as dy
from airshed.operators import readings as rd
from airshed.operators import reviews as rv
from airshed.operators import spatial as sp
from airshed.operators.registry import station_registry
from airshed.plans.loads import reading_days
from airshed.streaming import daily_means as sdm
from airshed.streaming.report import city_day_sums


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Readings of three stations, one of them unregistered, and the registrations of the others."""
    folder = tmp_path_factory.mktemp("moved")
    spark.range(60).selectExpr(
        "concat('S', id % 3) station_id", "concat('2024-01-0', 1 + id % 7) date", "id aqi", "400.5D co2_ppm",
        "timestamp '2024-01-09 00:00:00' loaded_at").write.parquet(f"{folder}/readings")
    spark.range(2).selectExpr("concat('S', id) station_id", "'X' city", "0.0D lat", "0.0D lon", "id src_order").write.parquet(
        f"{folder}/stations")
    return spark.read.parquet(f"{folder}/readings"), spark.read.parquet(f"{folder}/stations")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rd.city_daily_means, rv.city_day_revisions])
def test_readings_move_once_to_their_city_and_are_not_sorted(tables, job):
    found = plan(job(*tables))
    assert "ShuffledHashJoin" in found and "SortMergeJoin" not in found
    assert not re.search(r"hashpartitioning\(station_id#\d+, date", found)


def test_readings_of_a_day_meet_their_cities_in_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    readings = spark.range(6000).selectExpr("concat('S', id % 2000) station_id", "date_add(date '2024-01-01', int(id / 2000)) date")
    cities = spark.range(1999).selectExpr("concat('S', id) station_id", "'X' city")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = rd.with_city(readings, cities).select("date", "city", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 3 * 1999 and {r.city for r in found} == {"X"}
    assert len({(r.date, r.task) for r in found}) <= 3 * rd.STATION_GROUPS


def test_unknown_stations_are_told_after_counting(tables):
    found = rd.unknown_station_readings(*tables)
    assert "LeftAnti" not in plan(found)
    assert [(r.station_id, r.n_rows) for r in found.collect()] == [("S2", 20)]


def test_ingest_leaves_readings_where_they_are(tables):
    found = rd.ingest_air_quality(*tables)
    assert "Exchange hashpartitioning" not in plan(found)
    assert found.where("reason = 'unknown_station'").count() == found.where("reason IS NOT NULL").count() == 20


@pytest.mark.parametrize("listed", [1, 0])
def test_a_list_of_unknown_stations_goes_to_the_readings_whatever_its_size_in_bytes(spark, tables, monkeypatch, listed):
    monkeypatch.setattr(rd, "LISTED_STATIONS", listed)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        readings, stations = tables
        found = readings.join(rd.unregistered_stations(readings, stations), "station_id", "left")
        assert ("Exchange hashpartitioning" in plan(found)) == (not listed)
        assert found.count() == 60 and {r.station_id for r in found.where("unregistered").collect()} == {"S2"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [rd.dedup_readings, rd.station_data_quality])
def test_readings_are_compared_after_moving(tables, job):
    found = plan(job(tables[0]))
    assert not re.search(r"Exchange hashpartitioning.*REPARTITION_BY_COL.*\n[^\n]*HashAggregate", found)
    assert "REPARTITION_BY_COL" in found and found.count("Exchange hashpartitioning") <= 2


def test_outliers_take_one_histogram_and_no_sorted_readings(tables):
    found = plan(rd.robust_reading_outliers(tables[0]))
    assert "SortMergeJoin" not in found
    assert found.count("FileScan parquet") == 2  # once to count, once for the far readings


def test_many_stations_are_clipped_at_a_time(tables):
    assert "FlatMapGroupsInPandas" not in plan(rd.sigma_clipped_station_means(tables[0]))


def test_a_series_is_filled_from_one_pass_over_the_readings(tables):
    found = plan(dy.city_series_interpolation(rd.city_daily_means(*tables)))
    assert found.count("FileScan parquet") == 2  # readings and stations


def test_station_days_stay_where_they_met_their_city(tables):
    readings, stations = tables
    found = plan(dy.station_bias(rd.station_daily_means(readings), rd.city_daily_means(readings, stations), station_registry(stations)))
    assert "SortMergeJoin" not in found and "BroadcastHashJoin" not in found


def test_cities_spread_for_a_stream_are_never_broadcast(tables):
    assert "Broadcast" not in plan(city_day_sums(*tables))


def test_dense_stations_are_not_linked_pair_by_pair(spark, monkeypatch):
    stations = spark.range(500).select(
        F.format_string("S%03d", "id").alias("station_id"), F.lit("X").alias("city"), (F.col("id") % 25 / 5e4).alias("lat"),
        (F.floor(F.col("id") / 25) / 5e4).alias("lon"), F.col("id").alias("src_order"))
    links, smallest_linked = [], sp.smallest_linked

    def counted(found):
        links.append(found.count())
        return smallest_linked(found)

    monkeypatch.setattr(sp, "smallest_linked", counted)
    groups = sp.colocated_station_groups(stations).select("group_id", "group_size").distinct().collect()
    assert [tuple(r) for r in groups] == [("S000", 500)]
    assert sum(links) < 500


def test_a_streamed_batch_meets_its_cities_once(spark, tables, tmp_path, monkeypatch):
    readings, stations = tables
    late = readings.where("station_id = 'S0' AND date = '2024-01-01'").withColumn("loaded_at", F.lit("2024-01-05 01:30:00").cast("timestamp"))
    punctual = readings.where("station_id = 'S1'").withColumn("loaded_at", F.lit("2024-01-02 00:00:00").cast("timestamp"))
    late.unionByName(late).unionByName(punctual).coalesce(1).write.parquet(f"{tmp_path}/readings")
    met, with_city = [], sdm.with_city

    def counted(rows, cities):
        met.append(rows)
        return with_city(rows, cities)

    monkeypatch.setattr(sdm, "with_city", counted)
    sdm.start_city_daily_means_stream(spark, f"{tmp_path}/readings", stations, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    assert len(met) == 1
    found = sdm.late_readings(spark, f"{tmp_path}/out").collect()
    assert len(found) == 2 * late.count() and {(r.station_id, str(r.date), r.hours_late) for r in found} == {("S0", "2024-01-01", 73)}
    assert sum(r.n_readings for r in sdm.current_city_daily_means(spark, f"{tmp_path}/out").collect()) == 20


def test_only_distinct_date_texts_are_parsed(tables):
    found = reading_days(tables[0])
    assert "RLIKE" not in plan(found)  # what is done to the grouped texts is not shown
    assert sorted(str(r.date) for r in found.collect()) == [f"2024-01-0{day}" for day in range(1, 8)]
