import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from airshed.operators.energy import merge_latest_energy
from airshed.plans.loads import merge_loads
from airshed.operators.readings import city_daily_stats
from airshed.sources.stored import PartitionedTable, StoredTable
from airshed.sources.tables import SCHEMAS, read_table


def test_a_table_can_be_replaced_while_it_is_read(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    assert table.read() is None and table.mark() is None
    old = table.replace(spark.range(5))
    assert table.replace(old.selectExpr("id + 1 AS id"), mark="second").count() == 5
    assert [r.id for r in table.read().orderBy("id").collect()] == [1, 2, 3, 4, 5]
    assert old.count() == 5 and table.mark() == "second"


def test_rows_are_parted_without_sorting_them(spark, tmp_path, monkeypatch):
    setting, found = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        found.append((path, spark.conf.get(setting)))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.range(0, 100, 1, 3).selectExpr("id", "CASE WHEN id < 90 THEN id % 3 END AS part")
    stored = StoredTable(spark, str(tmp_path / "parted")).replace(rows, "part")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))  # more parts than open files, one of them null
    # With two files allowed, Spark would sort all rows that come after the first of the second part.
    assert int(found[0][1]) > 2 and spark.conf.get(setting) == before


def test_energy_merges_in_any_order(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 2, day)
    feed = [("X", "2024-01-01", 10.0, at(1)), ("X", "2024-01-01", 20.0, at(3)), ("X", "2024-01-01", 15.0, at(2)),
            ("Y", "2024-01-01", None, at(1)), ("X", "bad", 1.0, at(1)), ("X", "2024-01-01", 20.0, at(3))]
    schema = "city string, date string, renewable_pct double, published_at timestamp"
    for name, order in (("forward", feed), ("backward", feed[::-1])):
        table = StoredTable(spark, str(tmp_path / name))
        for row in order:
            table.replace(merge_latest_energy(table.read(), spark.createDataFrame([row], schema)))
        rows = table.read().orderBy("city").collect()
        assert [(r.city, r.renewable_pct, r.n_versions) for r in rows] == [("X", 20.0, 3), ("Y", None, 1)]


def test_loads_of_any_size_give_the_daily_means(spark, data_dir, tmp_path):
    readings, meta = (read_table(spark, f"{data_dir}/odd", n) for n in ("air_quality", "station_meta"))
    columns = ["city", "date", "aqi_mean", "co2_mean", "n_readings", "last_loaded_at"]
    want = city_daily_stats(readings, meta).select(columns)
    table = str(tmp_path / "loads")
    # The job stops in June and goes on later with other batches.
    merge_loads(readings.where("loaded_at < '2024-06-10'"), meta, table, dt.timedelta(days=70))
    got = merge_loads(readings, meta, table, dt.timedelta(days=150)).select(columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_untouched_partitions_keep_their_files_and_stopped_writes_are_finished(spark, tmp_path, monkeypatch):
    schema = T.StructType.fromDDL("x long, part int")
    open_table = lambda: PartitionedTable(spark, str(tmp_path / "parts"), schema, ["part"])
    rows = lambda *values: spark.createDataFrame(values, schema)
    files = lambda part: sorted(p.name for p in tmp_path.glob(f"parts/rows/part={part}/*.parquet"))
    assert open_table().read().count() == 0 and open_table().mark() is None
    open_table().replace_partitions(rows((1, 0), (2, 1)), mark="first")
    before = files(1)
    table = open_table()
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_put_in_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # new rows come from the partition that they replace
            table.replace_partitions(table.read().where("part = 0").selectExpr("x + 10 AS x", "part"), mark="second")
    assert open_table().mark() == "second"
    assert sorted(map(tuple, open_table().read().collect())) == [(2, 1), (11, 0)] and files(1) == before


def test_a_load_touches_only_its_months_and_follows_moved_stations(spark, tmp_path):
    at = lambda month, day: dt.datetime(2024, month, day, 5)
    rows = [("A", f"2024-0{m}-01", 10 * m, 400.0, at(m, 2)) for m in (1, 2, 3)] + [("B", "2024-02-01", 60, 410.0, at(2, 2))]
    places = [("A", "X", 0.0, 0.0, 1), ("B", "Y", 0.0, 0.0, 2)]
    files = lambda: {p.parent.name: p.name for p in tmp_path.glob("means/rows/*/*.parquet")}

    def merge(rows, places):
        readings, meta = (spark.createDataFrame(r, SCHEMAS[n]) for r, n in ((rows, "air_quality"), (places, "station_meta")))
        got = merge_loads(readings, meta, str(tmp_path))
        want = city_daily_stats(readings, meta).select(got.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        return files()

    first = merge(rows, places)
    rows += [("A", "2024-03-05", 90, 401.0, at(3, 6)), ("B", "2024-03-01", 20, 402.0, at(3, 6))]
    second = merge(rows, places)
    changed = {month for month in second if first.get(month) != second[month]}
    assert changed == {"month=2024-03-01"} and merge(rows, places) == second
    # Station B turns out to stand in X; Y has no readings left, and January no change.
    third = merge(rows, [places[0], ("B", "X", 0.0, 0.0, 2)])
    assert third["month=2024-01-01"] == first["month=2024-01-01"]
    merge(rows, places[:1])
