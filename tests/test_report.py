"""The daily report from raw tables made up here, against values worked out by hand."""

import dataclasses
import datetime as dt

import pytest
from airshed.plans import catalog
from airshed.sources.tables import SCHEMAS

FIRST = dt.date(2024, 1, 1)
DAYS = [FIRST + dt.timedelta(i) for i in range(10)]
LOADED = dt.datetime(2024, 1, 12)


def write_tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return str(folder)


def ramp_tables():
    """A ten-day ramp of city X from two stations, with rows that must not count."""
    readings = []
    for i, day in enumerate(DAYS):
        readings += [("S1", str(day), 40 + 10 * i, 399.5 + i, LOADED), ("S2", str(day), 60 + 10 * i, 400.5 + i, LOADED)]
    readings += [("unknown", "2024-01-01", 500, 1.0, LOADED), (None, "2024-01-01", 500, 1.0, LOADED),
                 ("S1", "2024-02-30", 500, 1.0, LOADED), ("S1", "2024-01-01", None, float("nan"), LOADED)]
    return {
        "air_quality": readings,
        "station_meta": [("S1", "X", 1.0, 2.0, 1), ("S2", "X", 1.0, 2.0, 2), ("S1", "Moved", 5.0, 5.0, 3)],
        "energy": [("X", str(day), 30.0 + i, LOADED) for i, day in enumerate(DAYS) if i != 4]
        + [("X", "2024-01-01", 10.0, LOADED - dt.timedelta(5)), ("Elsewhere", "2024-01-01", 50.0, LOADED)],
        "report_requests": [(1, " X ,,X", "2024-01-05", "2024-01-07", LOADED), (2, "Nowhere", "2024-01-01", "2024-01-02", LOADED)],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("ramp"), **ramp_tables())


def test_enriched_report_of_a_ramp(spark, folder):
    rows = catalog.enriched_report(spark, folder).orderBy("date", "renewable_pct").collect()
    # Both energy rows of the first day are kept, so that day comes twice.
    assert [r.date for r in rows] == [FIRST, *DAYS]
    assert [r.aqi_mean for r in rows] == [50.0] + [50.0 + 10 * i for i in range(10)]
    assert [r.co2_mean for r in rows] == [400.0] + [400.0 + i for i in range(10)]
    assert [r.renewable_pct for r in rows][:7] == [10.0, 30.0, 31.0, 32.0, 33.0, None, 35.0]
    assert [r.aqi_7d_avg for r in rows] == [50, 50, 53.3, 57.5, 62, 66.7, 71.4, 80, 90, 100, 110]
    assert [r.aqi_dod_delta for r in rows] == [None, 0] + [10] * 9
    assert [r.renewable_7d_avg for r in rows][:6] == [10, 20, 23.7, 25.8, 27.2, 27.2]
    assert rows[0].t2m_mean is None and rows[0].aqi_category == "Good" and rows[2].aqi_category == "Moderate"


def test_latest_energy_gives_one_row_a_day(spark, folder):
    rows = catalog.city_kpis_latest_energy(spark, folder).orderBy("date").collect()
    assert [r.date for r in rows] == DAYS
    assert [r.aqi_7d_avg for r in rows] == [50, 55, 60, 65, 70, 75, 80, 90, 100, 110]
    assert [r.co2_7d_delta for r in rows] == [None] + [0.5] * 6 + [1.0] * 3
    assert rows[0].renewable_pct == 30.0


def test_requests_start_without_earlier_days(spark, folder):
    rows = catalog.request_reports(spark, folder).orderBy("date").collect()
    assert [(r.request_id, r.date.day, r.aqi_7d_avg, r.aqi_dod_delta) for r in rows] == [
        (1, 5, 90.0, None), (1, 6, 95.0, 10.0), (1, 7, 100.0, 10.0)]


def test_constant_series_have_no_correlation(spark, tmp_path):
    tables = ramp_tables()
    tables["air_quality"] = [("S1", str(d), 70, 400.1, LOADED) for d in DAYS] + [
        ("S3", str(d), 50 + i, 410.1, LOADED) for i, d in enumerate(DAYS)]
    tables["station_meta"] += [("S3", "Y", 1.0, 2.0, 4)]
    tables["energy"] = [("X", str(d), 30.0 + i, LOADED) for i, d in enumerate(DAYS)] + [
        ("Y", str(d), 33.3, LOADED) for d in DAYS]
    days = ", ".join(f'"{d}"' for d in DAYS)
    body = (f'{{"daily": {{"time": [{days}], "temperature_2m_mean": {list(range(10))}, '
            f'"relative_humidity_2m_mean": {[60] * 10}, "windspeed_10m_mean": {[9 - i for i in range(10)]}}}}}')
    tables["weather_responses"] = [(i, c, 1.0, 2.0, "2024-01-01", "2024-01-10", LOADED, 200, None, body)
                                   for i, c in enumerate("XY")]
    names = SCHEMAS["weather_responses"].names
    order = ["response_id", "city", "lat", "lon", "start_date", "end_date", "requested_at", "status", "error", "body"]
    tables["weather_responses"] = [tuple(dict(zip(order, r))[n] for n in names) for r in tables["weather_responses"]]
    root = write_tables(spark, tmp_path, **tables)
    found = {(r.city, r.metric): r.r for r in catalog.aqi_weather_correlation(spark, root).collect()}
    assert len(found) == 6 and {k for k, r in found.items() if r is not None} == {("Y", "t2m_mean"), ("Y", "wind_mean")}
    assert found["Y", "t2m_mean"] == pytest.approx(1) and found["Y", "wind_mean"] == pytest.approx(-1)
    (line,) = catalog.co2_renewable_regression(spark, root).collect()
    assert (line.city, line.n_pairs, line.r2) == ("X", 10, None) and line.slope == pytest.approx(0)


def test_loads_and_streams_end_in_the_daily_means(spark, folder):
    """The readings table is a folder of files here."""
    want = sorted(catalog.city_daily_means(spark, folder).collect())
    for _ in range(2):  # a second run finds nothing new
        merged = catalog.incremental_city_daily_merge(spark, folder)
        assert sorted(merged.select("city", "date", "aqi_mean", "co2_mean").collect()) == want
    for _ in range(2):
        on_time = catalog.stream_city_daily_means(spark, folder).collect()
        late = catalog.stream_late_readings(spark, folder).collect()
        # Loaded on the 12th: days before the 8th are late.
        assert sorted(r.date.day for r in on_time) == [8, 9, 10]
        assert len(late) == 15 and min(r.hours_late for r in late) == 96


def test_stored_forms_of_the_report_are_equal(spark, folder):
    report = sorted(map(tuple, catalog.enriched_report(spark, folder).collect()))
    assert sorted(map(tuple, catalog.enriched_report_csv(spark, folder).collect())) == report
    # A second run replaces the first.
    again = catalog.enriched_report_csv(spark, folder)
    assert sorted(map(tuple, again.collect())) == report and len({f.rsplit("/", 1)[0] for f in again.inputFiles()}) == 1
    by_month = catalog.enriched_report_by_month(spark, folder)
    assert sorted(map(tuple, by_month.drop("month").collect())) == report
    # Two publications of the first day's energy give it two rows.
    assert [r.date for r in catalog.preview_top10(spark, folder).collect()] == [DAYS[0], *DAYS[:9]]
    counts = {r.stage: r.n for r in catalog.stage_row_counts(spark, folder).collect()}
    assert counts == {"weather": 0, "city_daily": 10, "output": 11}


def test_station_means_and_spine_of_the_ramp(spark, folder):
    means = {(r.station_id, r.date): r.aqi_mean for r in catalog.station_daily_means(spark, folder).collect()}
    assert [means["S1", day] for day in DAYS] == [40.0 + 10 * i for i in range(10)]
    assert means["unknown", DAYS[0]] == 500.0
    assert [tuple(r) for r in catalog.date_spine(spark, folder).orderBy("i").collect()] == list(enumerate(DAYS))
