"""Station registry, requests, energy feed and reading checks on rows made up here."""

import datetime as dt

import pytest

from airshed.operators import energy, readings, registry
from airshed.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 2, 12)
HOURS = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def meta(spark):
    return spark.createDataFrame([
        ("A", "X", 1.0, 2.0, 1), ("B", " x", 3.0, 6.0, 2), ("A", "X", 1.0, 3.0, 3), ("A", "X", 1.0, 3.0, 3),
        ("C", "X", None, 4.0, 4), ("C", "Y", None, 4.0, 5), ("D", None, 9.0, 9.0, 6)], SCHEMAS["station_meta"])


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_registry_keeps_first_registrations(meta):
    assert rows(registry.registry_with_checks(meta), "station_id") == [
        ("A", "X", 1.0, 2.0, 1, 2, True), ("B", " x", 3.0, 6.0, 2, 1, False),
        ("C", "X", None, 4.0, 4, 2, True), ("D", None, 9.0, 9.0, 6, 1, False)]
    assert rows(registry.first_station_per_city(meta), "city") == [
        (" x", "B", 3.0, 6.0, 2), ("X", "A", 1.0, 2.0, 1), ("Y", "C", None, 4.0, 5)]


def test_moves_variants_and_extent(meta):
    moved, renamed = rows(registry.station_relocations(meta), "src_order")
    assert moved[:4] == ("A", 3, "X", "X") and moved[4] == pytest.approx(111.178, abs=0.01)
    assert renamed == ("C", 5, "X", "Y", None)
    assert rows(registry.city_name_variants(meta), "key") == [("x", "X", [" x"], 3)]
    assert rows(registry.city_bounding_boxes(meta), "city")[1] == ("X", 2, 1.0, 1.0, 2.0, 2.0, 1.0, 2.0)


@pytest.fixture(scope="module")
def feed(spark):
    return [("X", "2024-01-01", 30.0, T0), ("X", "2024-01-01", 31.5, T0 + 2 * HOURS), ("X", "2024-01-01", None, T0 + HOURS),
            ("X", "2024-01-01", 31.5, T0 + 2 * HOURS), ("X", "2024-1-2", 30.0, T0), ("Y", "2024-01-01", 100.5, T0)]


def test_energy_is_typed_and_restated(spark, feed):
    table = spark.createDataFrame(feed, SCHEMAS["energy"])
    reasons = [r.reason for r in energy.ingest_energy(table).orderBy("city", "date_text").collect()]
    assert reasons == [None] * 4 + ["bad_date", "bad_value"]
    day = dt.date(2024, 1, 1)
    assert rows(energy.energy_restatements(table), "city") == [("X", day, 3, 30.0, T0, 31.5, T0 + 2 * HOURS, 1.5)]


def test_energy_merges_in_any_order(spark, feed):
    want = rows(energy.energy_latest(spark.createDataFrame(feed, SCHEMAS["energy"])), "city")
    assert want[0] == ("X", dt.date(2024, 1, 1), 31.5, T0 + 2 * HOURS, 3)
    for order in (feed, feed[::-1]):
        table = None
        for part in (order[:2], order[1:4], order[4:]):
            table = energy.merge_latest_energy(table, spark.createDataFrame(part, SCHEMAS["energy"]))
        assert rows(table.drop("versions"), "city") == want


def test_readings_are_checked(spark, meta):
    made = spark.createDataFrame([
        ("A", "2024-01-01", 501, float("nan"), T0), ("A", "2024-01-01", 501, float("nan"), T0),
        ("A", "2024-01-03", None, None, T0 + 96 * HOURS), ("A", "2024-02-30", 1, 1.0, T0),
        ("Z", "2024-01-01", 1, 1.0, T0 + 80 * HOURS), ("Z", None, 1, 1.0, T0), (None, "2024-01-01", 1, 1.0, T0)],
        SCHEMAS["air_quality"])
    known = registry.registry_with_checks(meta)
    found = readings.ingest_air_quality(made, known).groupBy("reason").count()
    assert rows(found, "reason") == [(None, 3), ("bad_date", 1), ("null_station", 1), ("unknown_station", 2)]
    assert rows(readings.station_data_quality(made), "station_id") == [("A", 4, 1, 1, 2, 1, 2, 1), ("Z", 2, 1, 0, 0, 0, 0, 0)]
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert rows(readings.unknown_station_readings(made, meta), "station_id") == [
        ("Z", 2, 1, first, first, T0, T0 + 80 * HOURS)]
    assert rows(readings.late_arrival_summary(made), "date") == [(first, 4, 1, 92, 12), (third, 1, 0, 60, 60)]
    assert rows(readings.station_completeness(made, meta), "station_id") == [
        ("A", True, first, third, 3, 2, 1, pytest.approx(2 / 3)), ("Z", False, first, first, 1, 1, 0, 1.0)]
    assert readings.dedup_readings(made).count() == 6
