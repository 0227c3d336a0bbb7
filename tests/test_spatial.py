"""Distance searches against plain loops over all pairs, on places made up here."""

import datetime as dt
import math
import random

import pytest

from airshed.operators import spatial
from airshed.sources.tables import SCHEMAS

DAY = dt.date(2024, 3, 1)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def places():
    """Stations in clusters, some across the date line and around a pole, and some at one spot."""
    draw = random.Random(7)
    centres = [(89.99, 0.0), (0.0, 179.999), (0.0, -179.999), (48.0, 11.0), (-33.0, 151.0)]
    stations = {}
    for lat, lon in centres:
        for _ in range(25):
            stations[f"S{len(stations):03d}"] = (lat + draw.uniform(-0.009, 0.009), lon + draw.uniform(-0.0009, 0.0009))
    stations |= {f"T{i}": (10.0, 10.0) for i in range(5)}
    cities = {f"C{i}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(30)}
    cities |= {f"N{i}": (lat + 0.1, lon) for i, (lat, lon) in enumerate(centres[1:])} | {"Same": (10.0, 10.0)}
    return stations, cities


@pytest.fixture(scope="module")
def station_meta(spark, places):
    rows = [(s, "X", *p, i) for i, (s, p) in enumerate(places[0].items())]
    rows += [("S000", "Moved", 1.0, 1.0, 900), ("Nowhere", "X", None, 1.0, 901)]
    return spark.createDataFrame(rows, SCHEMAS["station_meta"])


@pytest.fixture(scope="module")
def profiles(spark, places):
    rows = [(c, *p, 50, 30.0, None) for c, p in places[1].items()] + [("Nowhere", None, None, 50, 30.0, None)]
    return spark.createDataFrame(rows, SCHEMAS["city_profiles"])


def test_nearest_station(places, profiles, station_meta):
    stations, cities = places
    found = {r.city: r for r in spatial.nearest_station_per_city(profiles, station_meta).collect()}
    assert found.keys() == cities.keys()
    for city, at in cities.items():
        assert found[city].km == pytest.approx(min(km(at, p) for p in stations.values()), abs=1e-6)
    assert found["Same"].station_id == "T0"
    assert spatial.nearest_station_per_city(profiles, station_meta.limit(0)).count() == 0


def test_colocated_stations(places, station_meta):
    stations, _ = places
    group = {s: s for s in stations}
    changed = True
    while changed:
        changed = False
        for a, p in stations.items():
            for b, q in stations.items():
                if group[b] < group[a] and km(p, q) <= 0.5:
                    group[a], changed = group[b], True
    found = {r.station_id: r for r in spatial.colocated_station_groups(station_meta).collect()}
    assert {s: r.group_id for s, r in found.items()} == group
    assert 1 < len(set(group.values())) < len(group)
    assert all(r.group_size == list(group.values()).count(r.group_id) for r in found.values())
    assert spatial.colocated_station_groups(station_meta.limit(0)).count() == 0


def test_aqi_from_stations_around(spark, places, profiles, station_meta):
    stations, cities = places
    values = {s: 20.0 + i for i, s in enumerate(stations)}
    daily = spark.createDataFrame([(s, DAY, v) for s, v in values.items()] + [("S000", DAY + dt.timedelta(1), None)],
                                  "station_id string, date date, aqi_mean double")
    found = {r.city: r for r in spatial.regional_aqi_idw(profiles, station_meta, daily).collect()}
    for city, at in cities.items():
        near = {s: 1 / max(km(at, p), 0.1) ** 2 for s, p in stations.items() if km(at, p) <= 50}
        assert (city in found) == bool(near)
        if near:
            assert found[city].n_stations == len(near)
            assert found[city].idw_aqi == pytest.approx(sum(w * values[s] for s, w in near.items()) / sum(near.values()))


def test_correlation_of_neighbouring_cities(spark):
    rows = [("A", 0.0, 179.0), ("B", 0.0, -179.0), ("C", 1.0, 180.0), ("Far", 40.0, 0.0)]
    profiles = spark.createDataFrame([(*r, 50, 30.0, None) for r in rows], SCHEMAS["city_profiles"])
    days = [DAY + dt.timedelta(i) for i in range(30)]
    series = {"A": lambda i: float(i), "B": lambda i: 90.0 - i, "C": lambda i: 40.1, "Far": lambda i: float(i)}
    daily = spark.createDataFrame([(c, d, f(i)) for c, f in series.items() for i, d in enumerate(days)],
                                  "city string, date date, aqi_mean double")
    found = {(r.city_a, r.city_b): r for r in spatial.nearby_city_aqi_correlation(profiles, daily).collect()}
    assert found.keys() == {("A", "B"), ("A", "C"), ("B", "C")}
    assert found["A", "B"].r == pytest.approx(-1) and found["A", "C"].r is None
    assert found["A", "B"].n_days == 30 and found["A", "B"].km == pytest.approx(km((0, 179), (0, -179)))
    assert spatial.nearby_city_aqi_correlation(profiles, daily.where("date > '2024-03-01'")).count() == 0
