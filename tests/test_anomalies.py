"""Anomaly scores of invented readings with planted faults, and regions of invented stations."""

import datetime as dt

import numpy as np
import pytest
from airshed.operators.regions import station_regions
from airshed.sources.tables import SCHEMAS


def plain_k_means(points, k, seed):
    """Cost of ordinary k-means from random first centres, the best of five runs."""
    draw, costs = np.random.default_rng(seed), []
    for _ in range(5):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(100):
            number = (points @ centres.T).argmax(1)
            centres = np.stack([points[number == i].sum(0) if (number == i).any() else centres[i] for i in range(k)])
            centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        costs.append((1 - (points @ centres.T).max(1)).sum())
    return min(costs)


def test_regions_are_compact_cross_the_date_line_and_repeat(spark):
    draw = np.random.default_rng(9)
    middles = [(70, 10), (50, 179.9), (20, -60), (0, 0), (-30, 140), (-88, 50)]
    rows = [(f"S{i}", "X", float(np.clip(lat + draw.normal() * 2, -90, 90)), (lon + draw.normal() * 2 + 180) % 360 - 180, i)
            for i, (lat, lon) in enumerate(middles * 40)]
    rows += [("lost", "X", None, None, 900), ("half", None, 3.0, None, 901), ("S0", "moved", 0.0, 0.0, 902)]
    meta = spark.createDataFrame(rows, SCHEMAS["station_meta"])
    found = station_regions(meta, 6).toPandas().set_index("station_id")
    assert len(found) == 242 and found.region[["lost", "half"]].isna().all()
    for i in range(6):  # each invented cluster is one region, numbered from the north
        assert set(found.region[[f"S{n}" for n in range(i, 240, 6)]]) == {i + 1}
    assert found.km.max() < 1500
    again = station_regions(meta.repartition(7), 6).toPandas().set_index("station_id").loc[found.index]
    assert found.equals(again)
    for k in (3, 10):
        rows = station_regions(meta, k).where("region IS NOT NULL").toPandas()
        lat, lon = np.radians(rows.lat), np.radians(rows.lon)
        points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
        assert (1 - np.cos(rows.km / 6371.0)).sum() <= plain_k_means(points, k, 1) * 1.001
    assert station_regions(meta.limit(0)).count() == 0
    assert station_regions(meta.where("station_id = 'S1'"), 4).first().region == 1
