"""Heavy stations and robust outliers against pandas brute force."""

import numpy as np
import pandas as pd
import pytest

from airshed.operators import readings as rd
from airshed.sources.tables import read_table


def test_robust_outliers_match_brute_force(spark, data_dir):
    aq = read_table(spark, f"{data_dir}/sf0.001", "air_quality")
    rows = rd.usable_readings(aq).where("aqi is not null").select(
        "station_id", "date", "aqi", "loaded_at").toPandas()
    want = []
    for _, g in rows.groupby("station_id"):
        med = float(np.median(g["aqi"]))
        mad = float(np.median(np.abs(g["aqi"] - med)))
        if mad == 0:
            continue
        score = np.abs(g["aqi"] - med) / (1.4826 * mad)
        want.append(g.assign(score=score)[score > 5])
    want = pd.concat(want) if want else rows.iloc[:0].assign(score=[])
    got = rd.robust_reading_outliers(aq).toPandas()
    key = ["station_id", "date", "aqi", "loaded_at"]
    assert len(got) == len(want) and len(got) > 0
    got, want = got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True)
    assert (got["station_id"] == want["station_id"]).all()
    assert np.allclose(got["score"], want["score"])


def test_outliers_among_odd_readings(spark):
    """Readings made up for the test: repeats, ties, an even number of values, a constant station and unusable rows."""
    values = {"odd": [10, 10, 12, 14, 16, 90, 90], "even": [1, 2, 4, 60], "constant": [7, 7, 7, 500], None: [1, 2, 3, 900]}
    rows = [(s, "2024-01-01", aqi) for s, some in values.items() for aqi in some]
    rows += [("odd", "2024-02-30", 1000), ("odd", None, 1000), ("even", "2024-01-01", None)]
    made = spark.createDataFrame(rows, "station_id string, date string, aqi long").selectExpr(
        "*", "400.5D co2_ppm", "timestamp '2024-01-09 00:00:00' loaded_at")
    found = sorted((r.station_id, r.aqi, r.score) for r in rd.robust_reading_outliers(made).collect())
    assert [r[:2] for r in found] == [("even", 60), ("odd", 90), ("odd", 90)]
    assert [r[2] for r in found] == pytest.approx([57 / (1.4826 * 1.5), 76 / (1.4826 * 4), 76 / (1.4826 * 4)])


def test_heavy_stations_are_the_exact_heavy_hitters(spark, data_dir):
    aq = read_table(spark, f"{data_dir}/odd", "air_quality")
    counts = aq.where("station_id is not null").groupBy("station_id").count().toPandas()
    n = counts["count"].sum()
    got = {r.station_id: r.est_rows for r in rd.heavy_stations(aq).collect()}
    assert set(got) == set(counts[counts["count"] > 0.01 * n]["station_id"])
    assert all(abs(got[s] - c) <= 0.001 * n for s, c in zip(counts.station_id, counts["count"])
               if s in got)


def test_sigma_clipping_matches_brute_force(spark, data_dir):
    aq = read_table(spark, f"{data_dir}/odd", "air_quality")
    rows = rd.usable_readings(aq).where("aqi is not null").select("station_id", "aqi").toPandas()
    got = {r.station_id: r for r in rd.sigma_clipped_station_means(aq).collect()}
    assert set(got) == set(rows["station_id"])
    for sid, g in rows.groupby("station_id"):
        x = g["aqi"].to_numpy(dtype="float64")
        rounds = 0
        while True:
            rounds += 1
            m, s = x.mean(), x.std()
            if s == 0 or not (np.abs(x - m) > 3 * s).any():
                break
            x = x[np.abs(x - m) <= 3 * s]
        r = got[sid]
        assert (r.n_kept, r.n_removed, r.rounds) == (len(x), len(g) - len(x), rounds)
        assert abs(r.clipped_mean - m) < 1e-9
