"""Regions of stations by k-means on the sphere.

Points are unit vectors, so the date line and the poles are places like any
other.  First centres are drawn in parallel: in each of a few rounds every point
may become a candidate, the likelier the farther it is from all candidates so
far.  The candidates, a few for each region, are then reduced to centres in many
ways.  The best few of these are improved side by side, and the most compact stays.
All sums are exact whole numbers and all draws are keyed, so a seed repeats.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from airshed.functions.noise import keyed_uniform
from airshed.functions.rounding import exact_units
from airshed.operators.registry import station_registry
from airshed.session import job_folder

#: Rounds of drawing candidates, and candidates expected in a round for each region.
ROUNDS, PER_ROUND = 5, 2
#: The first centres are drawn DRAWS times; the best STARTS of these draws are improved on all points.
DRAWS, STARTS = 20, 5
#: Centres are improved until none moves by more than this share of the radius, at most STEPS times.
STILL, STEPS = 1e-9, 50
_SCALE = 10 ** 9


def _nearest(centres: np.ndarray) -> Column:
    """(closeness, number) of the centre nearest to the point x, y, z; the lower number of equals.

    Closeness is the cosine of the angle between them.
    """
    listed = F.array(*[F.struct(*[F.lit(float(v)).alias(n) for n, v in zip("abc", c)], F.lit(-i).alias("i"))
                       for i, c in enumerate(centres)])
    best = F.array_max(F.transform(listed, lambda c: F.struct(
        (F.col("x") * c.a + F.col("y") * c.b + F.col("z") * c.c).alias("near"), c.i.alias("i"))))
    return F.struct(best.near.alias("near"), (-best.i).alias("number"))


def _first_centres(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[np.ndarray]:
    """k of the weighted candidates, each drawn by its squared distance from those before, then improved; the best STARTS draws."""
    draw = np.random.default_rng(seed)
    found: list[tuple[float, np.ndarray]] = []
    for _ in range(DRAWS):
        chosen = candidates[[draw.choice(len(candidates), p=weights / weights.sum())]]
        while len(chosen) < k:
            far = np.maximum(1 - (candidates @ chosen.T).max(1), 0) * weights
            if far.sum() <= 1e-12:
                break
            chosen = np.vstack([chosen, candidates[draw.choice(len(candidates), p=far / far.sum())]])
        for _ in range(STEPS):
            number = (candidates @ chosen.T).argmax(1)
            sums = np.stack([weights[number == i] @ candidates[number == i] for i in range(len(chosen))])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            chosen = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), chosen)
        found.append((float(((1 - (candidates @ chosen.T).max(1)) * weights).sum()), chosen))
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])[:STARTS]]


def find_centres(points: DataFrame, k: int, seed: int = 42) -> np.ndarray:
    """Centres of up to ``k`` groups of ``points`` (x, y, z on the unit sphere, n stations there).

    Only the centres and their candidates, a few for each group, reach the driver.
    """
    spread = keyed_uniform(seed, "first", "x", "y", "z")
    first = points.agg(F.min_by(F.struct("x", "y", "z"), spread)).first()[0]
    if first is None:
        return np.empty((0, 3))
    candidates = np.array([list(first)])
    for number in range(ROUNDS):
        near = _nearest(candidates)
        away = F.greatest(1 - near.near, F.lit(0.0))
        cost = points.agg(F.sum(exact_units(away, _SCALE) * F.col("n"))).first()[0] / _SCALE
        if not cost:
            break
        chance = away * F.col("n") * (PER_ROUND * k / cost)
        drawn = points.where(keyed_uniform(seed, f"round {number}", "x", "y", "z") < chance).select("x", "y", "z").collect()
        candidates = np.vstack([candidates, *sorted(map(list, drawn))])
    weights = np.zeros(len(candidates))
    for row in points.groupBy(_nearest(candidates).number.alias("number")).agg(F.sum("n").alias("n")).collect():
        weights[row.number] = row.n
    starts = _first_centres(candidates, weights, k, seed)
    for _ in range(STEPS):
        number = F.posexplode(F.array(*[_nearest(centres).number for centres in starts])).alias("start", "number")
        sums = points.select("x", "y", "z", "n", number).groupBy("start", "number").agg(
            *[F.sum(exact_units(c, _SCALE) * F.col("n")).alias(c) for c in "xyz"]).collect()
        moved, compact = [centres.copy() for centres in starts], np.zeros(len(starts))
        for row in sums:
            total = np.array([row.x, row.y, row.z], float)
            length = np.linalg.norm(total)
            compact[row.start] += length  # the closer points lie to their middle, the longer is their sum
            if length > 1e-6 * _SCALE:  # else the points lie all around, and no place is their middle
                moved[row.start][row.number] = total / length
        still = max(np.abs(new - old).max() for new, old in zip(moved, starts)) <= STILL
        starts = moved
        if still:
            break
    return starts[compact.argmax()]


def station_regions(station_meta: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Every registered station with its region, numbered from north to south, and how far its centre is.

    A station counts at its first registration; without coordinates it has no region.
    """
    spark = station_meta.sparkSession
    path = job_folder(spark, "station_places")
    xyz = dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon"))))
    station_registry(station_meta).withColumns(xyz).write.parquet(path)
    stations = spark.read.parquet(path)
    points = stations.where("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x + y + z)").groupBy("x", "y", "z").agg(
        F.count(F.lit(1)).alias("n"))
    centres = find_centres(points, k, seed)
    centres = centres[np.lexsort((centres[:, 0], centres[:, 1], -centres[:, 2]))]
    if not len(centres):
        return stations.select("station_id", "city", "lat", "lon", *[
            F.lit(None).cast(t).alias(c) for c, t in (("region", "int"), ("centre_lat", "double"), ("centre_lon", "double"), ("km", "double"))])
    placed = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan(F.col("x") + F.col("y") + F.col("z"))
    middles = F.array(*[F.struct(F.lit(math.degrees(math.asin(max(-1.0, min(1.0, z))))).alias("lat"),
                                 F.lit(math.degrees(math.atan2(y, x))).alias("lon")) for x, y, z in centres.tolist()])
    region = F.when(placed, _nearest(centres).number)
    found = stations.withColumn("at", region).withColumn("middle", F.get(middles, F.col("at")))
    return found.select(
        "station_id", "city", "lat", "lon", (F.col("at") + 1).alias("region"), F.col("middle.lat").alias("centre_lat"),
        F.col("middle.lon").alias("centre_lon"),
        haversine_km(F.col("lat"), F.col("lon"), F.col("middle.lat"), F.col("middle.lon"), EARTH_RADIUS_KM).alias("km"))
