"""Stations and city centres by distance: nearest, nearby and co-located ones.

Points are placed on the unit sphere and dealt into cubic cells, so every search
is an equi-join on cells and needs no care at the poles or the date line.
Stations at the same spot are searched for once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import chord_for_km, haversine_km, unit_vector
from airshed.operators.registry import station_registry
from airshed.session import checkpoint_root, job_folder

#: Cells per unit length at each level of the nearest search, from about 1,600 km to 3 km.
NEAREST_LEVELS = (4, 32, 256, 2048)


def located(rows: DataFrame) -> DataFrame:
    """The rows with both coordinates."""
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def pairs_within(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """Pairs of rows at most ``km`` apart, as structs ``a`` and ``b``, with their distance ``km``.

    Both sides need ``lat`` and ``lon``.  Cells are as wide as the distance, so a
    partner lies in the same cell or one beside it.
    """
    edge = chord_for_km(km) * (1 + 1e-9)

    def cell(shift):
        return F.struct(*[(F.floor(v / edge) + s).alias(axis)
                          for axis, v, s in zip("xyz", unit_vector(F.col("lat"), F.col("lon")), shift)])

    around = F.array(*[cell(shift) for shift in product((-1, 0, 1), repeat=3)])
    a = left.select(F.struct("*").alias("a"), F.explode(around).alias("cell"))
    b = right.select(F.struct("*").alias("b"), cell((0, 0, 0)).alias("cell"))
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return a.join(b, "cell").select("a", "b", distance.alias("km")).where(F.col("km") <= km)


def _cells_that_may_hold_the_nearest(pairs: DataFrame, per_unit: int) -> DataFrame:
    """Drop cells whose nearest point is farther than some other cell's farthest one."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in "xyz":
        low = F.col(f"cell.{axis}") / per_unit - F.col(axis)
        high = low + 1 / per_unit
        near += F.pow(F.greatest(low, -high, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.abs(low), F.abs(high)), 2)
    bound = F.min("far").over(Window.partitionBy("city"))
    return (pairs.select("*", near.alias("near"), far.alias("far")).withColumn("bound", bound)
            .where(F.col("near") <= F.col("bound") + 1e-12).drop("near", "far", "bound"))


def nearest_station_per_city(city_profiles: DataFrame, station_meta: DataFrame) -> DataFrame:
    """The registered station closest to each city centre, ties to the smaller id.

    The search goes from coarse cells to fine ones.  At each level a centre keeps
    only the occupied cells that may hold its nearest station, so it meets few
    stations at the end, however many there are and however far off.
    """
    spots = (located(station_registry(station_meta)).groupBy("lat", "lon")
             .agg(F.min(F.struct("station_id", "city")).alias("station")))
    point = [v.alias(axis) for axis, v in zip("xyz", unit_vector(F.col("lat"), F.col("lon")))]
    spots = spots.select("*", *point)

    def cell(per_unit):
        return F.struct(*[F.floor(F.col(axis) * per_unit).alias(axis) for axis in "xyz"])

    # The sphere has a few hundred cells at the first level, whatever the number of stations.
    first = spots.select(F.collect_set(cell(NEAREST_LEVELS[0]))).scalar()
    pairs = (located(city_profiles).select("city", "lat", "lon", *point)
             .withColumn("cells", first).withColumn("cell", F.explode("cells")).drop("cells"))
    pairs = _cells_that_may_hold_the_nearest(pairs, NEAREST_LEVELS[0])
    for coarse, fine in zip(NEAREST_LEVELS, NEAREST_LEVELS[1:]):
        inside = spots.select(cell(coarse).alias("cell"), cell(fine).alias("inner")).distinct()
        pairs = pairs.join(inside, "cell").drop("cell").withColumnRenamed("inner", "cell")
        pairs = _cells_that_may_hold_the_nearest(pairs, fine)
    stations = spots.select(cell(NEAREST_LEVELS[-1]).alias("cell"), "station",
                            F.col("lat").alias("lat_s"), F.col("lon").alias("lon_s"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_s"), F.col("lon_s"))
    found = pairs.join(stations, "cell").groupBy("city").agg(
        F.min(F.struct(km.alias("km"), "station")).alias("s"))
    return found.select("city", "s.station.station_id", F.col("s.station.city").alias("station_city"), "s.km")


def regional_aqi_idw(city_profiles: DataFrame, station_meta: DataFrame, station_daily: DataFrame,
                     km: float = 50.0, least_km: float = 0.1) -> DataFrame:
    """Daily AQI at each city centre from the stations within ``km``, weighted by
    the inverse squared distance (``least_km`` for closer ones)."""
    near = pairs_within(located(city_profiles).select("city", "lat", "lon"),
                        located(station_registry(station_meta)).select("station_id", "lat", "lon"), km)
    weights = near.select("a.city", "b.station_id",
                          (1 / F.pow(F.greatest("km", F.lit(least_km)), 2)).alias("weight"))
    values = station_daily.where(F.col("aqi_mean").isNotNull()).select("station_id", "date", "aqi_mean")
    return values.join(weights, "station_id").groupBy("city", "date").agg(
        (F.sum(F.col("weight") * F.col("aqi_mean")) / F.sum("weight")).alias("idw_aqi"),
        F.count(F.lit(1)).alias("n_stations"))


def nearby_city_aqi_correlation(city_profiles: DataFrame, daily: DataFrame, km: float = 500.0,
                                min_days: int = 30) -> DataFrame:
    """Pearson correlation of daily AQI for pairs of cities at most ``km`` apart
    with ``min_days`` common days; null where either series is constant."""
    centres = located(city_profiles).select("city", "lat", "lon")
    near = pairs_within(centres, centres, km).where(F.col("a.city") < F.col("b.city")).select(
        F.col("a.city").alias("city_a"), F.col("b.city").alias("city_b"), "km")
    known = daily.where(F.col("aqi_mean").isNotNull())
    common = (near.join(known.select(F.col("city").alias("city_a"), "date", F.col("aqi_mean").alias("x")), "city_a")
              .join(known.select(F.col("city").alias("city_b"), "date", F.col("aqi_mean").alias("y")),
                    ["city_b", "date"]))
    fit = common.groupBy("city_a", "city_b", "km").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("x", "y").alias("cov"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("spread"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    return fit.where(F.col("n_days") >= min_days).select(
        "city_a", "city_b", "km", "n_days", F.when(F.col("varies"), F.try_divide("cov", "spread")).alias("r"))


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest node (``group``) that each ``node`` of the links (``a``, ``b``) reaches.

    In each round every node moves to its first neighbour in hashed order, and on
    to that one's, and the links between the places reached go on to the next
    round.  Hashing keeps chains short, so few rounds are needed.
    """
    checkpoint_root(links.sparkSession)
    a, b = [F.struct(F.xxhash64(end).alias("order"), F.col(end).alias("name")) for end in ("a", "b")]
    links = links.select(a.alias("a"), b.alias("b")).union(links.select(b, a)).distinct().checkpoint()
    groups = links.select(F.col("a").alias("node")).distinct().withColumn("place", F.col("node"))
    while not links.isEmpty():
        first = links.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("place"), F.least("a", "b").alias("next"))
        onward = first.select(F.col("place").alias("next"), F.col("next").alias("to"))
        moves = first.join(onward, "next").select("place", "to").checkpoint()
        groups = groups.join(moves, "place", "left").select("node", F.coalesce("to", "place").alias("place"))
        links = (links.join(moves.toDF("a", "from_a"), "a").join(moves.toDF("b", "from_b"), "b")
                 .select(F.col("from_a").alias("a"), F.col("from_b").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
    names = groups.groupBy("place").agg(F.min("node.name").alias("group"))
    return groups.join(names, "place").select(F.col("node.name").alias("node"), "group")


def _grouped(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """The nodes with column ``name`` replaced by the smallest name that the links (``a``, ``b``) lead to."""
    found = smallest_linked(links).withColumnRenamed("node", name)
    return nodes.join(found, name, "left").withColumn(name, F.coalesce("group", name)).drop("group")


def linked_spots(spots: DataFrame, km: float) -> DataFrame:
    """The ``spots`` with the smallest one (``clump``) that each reaches in steps of at most ``km``.

    Pairs would grow with the square of how densely spots lie.  So spots are first
    dealt into cells so small that all spots of a cell and the cells beside it are
    within ``km``, and only cells are linked.  Spots are compared one by one just
    where two clumps of cells come near each other.
    """
    reach = chord_for_km(km)
    edge = reach / (2 * 3 ** 0.5) * (1 - 1e-9)

    def cell(width: float) -> F.Column:
        return F.struct(*[F.floor(v / width).alias(axis) for axis, v in zip("xyz", unit_vector(F.col("lat"), F.col("lon")))])

    def around(at: str) -> F.Column:
        return F.explode(F.array(*[F.struct(*[(F.col(f"{at}.{axis}") + s).alias(axis) for axis, s in zip("xyz", shift)])
                                   for shift in product((-1, 0, 1), repeat=3)]))

    dealt = spots.select("spot", "lat", "lon", cell(edge).alias("cell"), cell(reach * (1 + 1e-9)).alias("area"))
    cells = dealt.groupBy("cell").agg(F.min("spot").alias("clump"))
    beside = cells.select(F.col("clump").alias("a"), around("cell").alias("cell")).join(
        cells.withColumnRenamed("clump", "b"), "cell").where("a < b").select("a", "b")
    path = job_folder(spots.sparkSession, "linked_spots")
    dealt.join(_grouped(cells, beside, "clump"), "cell").write.parquet(path)
    dealt = spots.sparkSession.read.parquet(path)

    # From areas as wide as the reach to their cells, and from those to spots.
    def side(columns: list[str], end: str) -> DataFrame:
        return dealt.select(*[F.col(c).alias(f"{c}_{end}") for c in columns]).distinct()

    near = side(["area", "clump"], "a").select("*", around("area_a").alias("area_b")).join(
        side(["area", "clump"], "b"), "area_b").where("clump_a < clump_b")
    for end in "ab":
        near = near.join(side(["area", "clump", "cell"], end), [f"area_{end}", f"clump_{end}"])
    gaps = [F.greatest(F.abs(F.col(f"cell_a.{axis}") - F.col(f"cell_b.{axis}")) - 1, F.lit(0)) for axis in "xyz"]
    near = near.where(sum(gap * gap for gap in gaps) <= (reach / edge) ** 2 * (1 + 1e-6))
    for end in "ab":
        near = near.join(side(["area", "clump", "cell", "lat", "lon"], end), [f"{c}_{end}" for c in ("area", "clump", "cell")])
    close = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= km
    links = near.where(close).select(F.col("clump_a").alias("a"), F.col("clump_b").alias("b")).distinct()
    return _grouped(dealt.select("spot", "clump"), links, "clump")


def colocated_station_groups(station_meta: DataFrame, km: float = 0.5) -> DataFrame:
    """Registered stations grouped where they lie within ``km`` of each other,
    directly or through a chain; the smallest station id names the group."""
    stations = located(station_registry(station_meta)).select("station_id", "lat", "lon")
    spots = stations.groupBy("lat", "lon").agg(
        F.min("station_id").alias("spot"), F.count(F.lit(1)).alias("n_stations"))
    grouped = spots.join(linked_spots(spots, km).withColumnRenamed("clump", "group_id"), "spot")
    sizes = grouped.groupBy("group_id").agg(F.sum("n_stations").alias("group_size"))
    return stations.join(grouped.join(sizes, "group_id").select("lat", "lon", "group_id", "group_size"),
                         ["lat", "lon"]).select("station_id", "group_id", "group_size")
