"""Traffic at places estimated from the nearest reporting sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.plans_support import materialize

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def with_axes(places: DataFrame) -> DataFrame:
    """Add a place's position on the unit sphere, where no date line or pole cuts neighbours apart."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    def half(one: str, other: str) -> Column:
        return F.pow(F.sin((F.radians(one) - F.radians(other)) / 2), 2)

    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_sites(places: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """For each place the `k` nearest of the `sites` with another id: `place`, `rank`, `volume`, `km`.

    `places` has `place`, `infodevice_id`, `latitude` and `longitude`; `sites` has
    `site`, `volume` and coordinates, possibly several for one site, which then counts
    at its nearest.  Distances equal to the millimetre go to the smaller id.

    Sites are looked up in a grid of cubes: a place's own cube and the ones around it
    hold everything within one side length.  Places that find fewer than `k` sites that
    near look again in a grid eight times as coarse, until one cube holds all.
    """
    sites = materialize(with_axes(sites))
    waiting = with_axes(places)
    spread = sites.agg(F.count("*").alias("n"), *(F.max(a) - F.min(a) for a in AXES)).first()
    side = max([1e-6, *(s or 0 for s in spread[1:])]) / max(1.0, spread["n"] / k) ** 0.5
    found = None
    while True:
        last = side >= 2
        near, here = [F.floor(F.col(a) / side) for a in AXES], ["cube_x", "cube_y", "cube_z"]
        around = F.array(F.lit(-1), F.lit(0), F.lit(1))
        asking = waiting.select("*", *(c.alias(name) for c, name in zip(near, here, strict=True)))
        for name in here:
            asking = asking.withColumn("step", F.explode(around)).withColumn(name, F.col(name) + F.col("step")).drop("step")
        held = sites.select("site", "volume", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"), *(F.col(a).alias(f"site_{a}") for a in AXES), *(c.alias(name) for c, name in zip(near, here, strict=True)))
        apart = sum((F.pow(F.col(a) - F.col(f"site_{a}"), 2) for a in AXES), F.lit(0.0))
        pairs = asking.join(held, here).where("site != infodevice_id").withColumn("apart", F.sqrt(apart))
        pairs = pairs if last else pairs.where(F.col("apart") < 0.999 * side)
        km = great_circle_km("latitude", "longitude", "site_lat", "site_lon")
        once = pairs.groupBy("place", "site").agg(F.min(km).alias("km"), F.first("volume").alias("volume"))
        ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(F.round("km", 6), "site"))).where(F.col("rank") <= k)
        ranked = materialize(ranked.select("place", "rank", "volume", "km"))
        done = ranked if last else ranked.join(ranked.where(F.col("rank") == k).select("place"), "place", "left_semi")
        found = done if found is None else found.unionByName(done)
        waiting = materialize(waiting.join(done.select("place").distinct(), "place", "left_anti"))
        if last or waiting.isEmpty():
            return found
        side = min(8 * side, 2.0)


def nearest_site_volume(volumes: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """Estimated traffic at every listed place: the mean volume of its nearest reporting sites.

    `volumes` has one `volume` per `site`.  Places with impossible or unknown
    coordinates take no part.  `own_count` is what the place's own site reports.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    listed = locations.where(valid).select("infodevice_id", "latitude", "longitude").distinct()
    places = materialize(listed.join(volumes.withColumnRenamed("site", "infodevice_id"), "infodevice_id", "left").withColumn("place", F.struct("infodevice_id", "latitude", "longitude")))
    sites = places.where("volume is not null").select(F.col("infodevice_id").alias("site"), "volume", "latitude", "longitude")
    near = nearest_sites(places.drop("volume"), sites, k).groupBy("place").agg(F.avg("volume").alias("estimate"), F.min("km").alias("nearest_km"))
    return places.join(near, "place", "left").select("infodevice_id", "latitude", "longitude", F.col("volume").alias("own_count"), "estimate", "nearest_km")
