"""Locations and counties: attaching coordinates to readings, finding the
county of each site, and rolling traffic up to sites and counties.

Readings are aggregated per site before any join with the location list, so a
join sees one row per site instead of one per reading; a busy site is
combined inside each task by the partial aggregation.

Point-in-county uses the even-odd rule over all rings of all polygons of a
county, with half-open edges: a point on a north-south edge belongs to the
county east of it, a point on an east-west edge to the county north of it, so
a point on a shared border gets exactly one county.  Candidate counties come
from an equi-join on grid cells covering each polygon's bounding box, so no
location is paired with every county.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.quality import is_sensor_failure

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"
GEOMETRY_TYPES = ("Polygon", "MultiPolygon")


def standard_locations(raw_locations: DataFrame) -> DataFrame:
    """The location list with standard names: location_id, latitude,
    longitude, description; rows and values unchanged."""
    return raw_locations.select(
        F.col("infodevice_id").alias("location_id"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("description"),
    )


def geometry_type(geometry: str = "geometry") -> Column:
    return F.get_json_object(F.col(geometry), "$.type")


def parse_boundaries(raw_boundaries: DataFrame) -> DataFrame:
    """County geometries as polygons (lists of rings of [lon, lat] points) with
    their bounding box.  A Polygon becomes a list of one polygon, a
    MultiPolygon keeps its polygons.  Geometries of any other type, or whose
    coordinates do not parse, are left out; `rejected_boundaries` lists them.
    """
    gtype = geometry_type()
    coords = F.get_json_object(F.col("geometry"), "$.coordinates")
    polygons = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
    )
    # flatten gives NULL for a missing ring or polygon.
    read = F.flatten(F.flatten(polygons))
    complete = (F.size(read) > 0) & F.forall(read, lambda p: (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull())
    parsed = raw_boundaries.select(
        F.col("feature_id").alias("county_id"),
        "county_name",
        "county_code",
        F.when(complete, polygons).alias("polygons"),
    ).where(F.col("polygons").isNotNull())
    points = F.flatten(F.flatten(F.col("polygons")))
    return parsed.select(
        "county_id",
        "county_name",
        "county_code",
        "polygons",
        F.array_min(F.transform(points, lambda p: p[0])).alias("min_lon"),
        F.array_max(F.transform(points, lambda p: p[0])).alias("max_lon"),
        F.array_min(F.transform(points, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(points, lambda p: p[1])).alias("max_lat"),
    )


def rejected_boundaries(raw_boundaries: DataFrame) -> DataFrame:
    """Boundary rows that `parse_boundaries` leaves out, with the reason."""
    gtype = geometry_type()
    accepted = parse_boundaries(raw_boundaries).select(F.col("county_id").alias("feature_id"))
    reason = F.when(gtype.isNull(), F.lit("not GeoJSON or no type")).when(
        ~gtype.isin(*GEOMETRY_TYPES), F.concat(F.lit("unsupported type "), gtype)
    ).otherwise(F.lit("coordinates do not parse"))
    return raw_boundaries.join(accepted, "feature_id", "left_anti").select(
        "feature_id", "county_name", "county_code", reason.alias("reason")
    )


def ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Number of ring edges crossed by the ray from (px, py) towards +x.

    An edge counts when it spans py half-open ((y1 > py) != (y2 > py)) and
    crosses the ray strictly east of the point.  The crossing abscissa is
    computed from the edge's endpoints ordered by latitude, so the two
    counties sharing an edge compute the same number and agree on a border
    point.
    """
    def edge_hit(acc, i):
        a = F.element_at(ring, i)
        b = F.element_at(ring, i + 1)
        lo = F.when(a[1] <= b[1], a).otherwise(b)
        hi = F.when(a[1] <= b[1], b).otherwise(a)
        spans = (a[1] > py) != (b[1] > py)
        x_cross = lo[0] + (py - lo[1]) * (hi[0] - lo[0]) / (hi[1] - lo[1])
        hit = F.when(spans, px < x_cross).otherwise(F.lit(False))
        return acc + F.when(hit, 1).otherwise(0)

    edges = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))
    return F.when(F.size(ring) >= 2, F.aggregate(edges, F.lit(0), edge_hit)).otherwise(F.lit(0))


def _polygon_cells(polygons: DataFrame, cell: float) -> DataFrame:
    """One row per (polygon, grid cell) overlapping the polygon's bounding box,
    without the polygon itself."""
    pts = F.flatten(F.col("rings"))
    polys = polygons.select(
        "county_id",
        "poly_idx",
        F.array_min(F.transform(pts, lambda p: p[0])).alias("p_min_lon"),
        F.array_max(F.transform(pts, lambda p: p[0])).alias("p_max_lon"),
        F.array_min(F.transform(pts, lambda p: p[1])).alias("p_min_lat"),
        F.array_max(F.transform(pts, lambda p: p[1])).alias("p_max_lat"),
    )
    c = F.lit(cell)
    return polys.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("p_min_lon") / c), F.floor(F.col("p_max_lon") / c))).alias("cell_x"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("p_min_lat") / c), F.floor(F.col("p_max_lat") / c))).alias("cell_y"),
    )


def point_counties(points: DataFrame, counties: DataFrame, cell: float = 0.25) -> DataFrame:
    """County of each distinct (longitude, latitude) point, or no row when the
    point lies in no county.  When faulty boundaries overlap, the county with
    the lowest county_id wins, so every point gets at most one county."""
    c = F.lit(cell)
    pts = points.select("longitude", "latitude").where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).distinct().select(
        "longitude", "latitude",
        F.floor(F.col("longitude") / c).alias("cell_x"),
        F.floor(F.col("latitude") / c).alias("cell_y"),
    )
    polygons = counties.select(
        "county_id", "county_name", F.posexplode("polygons").alias("poly_idx", "rings")
    )
    near = pts.join(_polygon_cells(polygons, cell), ["cell_x", "cell_y"]).where(
        F.col("longitude").between(F.col("p_min_lon"), F.col("p_max_lon"))
        & F.col("latitude").between(F.col("p_min_lat"), F.col("p_max_lat"))
    )
    cand = near.select("longitude", "latitude", "county_id", "poly_idx").join(polygons, ["county_id", "poly_idx"])
    px, py = F.col("longitude"), F.col("latitude")
    rings_inside = F.size(
        F.filter(F.col("rings"), lambda ring: ring_crossings(ring, px, py) % 2 == 1)
    )
    per_county = (
        cand.select("longitude", "latitude", "county_id", "county_name", rings_inside.alias("n_in"))
        .groupBy("longitude", "latitude", "county_id", "county_name")
        .agg(F.sum("n_in").alias("n_in"))
        .where(F.col("n_in") % 2 == 1)
    )
    return per_county.groupBy("longitude", "latitude").agg(
        F.min_by("county_name", "county_id").alias("county_name")
    )


def assign_counties(locations: DataFrame, counties: DataFrame, cell: float = 0.25) -> DataFrame:
    """Every location row (repeats kept) with the county containing its point,
    NULL for NULL coordinates or a point in no county."""
    found = point_counties(locations, counties, cell)
    return locations.join(found, ["longitude", "latitude"], "left").select(
        "location_id", "latitude", "longitude", "county_name"
    )


def site_counties(locations: DataFrame, counties: DataFrame) -> DataFrame:
    """The county of each location id; NULL if its listings lie in none or in several."""
    only_one = F.when(F.count_distinct("county_name") == 1, F.min("county_name"))
    return assign_counties(locations, counties).groupBy("location_id").agg(only_one.alias("county_name"))


def attach_locations(r: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join of readings to locations on site_key = location_id, exact
    text comparison.  Unmatched readings keep NULL location columns; a site
    listed n times yields n rows."""
    loc = locations.select("location_id", "latitude", "longitude")
    return r.join(loc, r["site_key"] == loc["location_id"], "left").select(
        "record_id", "site_key", "location_id", "latitude", "longitude"
    )


def site_totals(r: DataFrame, *aggs) -> DataFrame:
    """Aggregate readings per site_key before joining them to places."""
    return r.groupBy("site_key").agg(*aggs)


def sites_with_places(sites: DataFrame, locations: DataFrame, counties: DataFrame = None) -> DataFrame:
    """Left join of per-site aggregates to locations (and, given counties, to
    each location's county).  Sites without a location keep NULL place
    columns; a site listed n times appears n times."""
    places = locations
    if counties is not None:
        places = assign_counties(locations, counties).select("location_id", "latitude", "longitude", "county_name")
    return sites.join(places, sites["site_key"] == places["location_id"], "left")


def location_volume(r: DataFrame, locations: DataFrame) -> DataFrame:
    """Vehicles per (location_id, latitude, longitude); all readings without a
    location fall into one row of NULLs."""
    sites = site_totals(r, F.sum("lane_count").alias("site_total"))
    joined = sites_with_places(sites, locations.select("location_id", "latitude", "longitude"))
    return joined.groupBy("location_id", "latitude", "longitude").agg(
        F.sum("site_total").cast("bigint").alias("total_lane_count")
    )


def county_volume(r: DataFrame, locations: DataFrame, counties: DataFrame) -> DataFrame:
    """Vehicles and distinct matched locations per county; readings without a
    location or county form the NULL row."""
    sites = site_totals(r, F.sum("lane_count").alias("site_total"))
    joined = sites_with_places(sites, locations, counties)
    return joined.groupBy("county_name").agg(
        F.sum("site_total").cast("bigint").alias("total_lane_count"),
        F.count_distinct("location_id").alias("n_locations"),
    )


def failure_rate_by_county(r: DataFrame, locations: DataFrame, counties: DataFrame) -> DataFrame:
    """Readings, failures and failure rate per county (NULL row for readings
    without a location or county)."""
    sites = site_totals(
        r,
        F.count(F.lit(1)).alias("site_readings"),
        F.count_if(is_sensor_failure()).alias("site_failures"),
    )
    joined = sites_with_places(sites, locations, counties)
    return joined.groupBy("county_name").agg(
        F.sum("site_readings").cast("bigint").alias("n_readings"),
        F.sum("site_failures").cast("bigint").alias("n_failures"),
    ).withColumn("failure_rate", F.try_divide(F.col("n_failures"), F.col("n_readings")).cast("double"))


def large_vehicle_share_by_county(r: DataFrame, locations: DataFrame, counties: DataFrame) -> DataFrame:
    """Large vehicles among classified vehicles per county, over readings with
    all three class counts known."""
    classified = r.where(
        F.col("small_class_count").isNotNull()
        & F.col("medium_class_count").isNotNull()
        & F.col("large_class_count").isNotNull()
    )
    sites = site_totals(
        classified,
        F.sum(F.col("small_class_count") + F.col("medium_class_count") + F.col("large_class_count")).alias("site_classified"),
        F.sum("large_class_count").alias("site_large"),
    )
    joined = sites_with_places(sites, locations, counties)
    out = joined.groupBy("county_name").agg(
        F.sum("site_classified").cast("bigint").alias("classified"),
        F.sum("site_large").cast("bigint").alias("large"),
    )
    return out.withColumn(
        "large_share", F.when(F.col("classified") != 0, F.col("large") / F.col("classified")).cast("double")
    )


def unmatched_sites(r: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """Site keys of readings (NULL included) that equal no location id, with
    their readings and distinct devices."""
    sites = site_totals(
        r,
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("device_id").alias("n_devices"),
    )
    ids = raw_locations.select(F.col("infodevice_id").alias("location_id"))
    return sites.join(ids, sites["site_key"] == ids["location_id"], "left_anti")


def duplicate_location_ids(raw_locations: DataFrame) -> DataFrame:
    """Location ids listed more than once, with listings and distinct
    positions (a pair with a NULL counts as one value)."""
    return (
        raw_locations.groupBy(F.col("infodevice_id").alias("location_id"))
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("n_positions"),
        )
        .where(F.col("n_listings") >= 2)
    )
