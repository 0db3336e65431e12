"""Location and county jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import geo as g
from lanewise.operators import lanes, nearest
from lanewise.plans.readings import clean_readings_at, over_clean, write_table
from lanewise.plans_support import output_dir
from lanewise.sources.tables import boundaries_at, locations_at


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return g.standard_locations(locations_at(spark, folder))


def counties(spark: SparkSession, folder: str) -> DataFrame:
    return g.parse_boundaries(boundaries_at(spark, folder))


def ingest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the site list with explicit types and standard names."""
    out = output_dir(spark, folder, "ingest_locations")
    return write_table(locations(spark, folder), out)


def ingest_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse county geometries into rings with bounding boxes and write the
    counties table; geometries that are not polygons go to a rejects table."""
    out = output_dir(spark, folder, "ingest_boundaries")
    raw = boundaries_at(spark, folder)
    write_table(g.rejected_boundaries(raw), f"{out}/rejected_boundaries")
    return write_table(g.parse_boundaries(raw), f"{out}/counties")


def attach_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Site coordinates of every clean reading (unmatched readings kept)."""
    return g.attach_locations(clean_readings_at(spark, folder), locations(spark, folder))


def assign_counties(spark: SparkSession, folder: str) -> DataFrame:
    """County of every location row, or NULL."""
    return g.assign_counties(locations(spark, folder), counties(spark, folder))


def location_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle totals per location, written as a report table."""
    out = output_dir(spark, folder, "location_volume_report")
    r = clean_readings_at(spark, folder)
    return write_table(g.location_volume(r, locations(spark, folder)), out)


def county_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle totals per county (the county map's table), written as a
    report table."""
    out = output_dir(spark, folder, "county_volume_report")
    r = clean_readings_at(spark, folder)
    return write_table(g.county_volume(r, locations(spark, folder), counties(spark, folder)), out)


def failure_rate_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate of readings per county."""
    r = clean_readings_at(spark, folder)
    return g.failure_rate_by_county(r, locations(spark, folder), counties(spark, folder))


def large_vehicle_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Share of large vehicles among classified vehicles per county."""
    r = clean_readings_at(spark, folder)
    return g.large_vehicle_share_by_county(r, locations(spark, folder), counties(spark, folder))


def unmatched_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Reading sites missing from the location list."""
    return g.unmatched_sites(clean_readings_at(spark, folder), locations_at(spark, folder))


def duplicate_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids listed more than once."""
    return g.duplicate_location_ids(locations_at(spark, folder))


def site_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's average daily traffic, peak hour, truck share and county,
    written as the table that a road agency publishes."""
    out = output_dir(spark, folder, "site_traffic_summary")
    sites = lanes.site_traffic(clean_readings_at(spark, folder))
    places = g.site_counties(locations(spark, folder), counties(spark, folder))
    summary = sites.join(places, sites["site_key"] == places["location_id"], "left")
    return write_table(summary.select("site_key", "county_name", "avg_daily_count", "peak_hour", "peak_share", "large_share"), out)


def nearest_site_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic at every listed place, estimated from the three nearest reporting sites."""
    working = clean_readings_at(spark, folder).where("status = 'OK' and site_key is not null and lane_count is not null")
    volumes = working.groupBy(F.col("site_key").alias("site")).agg(F.avg("lane_count").alias("volume"))
    return nearest.nearest_site_volume(volumes, locations_at(spark, folder))


NEAREST_SITE_VOLUME_SQL = over_clean("""
SELECT infodevice_id, latitude, longitude, any_value(own_count) AS own_count,
       avg(volume) FILTER (WHERE place <= 3) AS estimate, min(km) AS nearest_km
FROM (
  SELECT p.*, s.volume, s.km, row_number() OVER (PARTITION BY p.infodevice_id, p.latitude, p.longitude ORDER BY round(s.km, 6), s.site) AS place
  FROM p LEFT JOIN (
    SELECT a.infodevice_id AS id, a.latitude AS lat, a.longitude AS lon, b.infodevice_id AS site, any_value(b.own_count) AS volume,
           min(12742 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
                                 + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
    FROM p a JOIN p b ON a.infodevice_id <> b.infodevice_id AND b.own_count IS NOT NULL GROUP BY ALL
  ) s ON s.id = p.infodevice_id AND s.lat = p.latitude AND s.lon = p.longitude
) GROUP BY ALL
""", more_ctes=""",
p AS MATERIALIZED (
  SELECT DISTINCT infodevice_id, latitude, longitude, own_count
  FROM detector_locations LEFT JOIN (
    SELECT site_key AS infodevice_id, avg(lane_count) AS own_count FROM r WHERE status = 'OK' AND lane_count IS NOT NULL GROUP BY ALL
  ) USING (infodevice_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)""")


INGEST_LOCATIONS_SQL = """
SELECT infodevice_id AS location_id, latitude, longitude, description FROM detector_locations
"""

ATTACH_LOCATIONS_SQL = over_clean("""
SELECT r.record_id, r.site_key, l.infodevice_id AS location_id, l.latitude, l.longitude
FROM r LEFT JOIN detector_locations l ON r.site_key = l.infodevice_id
""")

LOCATION_VOLUME_REPORT_SQL = over_clean("""
SELECT l.infodevice_id AS location_id, l.latitude, l.longitude, CAST(sum(r.lane_count) AS BIGINT) AS total_lane_count
FROM r LEFT JOIN detector_locations l ON r.site_key = l.infodevice_id
GROUP BY 1, 2, 3
""")

UNMATCHED_SITES_SQL = over_clean("""
SELECT site_key, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices
FROM r WHERE NOT EXISTS (SELECT 1 FROM detector_locations l WHERE l.infodevice_id = r.site_key)
GROUP BY site_key
""")

DUPLICATE_LOCATION_IDS_SQL = """
SELECT infodevice_id AS location_id, count(*) AS n_listings,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM detector_locations d
                              WHERE d.infodevice_id = l.infodevice_id)) AS n_positions
FROM detector_locations l GROUP BY infodevice_id HAVING count(*) >= 2
"""

# County of each location point by the even-odd rule over all rings of a
# county, with half-open edges (a border point goes to the county east or
# north of it); the lowest feature_id wins if faulty boundaries overlap.
_COUNTY_OF_POINT = """,
loc AS (SELECT infodevice_id AS location_id, latitude, longitude FROM detector_locations),
cty AS (
  SELECT feature_id, county_name,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS polys
  FROM county_boundaries
),
rings AS (SELECT feature_id, county_name, unnest(flatten(polys)) AS ring FROM cty),
pts AS (SELECT DISTINCT longitude AS px, latitude AS py FROM loc
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
ring_hits AS (
  SELECT px, py, feature_id, county_name,
         len(list_filter(range(1, len(ring)), lambda i:
               ((ring[i][2] > py) <> (ring[i + 1][2] > py))
               AND px < (CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i][1] ELSE ring[i + 1][1] END)
                        + (py - CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i][2] ELSE ring[i + 1][2] END)
                        * ((CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i + 1][1] ELSE ring[i][1] END)
                           - (CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i][1] ELSE ring[i + 1][1] END))
                        / ((CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i + 1][2] ELSE ring[i][2] END)
                           - (CASE WHEN ring[i][2] <= ring[i + 1][2] THEN ring[i][2] ELSE ring[i + 1][2] END))
             )) % 2 AS inside
  FROM pts, rings
),
pc AS (
  SELECT px, py, arg_min(county_name, feature_id) AS county_name FROM (
    SELECT px, py, feature_id, county_name FROM ring_hits
    GROUP BY px, py, feature_id, county_name HAVING sum(inside) % 2 = 1)
  GROUP BY px, py
),
loc_county AS (
  SELECT l.location_id, l.latitude, l.longitude, pc.county_name
  FROM loc l LEFT JOIN pc ON l.longitude = pc.px AND l.latitude = pc.py
)"""

ASSIGN_COUNTIES_SQL = "WITH " + _COUNTY_OF_POINT.lstrip(",\n") + """
SELECT location_id, latitude, longitude, county_name FROM loc_county
"""

_READINGS_BY_COUNTY = """
FROM r LEFT JOIN loc_county lc ON r.site_key = lc.location_id
"""

COUNTY_VOLUME_REPORT_SQL = over_clean(
    "SELECT lc.county_name, CAST(sum(r.lane_count) AS BIGINT) AS total_lane_count, "
    "count(DISTINCT lc.location_id) AS n_locations" + _READINGS_BY_COUNTY + "GROUP BY 1",
    more_ctes=_COUNTY_OF_POINT)

FAILURE_RATE_BY_COUNTY_SQL = over_clean(
    "SELECT lc.county_name, count(*) AS n_readings, "
    "count(*) FILTER (WHERE r.status = 'SENSOR_FAILURE') AS n_failures, "
    "(count(*) FILTER (WHERE r.status = 'SENSOR_FAILURE')) / count(*) AS failure_rate"
    + _READINGS_BY_COUNTY + "GROUP BY 1",
    more_ctes=_COUNTY_OF_POINT)

LARGE_VEHICLE_SHARE_BY_COUNTY_SQL = over_clean(
    "SELECT county_name, classified, large, CASE WHEN classified <> 0 THEN large / classified END AS large_share "
    "FROM (SELECT lc.county_name, "
    "CAST(sum(r.small_class_count + r.medium_class_count + r.large_class_count) AS BIGINT) AS classified, "
    "CAST(sum(r.large_class_count) AS BIGINT) AS large" + _READINGS_BY_COUNTY
    + "WHERE r.small_class_count IS NOT NULL AND r.medium_class_count IS NOT NULL "
    "AND r.large_class_count IS NOT NULL GROUP BY 1)",
    more_ctes=_COUNTY_OF_POINT)

# An hour's volume is twelve times each lane's mean five-minute count, summed over lanes.
SITE_TRAFFIC_SUMMARY_SQL = over_clean("""
SELECT site_key, county_name,
       CASE WHEN complete THEN daily END AS avg_daily_count,
       CASE WHEN complete THEN peak_hour END AS peak_hour,
       CASE WHEN complete THEN peak / nullif(daily, 0) END AS peak_share,
       large / nullif(classified, 0) AS large_share
FROM (
  SELECT site_key, sum(volume) AS daily, min(hour_of_day) FILTER (WHERE volume >= most - 1e-9) AS peak_hour,
         arg_min(volume, hour_of_day) FILTER (WHERE volume >= most - 1e-9) AS peak
  FROM (SELECT *, max(volume) OVER (PARTITION BY site_key) AS most
        FROM (SELECT site_key, hour_of_day, sum(volume) AS volume FROM v GROUP BY ALL))
  GROUP BY site_key
)
JOIN (SELECT site_key, bool_and(n = 24) AS complete FROM (SELECT site_key, count(*) AS n FROM v GROUP BY site_key, detector_id, lane_id) GROUP BY site_key) USING (site_key)
LEFT JOIN (
  SELECT site_key, sum(large_class_count) AS large, sum(small_class_count + medium_class_count + large_class_count) AS classified
  FROM s WHERE small_class_count + medium_class_count + large_class_count IS NOT NULL GROUP BY site_key
) USING (site_key)
LEFT JOIN (
  SELECT location_id AS site_key, any_value(county_name) AS county_name FROM loc_county GROUP BY location_id HAVING count(DISTINCT county_name) = 1
) USING (site_key)
""", more_ctes=_COUNTY_OF_POINT + """,
s AS (
  SELECT *, CAST(hour(reading_hour) AS INTEGER) AS hour_of_day FROM r
  WHERE status = 'OK' AND site_key IS NOT NULL AND detector_id IS NOT NULL AND lane_id IS NOT NULL
    AND reading_hour IS NOT NULL AND lane_count IS NOT NULL
),
v AS (SELECT site_key, detector_id, lane_id, hour_of_day, 12 * avg(lane_count) AS volume FROM s GROUP BY ALL)""")

# County geometries as nested [lon, lat] arrays with their bounding box.
INGEST_BOUNDARIES_SQL = """
WITH p AS (
  SELECT feature_id AS county_id, county_name, county_code,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS polygons
  FROM county_boundaries
)
SELECT county_id, county_name, county_code, polygons,
       list_min(list_transform(flatten(flatten(polygons)), lambda pt: pt[1])) AS min_lon,
       list_max(list_transform(flatten(flatten(polygons)), lambda pt: pt[1])) AS max_lon,
       list_min(list_transform(flatten(flatten(polygons)), lambda pt: pt[2])) AS min_lat,
       list_max(list_transform(flatten(flatten(polygons)), lambda pt: pt[2])) AS max_lat
FROM p WHERE polygons IS NOT NULL
"""
