"""Data-quality jobs: contradictory zeros, failures and their audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import quality as q
from lanewise.plans.readings import clean_readings_at, over_clean, write_table
from lanewise.plans_support import output_dir


def zero_occupancy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with occupancy exactly zero."""
    return q.zero_occupancy(clean_readings_at(spark, folder))


def occupancy_conflict_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with zero occupancy that still counted vehicles."""
    return q.occupancy_conflicts(clean_readings_at(spark, folder))


def zero_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings that counted no vehicles."""
    return q.zero_count(clean_readings_at(spark, folder))


def class_conflict_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with no vehicles counted but vehicles in a size class."""
    return q.class_conflicts(clean_readings_at(spark, folder))


def sensor_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings whose status is exactly SENSOR_FAILURE."""
    return q.sensor_failures(clean_readings_at(spark, folder))


def zero_occupancy_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-occupancy readings per vehicle count."""
    return q.zero_occupancy_by_count(clean_readings_at(spark, folder))


def zero_occupancy_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-occupancy readings per link direction."""
    return q.zero_occupancy_by_direction(clean_readings_at(spark, folder))


def occupancy_conflicts_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy contradictions per device (the suspect-device chart)."""
    return q.occupancy_conflicts_by_device(clean_readings_at(spark, folder))


def zero_count_class_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean class counts of zero-count readings per direction."""
    return q.zero_count_class_means(clean_readings_at(spark, folder))


def class_conflicts_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Devices ranked by class contradictions."""
    return q.class_conflicts_by_device(clean_readings_at(spark, folder))


def top_conflict_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices with the most occupancy contradictions."""
    return q.top_conflict_devices(clean_readings_at(spark, folder), k=10)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per status value as stored."""
    return q.status_distribution(clean_readings_at(spark, folder))


def failures_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sensor-failure counts, written as a report table."""
    out = output_dir(spark, folder, "failures_by_day")
    written = write_table(q.failures_by_day(clean_readings_at(spark, folder)), out)
    return written.orderBy(F.col("reading_date").asc_nulls_last())


def readings_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The eight data-quality checks with rows, devices and share, written
    as an audit table."""
    out = output_dir(spark, folder, "readings_quality_audit")
    return write_table(q.readings_quality_audit(clean_readings_at(spark, folder)), out)


_ROW_FILTERS = {
    "zero_occupancy_rows": "lane_occupancy = 0",
    "occupancy_conflict_rows": "lane_occupancy = 0 AND lane_count <> 0",
    "zero_count_rows": "lane_count = 0",
    "class_conflict_rows": ("lane_count = 0 AND (small_class_count <> 0 OR medium_class_count <> 0"
                            " OR large_class_count <> 0)"),
    "sensor_failure_rows": "status = 'SENSOR_FAILURE'",
}

ZERO_OCCUPANCY_ROWS_SQL = over_clean(f"SELECT * FROM r WHERE {_ROW_FILTERS['zero_occupancy_rows']}")
OCCUPANCY_CONFLICT_ROWS_SQL = over_clean(f"SELECT * FROM r WHERE {_ROW_FILTERS['occupancy_conflict_rows']}")
ZERO_COUNT_ROWS_SQL = over_clean(f"SELECT * FROM r WHERE {_ROW_FILTERS['zero_count_rows']}")
CLASS_CONFLICT_ROWS_SQL = over_clean(f"SELECT * FROM r WHERE {_ROW_FILTERS['class_conflict_rows']}")
SENSOR_FAILURE_ROWS_SQL = over_clean(f"SELECT * FROM r WHERE {_ROW_FILTERS['sensor_failure_rows']}")

ZERO_OCCUPANCY_BY_COUNT_SQL = over_clean(
    "SELECT lane_count, count(*) AS n_rows FROM r WHERE lane_occupancy = 0 GROUP BY lane_count")
ZERO_OCCUPANCY_BY_DIRECTION_SQL = over_clean(
    "SELECT link_direction, count(*) AS n_rows FROM r WHERE lane_occupancy = 0 GROUP BY link_direction")
OCCUPANCY_CONFLICTS_BY_DEVICE_SQL = over_clean(
    "SELECT device_id, count(*) AS n_rows FROM r WHERE lane_occupancy = 0 AND lane_count <> 0 "
    "GROUP BY device_id")
ZERO_COUNT_CLASS_MEANS_SQL = over_clean(
    "SELECT link_direction, avg(small_class_count) AS avg_small, avg(medium_class_count) AS avg_medium, "
    "avg(large_class_count) AS avg_large FROM r WHERE lane_count = 0 GROUP BY link_direction")
CLASS_CONFLICTS_BY_DEVICE_SQL = over_clean(
    f"SELECT device_id, count(*) AS n_rows FROM r WHERE {_ROW_FILTERS['class_conflict_rows']} "
    "GROUP BY device_id ORDER BY n_rows DESC, device_id")
TOP_CONFLICT_DEVICES_SQL = over_clean("""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, device_id) AS INTEGER) AS rank, device_id, n_rows
FROM (SELECT device_id, count(*) AS n_rows FROM r
      WHERE lane_occupancy = 0 AND lane_count <> 0 GROUP BY device_id)
ORDER BY n_rows DESC, device_id LIMIT 10
""")
STATUS_DISTRIBUTION_SQL = over_clean("SELECT status, count(*) AS n_rows FROM r GROUP BY status")
FAILURES_BY_DAY_SQL = over_clean(
    "SELECT reading_date, count(*) AS n_failures FROM r WHERE status = 'SENSOR_FAILURE' "
    "GROUP BY reading_date ORDER BY reading_date NULLS LAST")
READINGS_QUALITY_AUDIT_SQL = over_clean("""
SELECT c."check", CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(a.n_devices, 0) AS BIGINT) AS n_devices,
       coalesce(a.n_rows, 0) / (SELECT count(*) FROM r) AS share
FROM checks c LEFT JOIN agg a USING ("check") ORDER BY c.ord
""", more_ctes=""",
checks AS (
  SELECT * FROM (VALUES (0, 'zero_occupancy'), (1, 'occupancy_conflict'), (2, 'zero_count'),
                        (3, 'class_conflict'), (4, 'sensor_failure'), (5, 'null_speed'),
                        (6, 'invalid_clock'), (7, 'invalid_date')) t(ord, "check")
), flags AS (
  SELECT device_id, unnest([
    CASE WHEN lane_occupancy = 0 THEN 'zero_occupancy' END,
    CASE WHEN lane_occupancy = 0 AND lane_count <> 0 THEN 'occupancy_conflict' END,
    CASE WHEN lane_count = 0 THEN 'zero_count' END,
    CASE WHEN lane_count = 0 AND (small_class_count <> 0 OR medium_class_count <> 0
              OR large_class_count <> 0) THEN 'class_conflict' END,
    CASE WHEN status = 'SENSOR_FAILURE' THEN 'sensor_failure' END,
    CASE WHEN lane_speed IS NULL THEN 'null_speed' END,
    CASE WHEN start_clock IS NULL THEN 'invalid_clock' END,
    CASE WHEN reading_date IS NULL THEN 'invalid_date' END]) AS "check"
  FROM r
), agg AS (
  SELECT "check", count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
  FROM flags WHERE "check" IS NOT NULL GROUP BY "check"
)""")
