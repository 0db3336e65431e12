"""Ingest of the raw readings feed and checks of what it delivered."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.clean import clean_readings, derive_by_date, latest_delivery
from lanewise.operators.failures import late_arrival_profile as _late_arrival_profile
from lanewise.operators.failures import superseded_readings as _superseded_readings
from lanewise.operators.validate import rule_violations
from lanewise.plans_support import output_dir, read_table, write_table
from lanewise.schema import CLEAN_READINGS_COLUMNS, RAW_READINGS_COLUMNS
from lanewise.sources.schema_info import schema_overview as _schema_overview
from lanewise.sources.tables import READINGS_TABLE, readings_at, table_path

CLEAN_TABLE_SETTING = "spark.lanewise.clean.table"


def clean_readings_at(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings of a dataset folder: latest delivery of each reading
    with decoded clocks, dates and site keys.

    With `spark.lanewise.clean.table` set to the clean table that an ingest
    wrote, they are read from its newest version instead of being derived from
    the folder's raw feed again.
    """
    table = spark.conf.get(CLEAN_TABLE_SETTING, None)
    if table:
        return read_table(spark, table).select(*CLEAN_READINGS_COLUMNS)
    return clean_readings(readings_at(spark, folder))


def run_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the clean readings table and its validation side table.

    The clean table is partitioned by `cst_date`, the date of cst_time.  It is
    written once and read back, so the side table is derived from the written
    rows instead of recomputing the deduplication.
    """
    dated = derive_by_date(latest_delivery(raw.select(*RAW_READINGS_COLUMNS)), "cst_date")
    clean = write_table(dated, f"{out}/clean_readings", partition_by="cst_date")
    write_table(rule_violations(clean.drop("cst_date")), f"{out}/invalid_readings")
    return clean.select(*CLEAN_READINGS_COLUMNS)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw readings with an explicit schema, keep the latest delivery of
    each reading, derive clocks, dates and site keys, and write the clean
    table (and the rows failing validation) for every other job."""
    return run_ingest(spark, readings_at(spark, folder), output_dir(spark, folder, "ingest_readings"))


def invalid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings that break a field rule, with the sorted rule names,
    written as a table of their own.  Rows stay in the clean table; this is
    a side output for review."""
    out = output_dir(spark, folder, "invalid_readings")
    return write_table(rule_violations(clean_readings_at(spark, folder)), out)


def schema_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw readings table as stored, with position and type."""
    stored = spark.read.parquet(table_path(folder, READINGS_TABLE))
    return _schema_overview(spark, stored)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per measurement date, to size watermarks."""
    return _late_arrival_profile(readings_at(spark, folder))


def superseded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of corrections, written next to the clean readings table."""
    out = output_dir(spark, folder, "ingest_readings")
    return write_table(_superseded_readings(readings_at(spark, folder)), f"{out}/superseded_readings")


# What the clean readings table holds, in DuckDB SQL over the raw table: the
# newest delivery of each reading and the derived fields.
CLEAN_READINGS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY device_id, detector_id, lane_id, cst_time
           ORDER BY received_time DESC, record_id DESC) AS rn
  FROM detector_readings
), kept AS (
  SELECT * EXCLUDE (rn, lane_occupancy),
         -- NaN is matched by its text: DuckDB folds isnan() to false from Parquet
         -- statistics, which leave NaN out.
         CASE WHEN lower(CAST(lane_occupancy AS VARCHAR)) IN ('nan', '-nan') THEN NULL
              ELSE lane_occupancy END AS lane_occupancy,
         CASE WHEN start_time BETWEEN 0 AND 235959 AND (start_time // 100) % 100 <= 59
                   AND start_time % 100 <= 59
              THEN printf('%02d:%02d:%02d', start_time // 10000, (start_time // 100) % 100, start_time % 100)
         END AS start_clock,
         CASE WHEN end_time BETWEEN 0 AND 235959 AND (end_time // 100) % 100 <= 59
                   AND end_time % 100 <= 59
              THEN printf('%02d:%02d:%02d', end_time // 10000, (end_time // 100) % 100, end_time % 100)
         END AS end_clock,
         try(make_date(year(cst_time), month, day)) AS reading_date,
         CASE WHEN len(string_split(device_id, '-')) >= 2
              THEN string_split(device_id, '-')[1] || '-' || string_split(device_id, '-')[2]
         END AS site_key
  FROM ranked WHERE rn = 1
)
SELECT record_id, device_id, detector_id, lane_id, link_direction, date_raw, time_raw,
       start_time, end_time, cst_time, month, day, status, lane_count, lane_occupancy,
       lane_speed, small_class_count, medium_class_count, large_class_count, received_time,
       start_clock, end_clock, reading_date,
       CASE WHEN start_clock IS NOT NULL AND reading_date IS NOT NULL
            THEN reading_date + to_hours(CAST(start_time // 10000 AS BIGINT)) END AS reading_hour,
       site_key
FROM kept
"""


def over_clean(select_sql: str, more_ctes: str = "") -> str:
    """A query over the clean readings, available as `r`; `more_ctes` adds
    further common table expressions after it (", name AS (...)")."""
    return f"WITH r AS ({CLEAN_READINGS_SQL}){more_ctes}\n{select_sql}"


INGEST_READINGS_SQL = over_clean("SELECT * FROM r")

# Broken field rules of each clean reading, as a sorted list.
INVALID_READINGS_SQL = over_clean("""
SELECT record_id, reasons FROM (
  SELECT record_id, list_sort(list_filter([
    CASE WHEN cst_time IS NULL THEN 'cst_time' END,
    CASE WHEN lane_count < 0 OR small_class_count < 0 OR medium_class_count < 0
              OR large_class_count < 0 THEN 'counts' END,
    CASE WHEN reading_date IS NULL THEN 'date' END,
    CASE WHEN detector_id IS NULL THEN 'detector_id' END,
    CASE WHEN device_id IS NULL OR len(string_split(device_id, '-')) <> 3
              OR list_contains(string_split(device_id, '-'), '') OR contains(device_id, ' ')
         THEN 'device_id' END,
    CASE WHEN end_clock IS NULL THEN 'end_time' END,
    CASE WHEN lane_id IS NULL OR lane_id NOT BETWEEN 1 AND 4 THEN 'lane_id' END,
    CASE WHEN link_direction IS NULL OR link_direction NOT IN ('N', 'S', 'E', 'W') THEN 'link_direction' END,
    CASE WHEN lane_occupancy IS NULL OR lane_occupancy NOT BETWEEN 0 AND 100 THEN 'occupancy' END,
    CASE WHEN start_clock IS NULL THEN 'start_time' END,
    CASE WHEN status IS NULL OR status NOT IN ('OK', 'SENSOR_FAILURE') THEN 'status' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM r
) WHERE len(reasons) > 0
""")

# Delivery delay per calendar date of the measured interval.
LATE_ARRIVAL_PROFILE_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, cst_time, received_time FROM detector_readings
  WHERE cst_time IS NOT NULL
), l AS (
  SELECT CAST(cst_time AS DATE) AS cst_date,
         (epoch_us(received_time) - epoch_us(cst_time + INTERVAL 5 MINUTE)) / 60000000.0 AS lateness
  FROM rec
)
SELECT cst_date, count(*) AS n_records, count(*) FILTER (WHERE lateness > 60) AS n_late,
       (count(*) FILTER (WHERE lateness > 60)) / count(*) AS share_late,
       max(lateness) AS max_lateness_minutes
FROM l GROUP BY cst_date
"""

# Records that lost to a newer delivery of the same reading.
SUPERSEDED_READINGS_SQL = """
WITH rec AS (
  SELECT DISTINCT * FROM detector_readings
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY device_id, detector_id, lane_id, cst_time
           ORDER BY received_time DESC, record_id DESC) AS rn
  FROM rec
), kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT o.record_id, o.received_time, k.record_id AS kept_record_id,
       k.received_time AS kept_received_time, o.lane_count, o.status,
       k.lane_count AS kept_lane_count, k.status AS kept_status
FROM ranked o JOIN kept k
  ON o.device_id IS NOT DISTINCT FROM k.device_id
 AND o.detector_id IS NOT DISTINCT FROM k.detector_id
 AND o.lane_id IS NOT DISTINCT FROM k.lane_id
 AND o.cst_time IS NOT DISTINCT FROM k.cst_time
WHERE o.rn > 1
"""
