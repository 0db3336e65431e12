"""Trend jobs: hourly and daily detector means and calendar patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import trends as t
from lanewise.plans.readings import clean_readings_at, over_clean, write_table
from lanewise.plans_support import output_dir


def daily_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means over detectors of vehicle, class, occupancy and speed
    totals, written as a report table."""
    out = output_dir(spark, folder, "daily_trend_report")
    written = write_table(t.daily_trend(clean_readings_at(spark, folder)), out)
    return written.orderBy(F.col("reading_date").asc_nulls_last())


def daily_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How many vehicles the average detector sees each day."""
    return t.daily_volume_trend(clean_readings_at(spark, folder))


def daily_class_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily detector means of the three size-class totals."""
    return t.daily_class_trend(clean_readings_at(spark, folder))


def daily_occupancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily detector means of summed occupancy."""
    return t.daily_occupancy_trend(clean_readings_at(spark, folder))


def daily_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily detector means of summed speed."""
    return t.daily_speed_trend(clean_readings_at(spark, folder))


def hourly_detector_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per detector and clock hour."""
    return t.hourly_detector_volume(clean_readings_at(spark, folder))


def hourly_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean over detectors of vehicle totals."""
    return t.hourly_volume_trend(clean_readings_at(spark, folder))


def detector_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, count and occupancy totals per detector and day."""
    return t.detector_day_totals(clean_readings_at(spark, folder))


def weekday_volume_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Mean detector-hour volume by weekday and hour of day."""
    return t.weekday_volume_pattern(clean_readings_at(spark, folder))


def month_volume_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Mean detector-day volume by month and weekday/weekend."""
    return t.month_volume_pattern(clean_readings_at(spark, folder))


def hourly_occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak occupancy by day type and hour of day."""
    return t.hourly_occupancy_profile(clean_readings_at(spark, folder))


def peak_occupancy_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Each lane's hour of day with the highest mean occupancy."""
    return t.peak_occupancy_by_lane(clean_readings_at(spark, folder))


def vehicle_mix_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle class sums and shares by hour of day."""
    return t.vehicle_mix_by_hour(clean_readings_at(spark, folder))


def speed_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of count and speed per detector."""
    return t.speed_volume_correlation(clean_readings_at(spark, folder))


def _detector_mean_sql(bucket: str, measures: dict, where: str = "") -> str:
    sums = ", ".join(f"sum({m}) AS s_{m}" for m in measures)
    means = ", ".join(f"avg(s_{m}) AS {name}" for m, name in measures.items())
    return over_clean(
        f"SELECT {bucket}, {means} FROM (SELECT {bucket}, detector_id, {sums} FROM r {where} "
        f"GROUP BY {bucket}, detector_id) GROUP BY {bucket}"
    )


DAILY_TREND_REPORT_SQL = _detector_mean_sql("reading_date", t.DAILY_MEASURES)
DAILY_VOLUME_TREND_SQL = _detector_mean_sql("reading_date", {"lane_count": "avg_total_count"})
DAILY_CLASS_TREND_SQL = _detector_mean_sql("reading_date", t.CLASS_MEASURES)
DAILY_OCCUPANCY_TREND_SQL = _detector_mean_sql("reading_date", {"lane_occupancy": "avg_total_occupancy"})
DAILY_SPEED_TREND_SQL = _detector_mean_sql("reading_date", {"lane_speed": "avg_total_speed"})
HOURLY_VOLUME_TREND_SQL = _detector_mean_sql(
    "reading_hour", {"lane_count": "avg_total_count"}, "WHERE reading_hour IS NOT NULL")
HOURLY_DETECTOR_VOLUME_SQL = over_clean(
    "SELECT reading_hour, detector_id, CAST(sum(lane_count) AS BIGINT) AS total_count "
    "FROM r GROUP BY reading_hour, detector_id")
DETECTOR_DAY_TOTALS_SQL = over_clean(
    "SELECT detector_id, reading_date, CAST(sum(lane_speed) AS BIGINT) AS total_speed, "
    "CAST(sum(lane_count) AS BIGINT) AS total_count, sum(lane_occupancy) AS total_occupancy "
    "FROM r GROUP BY detector_id, reading_date")
WEEKDAY_VOLUME_PATTERN_SQL = over_clean("""
SELECT CAST(isodow(reading_hour) AS INTEGER) AS weekday, CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
       count(*) AS n_hours, avg(total_count) AS avg_total_count
FROM (SELECT reading_hour, detector_id, sum(lane_count) AS total_count FROM r
      GROUP BY reading_hour, detector_id)
WHERE reading_hour IS NOT NULL AND total_count IS NOT NULL
GROUP BY 1, 2
""")
MONTH_VOLUME_PATTERN_SQL = over_clean("""
SELECT strftime(reading_date, '%Y-%m') AS year_month,
       CASE WHEN isodow(reading_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS n_detector_days, avg(total_count) AS avg_total_count
FROM (SELECT detector_id, reading_date, sum(lane_count) AS total_count FROM r
      GROUP BY detector_id, reading_date)
WHERE reading_date IS NOT NULL AND total_count IS NOT NULL
GROUP BY 1, 2
""")
HOURLY_OCCUPANCY_PROFILE_SQL = over_clean("""
SELECT CASE WHEN isodow(reading_hour) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(reading_hour) AS INTEGER) AS hour_of_day, count(*) AS n_rows,
       avg(lane_occupancy) AS avg_occupancy, max(lane_occupancy) AS max_occupancy
FROM r WHERE reading_hour IS NOT NULL AND lane_occupancy IS NOT NULL
GROUP BY 1, 2
""")
PEAK_OCCUPANCY_BY_LANE_SQL = over_clean("""
SELECT a.device_id, a.detector_id, a.lane_id, a.hour_of_day AS peak_hour, a.mean_occupancy AS peak_occupancy,
       a.n_rows
FROM h a
WHERE NOT EXISTS (
  SELECT 1 FROM h b
  WHERE b.device_id = a.device_id AND b.detector_id = a.detector_id AND b.lane_id = a.lane_id
    AND (b.occ_sum * a.n_rows > a.occ_sum * b.n_rows
         OR (b.occ_sum * a.n_rows = a.occ_sum * b.n_rows AND b.hour_of_day < a.hour_of_day)))
""", more_ctes=""",
h AS (
  SELECT device_id, detector_id, lane_id, CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
         sum(CAST(lane_occupancy AS DECIMAL(16, 4))) AS occ_sum, avg(lane_occupancy) AS mean_occupancy,
         count(*) AS n_rows
  FROM r
  WHERE device_id IS NOT NULL AND detector_id IS NOT NULL AND lane_id IS NOT NULL
    AND reading_hour IS NOT NULL AND lane_occupancy IS NOT NULL
  GROUP BY 1, 2, 3, 4
)""")
VEHICLE_MIX_BY_HOUR_SQL = over_clean("""
SELECT hour_of_day, small, medium, large,
       CASE WHEN small + medium + large <> 0 THEN small / (small + medium + large) END AS share_small,
       CASE WHEN small + medium + large <> 0 THEN medium / (small + medium + large) END AS share_medium,
       CASE WHEN small + medium + large <> 0 THEN large / (small + medium + large) END AS share_large
FROM (SELECT CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
             CAST(sum(small_class_count) AS BIGINT) AS small,
             CAST(sum(medium_class_count) AS BIGINT) AS medium,
             CAST(sum(large_class_count) AS BIGINT) AS large
      FROM r WHERE reading_hour IS NOT NULL AND small_class_count IS NOT NULL
        AND medium_class_count IS NOT NULL AND large_class_count IS NOT NULL
      GROUP BY 1)
""")
SPEED_VOLUME_CORRELATION_SQL = over_clean("""
SELECT detector_id, count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND stddev_pop(lane_count) * stddev_pop(lane_speed) > 0
            THEN covar_pop(lane_count, lane_speed) / (stddev_pop(lane_count) * stddev_pop(lane_speed))
       END AS correlation
FROM r WHERE lane_count IS NOT NULL AND lane_speed IS NOT NULL
GROUP BY detector_id
""")
