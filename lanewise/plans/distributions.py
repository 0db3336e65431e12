"""Distribution jobs: quartile fences, outlier flags and cleaning, daily box
statistics and binned scatter views."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import distributions as d
from lanewise.operators.trends import detector_day_totals
from lanewise.plans.readings import clean_readings_at, over_clean, write_table
from lanewise.plans_support import materialize, output_dir
from lanewise.schema import CLEAN_READINGS_COLUMNS


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and fences of speed, count and occupancy."""
    return d.iqr_fences(clean_readings_at(spark, folder))


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles and fences for very large inputs."""
    return d.approx_iqr_fences(clean_readings_at(spark, folder))


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading with its number of outlying measures.  The clean
    readings are materialized once; the fences and the flags read them."""
    r = materialize(clean_readings_at(spark, folder).select("record_id", *d.OUTLIER_COLUMNS))
    return d.flag_outliers(r).select("record_id", *d.OUTLIER_COLUMNS, "total_outliers")


def outlier_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings without outliers and the before/after row counts.

    The fences and the filter read the same clean readings, which are kept only
    for the run.
    """
    out = output_dir(spark, folder, "outlier_cleaning")
    r = materialize(clean_readings_at(spark, folder))
    cleaned = write_table(d.remove_outliers(r), f"{out}/readings_without_outliers")
    write_table(d.table_shape({"clean": r, "without_outliers": cleaned}), f"{out}/table_shape")
    return cleaned.select(*CLEAN_READINGS_COLUMNS)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the clean readings and of those without outliers.
    Only the columns that decide about outliers are kept between the passes."""
    r = clean_readings_at(spark, folder)
    return d.outlier_shape(materialize(r.select(*d.OUTLIER_COLUMNS)), n_columns=len(r.columns))


def daily_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per day of detector-day totals."""
    return d.daily_box_stats(detector_day_totals(clean_readings_at(spark, folder)))


def measure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Binned point counts of three pairs of detector-day totals.  The
    totals (one row per detector and day) are materialized once, since the
    ranges and the binning both read them."""
    return d.measure_pairs(materialize(detector_day_totals(clean_readings_at(spark, folder))))


_LONG_VALUES = """,
v AS (
  SELECT 0 AS ord, 'lane_speed' AS column_name, CAST(lane_speed AS DOUBLE) AS value FROM r
  UNION ALL SELECT 1, 'lane_count', CAST(lane_count AS DOUBLE) FROM r
  UNION ALL SELECT 2, 'lane_occupancy', lane_occupancy FROM r
), cols AS (SELECT * FROM (VALUES (0, 'lane_speed'), (1, 'lane_count'), (2, 'lane_occupancy')) t(ord, column_name)),
q AS (
  SELECT column_name, count(value) AS n_values,
         percentile_disc(0.25) WITHIN GROUP (ORDER BY value) AS q1,
         percentile_disc(0.75) WITHIN GROUP (ORDER BY value) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY column_name
), fences AS (
  SELECT c.ord, c.column_name, CAST(coalesce(q.n_values, 0) AS BIGINT) AS n_values, q1, q3,
         q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM cols c LEFT JOIN q USING (column_name)
)"""

IQR_FENCES_SQL = over_clean(
    "SELECT column_name, n_values, q1, q3, iqr, lower_fence, upper_fence FROM fences ORDER BY ord",
    more_ctes=_LONG_VALUES)

_FLAGGED = _LONG_VALUES + """,
flagged AS (
  SELECT r.*,
    CAST((CASE WHEN lane_speed < (SELECT lower_fence FROM fences WHERE column_name = 'lane_speed')
                 OR lane_speed > (SELECT upper_fence FROM fences WHERE column_name = 'lane_speed') THEN 1 ELSE 0 END)
       + (CASE WHEN lane_count < (SELECT lower_fence FROM fences WHERE column_name = 'lane_count')
                 OR lane_count > (SELECT upper_fence FROM fences WHERE column_name = 'lane_count') THEN 1 ELSE 0 END)
       + (CASE WHEN lane_occupancy < (SELECT lower_fence FROM fences WHERE column_name = 'lane_occupancy')
                 OR lane_occupancy > (SELECT upper_fence FROM fences WHERE column_name = 'lane_occupancy')
               THEN 1 ELSE 0 END) AS INTEGER) AS total_outliers
  FROM r
)"""

FLAG_OUTLIERS_SQL = over_clean(
    "SELECT record_id, lane_speed, lane_count, lane_occupancy, total_outliers FROM flagged",
    more_ctes=_FLAGGED)
OUTLIER_CLEANING_SQL = over_clean(
    "SELECT * EXCLUDE (total_outliers) FROM flagged WHERE total_outliers = 0", more_ctes=_FLAGGED)
TABLE_SHAPE_SQL = over_clean("""
SELECT 'clean' AS dataset, count(*) AS n_rows, 25 AS n_columns FROM flagged
UNION ALL
SELECT 'without_outliers', count(*), 25 FROM flagged WHERE total_outliers = 0
""", more_ctes=_FLAGGED)

_DAY_TOTALS = """,
t AS (
  SELECT detector_id, reading_date, CAST(sum(lane_speed) AS BIGINT) AS total_speed,
         CAST(sum(lane_count) AS BIGINT) AS total_count, sum(lane_occupancy) AS total_occupancy
  FROM r GROUP BY detector_id, reading_date
)"""

DAILY_BOX_STATS_SQL = over_clean("""
SELECT s.reading_date, s.measure, s.n_values, s.q1, s.median, s.q3,
       min(v.value) FILTER (WHERE v.value >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
       max(v.value) FILTER (WHERE v.value <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.value < s.q1 - 1.5 * (s.q3 - s.q1)
                          OR v.value > s.q3 + 1.5 * (s.q3 - s.q1)) AS n_fliers
FROM s JOIN v ON s.reading_date IS NOT DISTINCT FROM v.reading_date AND s.measure = v.measure
GROUP BY ALL
""", more_ctes=_DAY_TOTALS + """,
v AS (
  SELECT reading_date, 'total_speed' AS measure, CAST(total_speed AS DOUBLE) AS value FROM t
  UNION ALL SELECT reading_date, 'total_count', CAST(total_count AS DOUBLE) FROM t
  UNION ALL SELECT reading_date, 'total_occupancy', total_occupancy FROM t
), s AS (
  SELECT reading_date, measure, count(*) AS n_values,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY reading_date, measure
)""")

MEASURE_PAIRS_SQL = over_clean("""
SELECT pair,
       CAST(CASE WHEN max_x = min_x THEN 0 ELSE least(floor(20 * (x - min_x) / (max_x - min_x)), 19) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN max_y = min_y THEN 0 ELSE least(floor(20 * (y - min_y) / (max_y - min_y)), 19) END AS INTEGER) AS y_bin,
       count(*) AS n_points
FROM (SELECT *, min(x) OVER (PARTITION BY pair) AS min_x, max(x) OVER (PARTITION BY pair) AS max_x,
             min(y) OVER (PARTITION BY pair) AS min_y, max(y) OVER (PARTITION BY pair) AS max_y
      FROM p)
GROUP BY 1, 2, 3
""", more_ctes=_DAY_TOTALS + """,
p AS (
  SELECT * FROM (
    SELECT 'speed_count' AS pair, CAST(total_speed AS DOUBLE) AS x, CAST(total_count AS DOUBLE) AS y FROM t
    UNION ALL SELECT 'speed_occupancy', CAST(total_speed AS DOUBLE), total_occupancy FROM t
    UNION ALL SELECT 'count_occupancy', CAST(total_count AS DOUBLE), total_occupancy FROM t)
  WHERE x IS NOT NULL AND y IS NOT NULL
)""")
