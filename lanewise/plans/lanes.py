"""Lane traffic jobs."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import lanes, volumes
from lanewise.plans.readings import clean_readings_at, over_clean
from lanewise.plans_support import materialize, output_dir, write_table


def lane_balance_by_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Each lane's share of its detector's vehicles by hour of day, to find lanes
    that under-count relative to their neighbours."""
    return lanes.lane_balance_by_detector(clean_readings_at(spark, folder))


def average_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vehicles per average day at each detector, whatever its gaps."""
    return lanes.average_daily_traffic(clean_readings_at(spark, folder))


def unusual_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a lane carried far more or less traffic than it usually does
    at that time, to find incidents, closures and holidays."""
    return lanes.unusual_traffic_hours(clean_readings_at(spark, folder))


def missing_volume_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every lane's mean count at every hour, with estimates where it didn't report.

    The completed table is written, and next to it the error of the estimates for
    hours that were hidden for the test.
    """
    out = output_dir(spark, folder, "missing_volume_estimates")
    hours = materialize(volumes.lane_hours(clean_readings_at(spark, folder)))
    write_table(volumes.estimate_errors(hours), f"{out}/errors")
    return write_table(volumes.complete_volumes(hours), f"{out}/volumes")


# Readings of known lanes and hours with a vehicle count.
_COUNTED = """,
c AS (
  SELECT *, CAST(hour(reading_hour) AS INTEGER) AS hour_of_day FROM r
  WHERE detector_id IS NOT NULL AND lane_id IS NOT NULL AND reading_hour IS NOT NULL AND lane_count IS NOT NULL
)"""

LANE_BALANCE_BY_DETECTOR_SQL = over_clean("""
SELECT a.detector_id, a.lane_id, a.hour_of_day, CAST(sum(a.lane_count) AS BIGINT) AS total_count,
       sum(a.lane_count) / nullif(any_value(d.total), 0) AS share, avg(a.lane_count) AS avg_count,
       (any_value(d.total) - sum(a.lane_count)) / nullif(any_value(d.n) - count(*), 0) AS neighbour_avg_count
FROM c a JOIN (SELECT detector_id, hour_of_day, sum(lane_count) AS total, count(*) AS n FROM c GROUP BY ALL) d
  USING (detector_id, hour_of_day)
GROUP BY a.detector_id, a.lane_id, a.hour_of_day
""", more_ctes=_COUNTED)

AVERAGE_DAILY_TRAFFIC_SQL = over_clean("""
SELECT detector_id, count(DISTINCT lane_id) AS n_lanes, 24 * count(DISTINCT lane_id) - count(*) AS missing_hours,
       CASE WHEN 24 * count(DISTINCT lane_id) = count(*) THEN sum(volume) END AS avg_daily_count
FROM (SELECT detector_id, lane_id, hour_of_day, 12 * avg(lane_count) AS volume FROM c WHERE status = 'OK' GROUP BY ALL)
GROUP BY detector_id
""", more_ctes=_COUNTED)

UNUSUAL_TRAFFIC_HOURS_SQL = over_clean("""
SELECT h.detector_id, h.lane_id, h.reading_hour, h.avg_count, q.q1, q.q3, q.n_hours
FROM h JOIN (
  SELECT detector_id, lane_id, hour_of_day, weekend, count(*) AS n_hours,
         quantile_disc(avg_count, 0.25) AS q1, quantile_disc(avg_count, 0.75) AS q3
  FROM h GROUP BY ALL
) q USING (detector_id, lane_id, hour_of_day, weekend)
WHERE h.avg_count < q1 - 1.5 * (q3 - q1) - 1e-9 OR h.avg_count > q3 + 1.5 * (q3 - q1) + 1e-9
""", more_ctes=_COUNTED + """, h AS (
  SELECT detector_id, lane_id, reading_hour, hour_of_day, isodow(reading_hour) >= 6 AS weekend, avg(lane_count) AS avg_count
  FROM c WHERE status = 'OK' GROUP BY ALL
)""")
