"""Failure, gap and congestion jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import failure_forecast as forecast
from lanewise.operators import failures as f
from lanewise.operators import outages
from lanewise.plans.readings import clean_readings_at, over_clean
from lanewise.plans_support import materialize, output_dir, write_table


def declining_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose daily failure rate rises over time."""
    return f.declining_sensors(clean_readings_at(spark, folder))


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Outage episodes of consecutive failure readings per lane."""
    return f.failure_episodes(clean_readings_at(spark, folder))


def detector_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's intervals each lane reported."""
    return f.detector_completeness(clean_readings_at(spark, folder))


def persistent_congestion_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites with often and long slow hours."""
    return f.persistent_congestion_sites(clean_readings_at(spark, folder))


def approx_distinct_detectors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct detectors and devices per day."""
    return f.approx_distinct_detectors_by_day(clean_readings_at(spark, folder))


def weekday_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate by weekday and hour of day per device, to tell scheduled
    outages from random ones."""
    return f.weekday_failure_profile(clean_readings_at(spark, folder))


def failure_onset_context(spark: SparkSession, folder: str) -> DataFrame:
    """What each lane measured last before an outage, to see whether failures
    follow heavy traffic, odd readings or silence."""
    return outages.failure_onset_context(clean_readings_at(spark, folder))


def co_failing_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of devices that fail in the same hours more often than chance, to find
    shared power or communication faults."""
    return outages.co_failing_devices(materialize(clean_readings_at(spark, folder).select("device_id", "reading_hour", "status")))


def device_failure_forecast(spark: SparkSession, folder: str, first_test_day: dt.date = dt.date(2023, 12, 19)) -> DataFrame:
    """Probability that a device fails on a day, predicted from the days before.

    Cases from `first_test_day` on are held out from fitting and returned; the
    area under their ROC curve is written next to them.
    """
    out = output_dir(spark, folder, "device_failure_forecast")
    cases = materialize(forecast.device_days(clean_readings_at(spark, folder)))
    predictions, quality = forecast.forecast_failures(cases, first_test_day)
    write_table(spark.createDataFrame([(quality,)], "area_under_roc double"), f"{out}/quality")
    return write_table(predictions, f"{out}/predictions")


WEEKDAY_FAILURE_PROFILE_SQL = over_clean("""
SELECT device_id, CAST(isodow(reading_hour) AS INTEGER) AS weekday, CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
       count(*) AS n_readings, count(*) FILTER (WHERE status = 'SENSOR_FAILURE') AS n_failures,
       count(*) FILTER (WHERE status = 'SENSOR_FAILURE') / count(*) AS failure_rate,
       count(DISTINCT CAST(reading_hour AS DATE)) AS n_dates,
       count(DISTINCT CASE WHEN status = 'SENSOR_FAILURE' THEN CAST(reading_hour AS DATE) END) AS n_failure_dates
FROM r WHERE reading_hour IS NOT NULL GROUP BY 1, 2, 3
""")

DECLINING_SENSORS_SQL = over_clean("""
SELECT device_id, count(*) AS n_days, sum(fl) / sum(n) AS failure_rate,
       regr_slope(fl / n, CAST(reading_date - DATE '2023-11-01' AS DOUBLE)) AS rate_slope
FROM (SELECT device_id, reading_date, count(*) AS n,
             count(*) FILTER (WHERE status = 'SENSOR_FAILURE') AS fl
      FROM r WHERE device_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY 1, 2)
GROUP BY device_id HAVING count(*) >= 7
""")

FAILURE_EPISODES_SQL = over_clean("""
SELECT device_id, detector_id, lane_id, min(cst_time) AS episode_start,
       max(cst_time) + INTERVAL 5 MINUTE AS episode_end, count(*) AS n_readings
FROM (
  SELECT *, sum(brk) OVER (PARTITION BY device_id, detector_id, lane_id ORDER BY cst_time) AS grp
  FROM (
    SELECT *, CASE WHEN fail AND lag(fail) OVER w AND lag(cst_time) OVER w = cst_time - INTERVAL 5 MINUTE
                   THEN 0 ELSE 1 END AS brk
    FROM (SELECT device_id, detector_id, lane_id, cst_time,
                 coalesce(status = 'SENSOR_FAILURE', false) AS fail
          FROM r WHERE device_id IS NOT NULL AND detector_id IS NOT NULL AND lane_id IS NOT NULL
            AND cst_time IS NOT NULL)
    WINDOW w AS (PARTITION BY device_id, detector_id, lane_id ORDER BY cst_time)
  )
) WHERE fail
GROUP BY device_id, detector_id, lane_id, grp
""")

FAILURE_ONSET_CONTEXT_SQL = over_clean("""
SELECT device_id, detector_id, lane_id, episode_start, last.cst_time AS last_time,
       CAST(floor(epoch(episode_start - last.cst_time) / 60) AS BIGINT) AS gap_minutes, last.status AS last_status,
       last.lane_count AS last_count, last.lane_occupancy AS last_occupancy, last.lane_speed AS last_speed
FROM (
  SELECT f.device_id, f.detector_id, f.lane_id, f.cst_time AS episode_start,
         (SELECT arg_max(struct_pack(cst_time := w.cst_time, status := w.status, lane_count := w.lane_count,
                                     lane_occupancy := w.lane_occupancy, lane_speed := w.lane_speed), w.cst_time)
          FROM r w WHERE w.device_id = f.device_id AND w.detector_id = f.detector_id AND w.lane_id = f.lane_id
            AND w.cst_time < f.cst_time AND w.status IS DISTINCT FROM 'SENSOR_FAILURE') AS last
  FROM r f ANTI JOIN r b
    ON b.device_id = f.device_id AND b.detector_id = f.detector_id AND b.lane_id = f.lane_id
   AND b.cst_time = f.cst_time - INTERVAL 5 MINUTE AND b.status = 'SENSOR_FAILURE'
  WHERE f.status = 'SENSOR_FAILURE' AND f.device_id IS NOT NULL AND f.detector_id IS NOT NULL
    AND f.lane_id IS NOT NULL AND f.cst_time IS NOT NULL
)
""")

CO_FAILING_DEVICES_SQL = over_clean("""
SELECT device_a, device_b, (SELECT count(DISTINCT reading_hour) FROM r) AS n_hours, a.n AS n_a, b.n AS n_b, n_both,
       n_both * (SELECT count(DISTINCT reading_hour) FROM r) / (a.n * b.n) AS lift
FROM (SELECT x.device_id AS device_a, y.device_id AS device_b, count(*) AS n_both
      FROM failed x JOIN failed y ON x.reading_hour = y.reading_hour AND x.device_id < y.device_id GROUP BY ALL)
JOIN (SELECT device_id, count(*) AS n FROM failed GROUP BY ALL) a ON a.device_id = device_a
JOIN (SELECT device_id, count(*) AS n FROM failed GROUP BY ALL) b ON b.device_id = device_b
""", more_ctes=""",
failed AS (SELECT DISTINCT device_id, reading_hour FROM r WHERE status = 'SENSOR_FAILURE' AND reading_hour IS NOT NULL)""")

DETECTOR_COMPLETENESS_SQL = over_clean("""
SELECT device_id, detector_id, lane_id, reading_date, count(DISTINCT cst_time) AS n_intervals,
       count(*) FILTER (WHERE status = 'OK') AS n_ok, count(DISTINCT cst_time) / 288 AS completeness
FROM r WHERE device_id IS NOT NULL AND detector_id IS NOT NULL AND lane_id IS NOT NULL
  AND cst_time IS NOT NULL AND reading_date IS NOT NULL
GROUP BY 1, 2, 3, 4
""")

PERSISTENT_CONGESTION_SITES_SQL = over_clean("""
SELECT s.site_key, s.n_hours, s.n_slow_hours, s.n_slow_hours / s.n_hours AS slow_share,
       CAST(coalesce(x.longest, 0) AS BIGINT) AS longest_slow_run
FROM (SELECT site_key, count(*) AS n_hours, count(*) FILTER (WHERE mean_speed < 35) AS n_slow_hours
      FROM h GROUP BY site_key) s
LEFT JOIN (SELECT site_key, max(run) AS longest FROM (
             SELECT site_key, grp, count(*) AS run FROM (
               SELECT site_key, epoch(reading_hour) // 3600
                      - row_number() OVER (PARTITION BY site_key ORDER BY reading_hour) AS grp
               FROM h WHERE mean_speed < 35) GROUP BY 1, 2) GROUP BY 1) x USING (site_key)
""", more_ctes=""",
h AS (
  SELECT site_key, reading_hour, avg(lane_speed) AS mean_speed FROM r
  WHERE site_key IS NOT NULL AND reading_hour IS NOT NULL AND lane_speed IS NOT NULL
  GROUP BY 1, 2
)""")
