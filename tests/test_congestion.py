"""Outages and slow traffic on small made-up readings."""

import datetime as dt

from lanewise.operators import outages

START = dt.datetime(2023, 11, 6)


def site_hours(spark, speeds):
    """One reading per site and hour; speeds are listed from midnight on, None for a gap."""
    rows = [(site, START + dt.timedelta(hours=h), s) for site, some in speeds.items() for h, s in enumerate(some) if s is not None]
    return spark.createDataFrame(rows, "site_key string, reading_hour timestamp_ntz, lane_speed int")


def test_last_reading_before_an_outage(spark):
    def row(minute, status, count=5, lane=1):
        return ("D", "A", lane, START + dt.timedelta(minutes=minute), status, count, 1.0, None)

    failure = "SENSOR_FAILURE"
    rows = [row(0, failure), row(5, "OK", 7), row(10, failure), row(15, failure), row(25, failure), row(30, None, 8), row(50, failure), row(0, "OK", lane=2), row(5, failure, lane=None)]
    r = spark.createDataFrame(rows, "device_id string, detector_id string, lane_id int, cst_time timestamp_ntz, status string, lane_count int, lane_occupancy double, lane_speed int")
    found = outages.failure_onset_context(r).orderBy("episode_start").collect()
    assert [(x.episode_start.minute, x.gap_minutes, x.last_status, x.last_count) for x in found] == [(0, None, None, None), (10, 5, "OK", 7), (25, 20, "OK", 7), (50, 20, None, 8)]


def test_lift_of_common_failures(spark):
    """Of 100 hours A fails in 10, B in 5 and both in 4."""
    rows = [("C", START + dt.timedelta(hours=h), "OK") for h in range(100)]
    rows += [(d, START + dt.timedelta(hours=h), "SENSOR_FAILURE") for d, hours in (("A", range(10)), ("B", [0, 1, 2, 3, 50])) for h in hours for _ in range(2)]
    found = outages.co_failing_devices(spark.createDataFrame(rows, "device_id string, reading_hour timestamp_ntz, status string")).collect()
    assert [tuple(r) for r in found] == [("A", "B", 100, 10, 5, 4, 8.0)]
