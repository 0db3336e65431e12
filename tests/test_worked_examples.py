"""Small results worked out by hand, for a few readings made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest
from lanewise.operators import distributions, failures, geo, quality, trends
from lanewise.operators.clean import clean_readings
from lanewise.operators.validate import rule_violations
from tests.conftest import BASE_TIME, raw_frame, reading

THURSDAY, SATURDAY = dt.date(2023, 11, 16), dt.date(2023, 11, 18)
EIGHT = dt.datetime(2023, 11, 16, 8)


def _classes(small, medium, large):
    return {"small_class_count": small, "medium_class_count": medium, "large_class_count": large}


@pytest.fixture(scope="module")
def r(spark):
    other = {"device_id": "TQ-2-S", "detector_id": "D2", "link_direction": "S"}
    rows = [
        reading(1),  # 10 vehicles (8, 1, 1), occupancy 5, speed 60
        reading(2, lane_id=2, lane_count=0, lane_occupancy=0.0, lane_speed=None, **_classes(2, 0, 0)),
        reading(3, lane_count=4, lane_occupancy=0.0, lane_speed=30, **_classes(1, 1, 2), **other),
        reading(4, lane_id=2, lane_count=0, lane_occupancy=0.0, lane_speed=None, status="SENSOR_FAILURE", **_classes(None, 3, 0), **other),
        reading(5, lane_count=20, lane_occupancy=15.0, lane_speed=50, cst_time=BASE_TIME + dt.timedelta(hours=1), **_classes(20, 0, 0)),
        reading(6, lane_count=6, lane_occupancy=None, lane_speed=70, status=None, cst_time=BASE_TIME + dt.timedelta(days=2), **_classes(6, 0, 0), **other),
        reading(7, lane_id=3, lane_count=0, lane_occupancy=1.0, lane_speed=None, **_classes(1, 0, 0), **other),
    ]
    return clean_readings(raw_frame(spark, rows)).cache()


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_quality_counts(r):
    assert {row.record_id for row in quality.zero_count(r).collect()} == {2, 4, 7}
    assert dict(_rows(quality.zero_occupancy_by_count(r))) == {0: 2, 4: 1}
    assert dict(_rows(quality.zero_occupancy_by_direction(r))) == {"N": 1, "S": 2}
    assert _rows(quality.occupancy_conflicts_by_device(r)) == [("TQ-2-S", 1)]
    assert sorted(_rows(quality.zero_count_class_means(r))) == [("N", 2.0, 0.0, 0.0), ("S", 1.0, 1.5, 0.0)]
    assert _rows(quality.class_conflicts_by_device(r)) == [("TQ-2-S", 2), ("TQ-1-N", 1)]
    assert dict(_rows(quality.status_distribution(r))) == {"OK": 5, "SENSOR_FAILURE": 1, None: 1}
    assert _rows(rule_violations(r)) == [(6, ["occupancy", "status"])]


def test_daily_and_hourly_totals(r):
    assert _rows(trends.daily_class_trend(r)) == [(THURSDAY, 16.0, 2.5, 1.5), (SATURDAY, 6.0, 0.0, 0.0)]
    assert _rows(trends.daily_occupancy_trend(r)) == [(THURSDAY, 10.5), (SATURDAY, None)]
    assert _rows(trends.daily_speed_trend(r)) == [(THURSDAY, 70.0), (SATURDAY, 70.0)]
    assert sorted(_rows(trends.hourly_detector_volume(r))) == [
        (EIGHT, "D1", 10), (EIGHT, "D2", 4), (EIGHT + dt.timedelta(hours=1), "D1", 20), (EIGHT + dt.timedelta(days=2), "D2", 6)
    ]
    assert sorted(_rows(trends.detector_day_totals(r))) == [
        ("D1", THURSDAY, 110, 30, 20.0), ("D2", THURSDAY, 30, 4, 1.0), ("D2", SATURDAY, 70, 6, None)
    ]


def test_calendar_patterns(r):
    assert _rows(trends.weekday_volume_pattern(r)) == [(4, 8, 2, 7.0), (4, 9, 1, 20.0), (6, 8, 1, 6.0)]
    assert _rows(trends.month_volume_pattern(r)) == [("2023-11", "weekday", 2, 17.0), ("2023-11", "weekend", 1, 6.0)]
    assert _rows(trends.hourly_occupancy_profile(r)) == [("weekday", 8, 5, 1.2, 5.0), ("weekday", 9, 1, 15.0, 15.0)]
    assert [row[:4] for row in _rows(trends.vehicle_mix_by_hour(r))] == [(8, 18, 2, 3), (9, 20, 0, 0)]


def test_completeness(r):
    out = {(row.device_id, row.lane_id, row.reading_date): (row.n_intervals, row.n_ok) for row in failures.detector_completeness(r).collect()}
    assert out[("TQ-1-N", 1, THURSDAY)] == (2, 2) and out[("TQ-2-S", 2, THURSDAY)] == (1, 0)
    assert failures.detector_completeness(r).where("n_intervals = 2").first().completeness == 2 / 288


def test_places(spark, r):
    square = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    boundaries = spark.createDataFrame([(1, "A", "C1", json.dumps(square))], "feature_id long, county_name string, county_code string, geometry string")
    raw = spark.createDataFrame(
        [("TQ-1", 1.0, 1.0, ""), ("X-9", 1.0, 1.0, ""), ("X-9", 1.0, None, ""), ("X-9", 1.0, 1.0, "")],
        "infodevice_id string, latitude double, longitude double, description string",
    )
    places = geo.standard_locations(raw), geo.parse_boundaries(boundaries)
    assert set(_rows(geo.county_volume(r, *places))) == {("A", 30, 1), (None, 10, 0)}
    assert set(_rows(geo.failure_rate_by_county(r, *places))) == {("A", 3, 0, 0.0), (None, 4, 1, 0.25)}
    assert set(_rows(geo.large_vehicle_share_by_county(r, *places))) == {("A", 32, 1, 1 / 32), (None, 11, 2, 2 / 11)}
    assert _rows(geo.unmatched_sites(r, raw)) == [("TQ-2", 4, 1)]
    assert _rows(geo.duplicate_location_ids(raw)) == [("X-9", 3, 2)]


def test_rows_left_without_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 13]], "lane_speed double")
    assert sorted(row.lane_speed for row in distributions.remove_outliers(df, ["lane_speed"]).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert _rows(distributions.outlier_shape(df, ["lane_speed"])) == [("clean", 8, 1), ("without_outliers", 7, 1)]
