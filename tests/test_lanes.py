import datetime as dt

import pytest

from lanewise.operators import lanes
from lanewise.operators.clean import clean_readings
from lanewise.operators.failure_forecast import device_days, forecast_failures
from lanewise.operators.failures import weekday_failure_profile
from tests.conftest import BASE_TIME, raw_frame, reading


def _clean(spark, rows):
    return clean_readings(raw_frame(spark, [reading(i, **row) for i, row in enumerate(rows)]))


def _at(days=0, hours=0, minutes=0):
    return BASE_TIME + dt.timedelta(days=days, hours=hours, minutes=minutes)


def test_lane_balance(spark):
    rows = [dict(lane_id=1, lane_count=6), dict(lane_id=1, lane_count=0, cst_time=_at(minutes=5)), dict(lane_id=2, lane_count=2),
            dict(lane_id=1, lane_count=0, cst_time=_at(hours=1)), dict(lane_id=3, lane_count=None)]
    out = {(r.lane_id, r.hour_of_day): tuple(r)[3:] for r in lanes.lane_balance_by_detector(_clean(spark, rows)).collect()}
    assert out == {(1, 8): (6, 0.75, 3.0, 2.0), (2, 8): (2, 0.25, 2.0, 3.0), (1, 9): (0, None, 0.0, None)}


def test_average_daily_traffic_ignores_gaps(spark):
    every_hour = [dict(detector_id="A", lane_count=2, cst_time=_at(days=h % 3, hours=h)) for h in range(24)]
    gap = [dict(detector_id="B", lane_count=2), dict(detector_id="B", lane_count=9, status="SENSOR_FAILURE", cst_time=_at(hours=1))]
    out = {r.detector_id: tuple(r)[1:] for r in lanes.average_daily_traffic(_clean(spark, every_hour + gap)).collect()}
    assert out == {"A": (1, 0, 576.0), "B": (1, 23, None)}


def test_site_traffic(spark):
    site = dict(device_id="TQ-1-N", lane_count=2, small_class_count=1, medium_class_count=0, large_class_count=1)
    quiet = [dict(site, detector_id=d, cst_time=_at(hours=h)) for d in "AB" for h in range(24)]
    rush = [dict(site, lane_count=8, large_class_count=None, cst_time=_at(hours=h, minutes=5), detector_id="A") for h in (3, 9)]
    # Both lanes together cover all hours, but neither does alone.
    halves = [dict(device_id="TQ-2-N", lane_id=h % 2, cst_time=_at(hours=h)) for h in range(24)]
    idle = [dict(device_id="TQ-3-N", lane_count=0, small_class_count=0, medium_class_count=0, large_class_count=0, cst_time=_at(hours=h)) for h in range(24)]
    out = {r.site_key: tuple(r)[1:] for r in lanes.site_traffic(_clean(spark, quiet + rush + halves + idle)).collect()}
    # The day starts at 8, so the rush hours are 11 and 17.
    assert out == {"TQ-1": (1224.0, 11, pytest.approx(84 / 1224), 0.5), "TQ-2": (None, None, None, 0.1), "TQ-3": (0.0, 0, None, None)}


def test_unusual_hours(spark):
    # Weekdays from Monday 2023-11-06 on, at the same hour.
    weekdays = [d for d in range(-10, 2) if _at(days=d).weekday() < 5]
    rows = [dict(lane_count=n, cst_time=_at(days=d)) for n, d in zip([1, 2, 3, 4, 5, 6, 7, 13], weekdays, strict=False)]
    weekend = dict(lane_count=50, cst_time=_at(days=2))
    out = lanes.unusual_traffic_hours(_clean(spark, [*rows, weekend])).collect()
    assert [(r.avg_count, r.q1, r.q3, r.n_hours) for r in out] == [(13.0, 2.0, 6.0, 8)]


def test_weekday_failure_profile(spark):
    failed = dict(status="SENSOR_FAILURE")
    rows = [failed, dict(cst_time=_at(minutes=5), **failed), dict(cst_time=_at(days=7)), dict(cst_time=_at(hours=1)), dict(start_time=990000, lane_id=9)]
    out = {(r.weekday, r.hour_of_day): tuple(r)[3:] for r in weekday_failure_profile(_clean(spark, rows)).collect()}
    assert out == {(4, 8): (3, 2, pytest.approx(2 / 3), 2, 1), (4, 9): (1, 0, 0.0, 1, 0)}


def _failing(bad_days, status="SENSOR_FAILURE"):
    for day in range(30):
        for device in range(4):
            for n in range(12):
                bad = device < 2 and day in bad_days
                yield dict(device_id=f"X-{device}-N", lane_id=n, cst_time=_at(days=day), status=status if bad else "OK")


def test_forecast_uses_only_earlier_days(spark):
    split = _at(days=20).date()
    first, _ = forecast_failures(device_days(_clean(spark, list(_failing(range(5, 30))))), split)
    changed, quality = forecast_failures(device_days(_clean(spark, list(_failing(range(5, 25))))), split)
    by_case = [{(r.device_id, r.reading_date): r.prediction for r in df.collect()} for df in (first, changed)]
    assert len(by_case[0]) == 40 and all(0 <= p <= 1 for p in by_case[0].values())
    same = {case for case in by_case[0] if case[1] <= _at(days=25).date()}
    assert all(by_case[0][case] == by_case[1][case] for case in same)
    assert quality > 0.7
