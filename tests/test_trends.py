import datetime as dt

from lanewise.operators import trends as t
from lanewise.operators.clean import clean_readings
from tests.conftest import BASE_TIME, raw_frame, reading


def test_daily_mean_is_mean_of_detector_sums(spark):
    rows = [
        reading(1, detector_id="D1", lane_count=10, lane_id=1),
        reading(2, detector_id="D1", lane_count=20, lane_id=2),
        reading(3, detector_id="D2", lane_count=6, lane_id=1),
    ]
    out = t.daily_volume_trend(clean_readings(raw_frame(spark, rows))).collect()
    assert out[0].avg_total_count == 18.0


def test_detector_with_only_nulls_is_skipped(spark):
    rows = [
        reading(1, detector_id="D1", lane_count=4),
        reading(2, detector_id="D2", lane_count=None),
    ]
    out = t.daily_volume_trend(clean_readings(raw_frame(spark, rows))).collect()
    assert out[0].avg_total_count == 4.0


def test_hourly_trend_drops_null_hour(spark):
    rows = [reading(1), reading(2, start_time=-1, lane_id=2)]
    out = t.hourly_volume_trend(clean_readings(raw_frame(spark, rows))).collect()
    assert [r.reading_hour for r in out] == [dt.datetime(2023, 11, 16, 8, 0)]


def test_peak_hour_tie_goes_to_earliest(spark):
    rows = [
        # Equal means; in floating point 0.1 + 0.2 exceeds 0.3 + 0.0.
        reading(1, lane_occupancy=0.3, cst_time=BASE_TIME),
        reading(2, lane_occupancy=0.0, cst_time=BASE_TIME + dt.timedelta(minutes=5)),
        reading(3, lane_occupancy=0.1, cst_time=BASE_TIME + dt.timedelta(hours=1)),
        reading(4, lane_occupancy=0.2, cst_time=BASE_TIME + dt.timedelta(hours=1, minutes=5)),
    ]
    out = t.peak_occupancy_by_lane(clean_readings(raw_frame(spark, rows))).collect()
    assert out[0].peak_hour == 8 and out[0].n_rows == 2


def test_correlation_null_for_constant_or_single(spark):
    rows = [
        reading(1, detector_id="D1", lane_count=3, lane_speed=50, lane_id=1),
        reading(2, detector_id="D1", lane_count=3, lane_speed=60, lane_id=2),
        reading(3, detector_id="D2", lane_count=1, lane_speed=60),
        reading(4, detector_id="D3", lane_count=1, lane_speed=70, lane_id=1),
        reading(5, detector_id="D3", lane_count=2, lane_speed=60, lane_id=2),
    ]
    out = {r.detector_id: r for r in t.speed_volume_correlation(clean_readings(raw_frame(spark, rows))).collect()}
    assert out["D1"].correlation is None and out["D2"].correlation is None
    assert abs(out["D3"].correlation + 1.0) < 1e-9
