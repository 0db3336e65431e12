import datetime as dt

from lanewise.operators import quality as q
from lanewise.operators.clean import clean_readings
from tests.conftest import BASE_TIME, raw_frame, reading


def _clean(spark, rows):
    return clean_readings(raw_frame(spark, rows))


def test_class_conflict_null_rules(spark):
    rows = [
        reading(1, lane_count=0, small_class_count=None, medium_class_count=0, large_class_count=0, lane_id=1),
        reading(2, lane_count=0, small_class_count=None, medium_class_count=1, large_class_count=0, lane_id=2),
        reading(3, lane_count=0, small_class_count=0, medium_class_count=0, large_class_count=0, lane_id=3),
        reading(4, lane_count=None, small_class_count=3, lane_id=4),
    ]
    got = [r.record_id for r in q.class_conflicts(_clean(spark, rows)).collect()]
    assert got == [2]


def test_occupancy_conflict_ignores_null(spark):
    rows = [
        reading(1, lane_occupancy=0.0, lane_count=3, lane_id=1),
        reading(2, lane_occupancy=0.0, lane_count=None, lane_id=2),
        reading(3, lane_occupancy=None, lane_count=3, lane_id=3),
        reading(4, lane_occupancy=0.0, lane_count=0, lane_id=4),
    ]
    r = _clean(spark, rows)
    assert [x.record_id for x in q.occupancy_conflicts(r).collect()] == [1]
    assert sorted(x.record_id for x in q.zero_occupancy(r).collect()) == [1, 2, 4]


def test_sensor_failure_exact_match(spark):
    rows = [
        reading(1, status="SENSOR_FAILURE", lane_id=1),
        reading(2, status="sensor_failure", lane_id=2),
        reading(3, status="SENSOR_FAILURE ", lane_id=3),
        reading(4, status=None, lane_id=4),
    ]
    assert [x.record_id for x in q.sensor_failures(_clean(spark, rows)).collect()] == [1]


def test_top_conflict_devices_tie_goes_to_lower_id(spark):
    rows = []
    rid = 0
    for dev, n in [("B-1-N", 2), ("A-1-N", 2), ("C-1-N", 3)]:
        for i in range(n):
            rid += 1
            rows.append(reading(rid, device_id=dev, lane_occupancy=0.0, lane_count=4,
                                cst_time=BASE_TIME + dt.timedelta(minutes=5 * i)))
    got = [tuple(r) for r in q.top_conflict_devices(_clean(spark, rows), k=2).collect()]
    assert got == [(1, "C-1-N", 3), (2, "A-1-N", 2)]


def test_failures_by_day_calendar_order(spark):
    rows = [
        reading(1, status="SENSOR_FAILURE", cst_time=dt.datetime(2023, 12, 1, 1, 0)),
        reading(2, status="SENSOR_FAILURE", cst_time=dt.datetime(2023, 11, 10, 1, 0)),
        reading(3, status="SENSOR_FAILURE", cst_time=dt.datetime(2023, 11, 30, 1, 0), day=31),
    ]
    got = [tuple(r) for r in q.failures_by_day(_clean(spark, rows)).collect()]
    assert got == [(dt.date(2023, 11, 10), 1), (dt.date(2023, 12, 1), 1), (None, 1)]


def test_audit_lists_every_check(spark):
    rows = [reading(1, lane_speed=None), reading(2, lane_id=2, device_id=None)]
    audit = {r.check: r for r in q.readings_quality_audit(_clean(spark, rows)).collect()}
    assert list(audit) == [name for name, _ in q.AUDIT_CHECKS]
    assert audit["null_speed"].n_rows == 1 and audit["null_speed"].share == 0.5
    assert audit["zero_count"].n_rows == 0 and audit["zero_count"].n_devices == 0
