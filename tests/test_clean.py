import datetime as dt
import math

from lanewise.operators.clean import clean_readings, derive_by_date
from lanewise.schema import CLEAN_READINGS_COLUMNS
from tests.conftest import BASE_TIME, raw_frame, reading


def test_latest_delivery_wins_and_repeats_collapse(spark):
    later = BASE_TIME + dt.timedelta(hours=2)
    rows = [
        reading(1, lane_count=5),
        reading(1, lane_count=5),  # exact repeat of record 1
        reading(2, lane_count=7, received_time=later),  # correction
        reading(3, lane_count=9, received_time=later),  # same time as 2, larger id
        reading(4, lane_id=2),
    ]
    out = {r.record_id: r for r in clean_readings(raw_frame(spark, rows)).collect()}
    assert sorted(out) == [3, 4]
    assert out[3].lane_count == 9


def test_null_identity_parts_match_each_other(spark):
    rows = [
        reading(1, detector_id=None, cst_time=None),
        reading(2, detector_id=None, cst_time=None, received_time=BASE_TIME + dt.timedelta(days=1)),
        reading(3, detector_id="D2", cst_time=None),
    ]
    ids = sorted(r.record_id for r in clean_readings(raw_frame(spark, rows)).collect())
    assert ids == [2, 3]


def test_derived_columns_and_nan(spark):
    rows = [
        reading(1, lane_occupancy=float("nan"), start_time=126000, device_id="TQ"),
        reading(2, day=31, month=11, cst_time=dt.datetime(2023, 11, 30, 7, 5)),
    ]
    df = clean_readings(raw_frame(spark, rows))
    assert df.columns == CLEAN_READINGS_COLUMNS
    out = {r.record_id: r for r in df.collect()}
    assert out[1].lane_occupancy is None or not math.isnan(out[1].lane_occupancy)
    assert out[1].lane_occupancy is None
    assert out[1].start_clock is None and out[1].reading_hour is None
    assert out[1].site_key is None
    assert out[1].reading_date == dt.date(2023, 11, 16)
    assert out[2].reading_date is None and out[2].reading_hour is None
    assert out[2].start_clock == "07:05:00" and out[2].site_key == "TQ-1"


def test_derived_fields_are_not_shuffled_by_date(spark):
    kept = raw_frame(spark, [reading(1)])
    rows = derive_by_date(kept, "cst_date")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "start_clock" in above and "start_clock" not in below
    assert rows.drop("cst_date").collect() == clean_readings(kept).collect()
