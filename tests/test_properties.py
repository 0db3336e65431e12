"""Property checks against brute-force Python versions, on generated readings
with repeats, corrections and NULLs (all values made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.operators import geo as g
from lanewise.operators.clean import clean_readings
from lanewise.operators.trends import daily_volume_trend
from lanewise.schema import RAW_READINGS_COLUMNS
from tests.conftest import BASE_TIME, raw_frame, reading

IDX = {c: i for i, c in enumerate(RAW_READINGS_COLUMNS)}

deliveries = st.lists(
    st.tuples(
        st.sampled_from(["A-1-N", "B-2-S"]),          # device
        st.sampled_from(["D1", "D2", None]),          # detector
        st.sampled_from([1, 2, None]),                # lane
        st.integers(0, 3),                            # interval index, or None below
        st.booleans(),                                # NULL interval
        st.integers(0, 3),                            # received offset (hours)
        st.one_of(st.none(), st.integers(0, 20)),     # lane_count
        st.integers(0, 2),                            # day shift
        st.booleans(),                                # repeat the record
    ),
    min_size=1,
    max_size=25,
)


def _rows(spec):
    rows = []
    for i, (dev, det, lane, k, null_t, recv, count, day, repeat) in enumerate(spec):
        cst = None if null_t else BASE_TIME + dt.timedelta(days=day, minutes=5 * k)
        r = reading(i + 1, device_id=dev, detector_id=det, lane_id=lane, cst_time=cst, lane_count=count,
                    received_time=BASE_TIME + dt.timedelta(days=3, hours=recv))
        if cst is None:
            r = reading(i + 1, device_id=dev, detector_id=det, lane_id=lane, cst_time=None, lane_count=count,
                        received_time=BASE_TIME + dt.timedelta(days=3, hours=recv), month=11, day=16)
        rows.append(r)
        if repeat:
            rows.append(r)
    return rows


def _brute_clean(rows):
    best = {}
    for r in rows:
        key = (r[IDX["device_id"]], r[IDX["detector_id"]], r[IDX["lane_id"]], r[IDX["cst_time"]])
        rank = (r[IDX["received_time"]], r[IDX["record_id"]])
        if key not in best or rank > (best[key][IDX["received_time"]], best[key][IDX["record_id"]]):
            best[key] = r
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(deliveries)
def test_dedup_and_daily_trend_match_brute_force(spark, spec):
    rows = _rows(spec)
    raw = raw_frame(spark, rows)
    kept = _brute_clean(rows)
    got = sorted(r.record_id for r in clean_readings(raw).collect())
    assert got == sorted(r[0] for r in kept.values())

    per = {}
    for r in kept.values():
        cst = r[IDX["cst_time"]]
        date = dt.date(cst.year, r[IDX["month"]], r[IDX["day"]]) if cst is not None else None
        key = (date, r[IDX["detector_id"]])
        per.setdefault(key, [])
        if r[IDX["lane_count"]] is not None:
            per[key].append(r[IDX["lane_count"]])
    by_day = {}
    for (date, _), vals in per.items():
        by_day.setdefault(date, [])
        if vals:
            by_day[date].append(sum(vals))
    want = {d: (sum(v) / len(v) if v else None) for d, v in by_day.items()}
    trend = {r.reading_date: r.avg_total_count for r in daily_volume_trend(clean_readings(raw)).collect()}
    assert trend.keys() == want.keys()
    for d, v in want.items():
        assert (v is None and trend[d] is None) or abs(trend[d] - v) < 1e-9


def test_results_survive_repartitioning(spark, data_dir):
    from lanewise.sources.tables import readings_at

    raw = readings_at(spark, f"{data_dir}/sf0.001")
    a = daily_volume_trend(clean_readings(raw)).collect()
    b = daily_volume_trend(clean_readings(raw.repartition(13, "record_id"))).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_location_totals_preserved_with_unique_ids(spark, data_dir):
    from lanewise.sources.tables import locations_at, readings_at

    r = clean_readings(readings_at(spark, f"{data_dir}/sf0.01"))
    locs = g.standard_locations(locations_at(spark, f"{data_dir}/sf0.01")).dropDuplicates(["location_id"])
    total = r.agg(F.sum("lane_count")).first()[0]
    by_loc = g.location_volume(r, locs).agg(F.sum("total_lane_count")).first()[0]
    assert by_loc == total


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from lanewise.operators.failures import late_arrival_profile, persistent_congestion_sites
    from lanewise.sources.tables import readings_at

    raw = readings_at(spark, f"{data_dir}/sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    for zone in ["UTC", "America/Chicago"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            out[zone] = (
                sorted(tuple(r) for r in late_arrival_profile(raw).collect()),
                sorted(tuple(r) for r in persistent_congestion_sites(clean_readings(raw)).collect()),
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)
    assert out["UTC"] == out["America/Chicago"]
