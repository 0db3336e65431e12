import datetime as dt
import random

from lanewise.operators import failures as f
from lanewise.operators.clean import clean_readings
from tests.conftest import BASE_TIME, raw_frame, reading


def test_failure_episodes_against_brute_force(spark):
    rng = random.Random(7)
    rows, rid = [], 0
    lanes = [("A-1-N", "D1", 1), ("A-1-N", "D1", 2), ("B-2-S", "D2", 1)]
    for dev, det, lane in lanes:
        for i in range(120):
            if rng.random() < 0.1:
                continue  # a missing interval
            rid += 1
            status = "SENSOR_FAILURE" if rng.random() < 0.5 else "OK"
            rows.append(reading(rid, device_id=dev, detector_id=det, lane_id=lane, status=status,
                                cst_time=BASE_TIME + dt.timedelta(minutes=5 * i)))
    got = sorted(tuple(r) for r in f.failure_episodes(clean_readings(raw_frame(spark, rows))).collect())

    want = []
    by_lane = {}
    for r in rows:
        by_lane.setdefault((r[1], r[2], r[3]), []).append((r[9], r[12]))
    for lane, items in by_lane.items():
        items.sort()
        run = []
        for ts, st in items + [(None, None)]:
            cont = run and ts is not None and ts - run[-1] == dt.timedelta(minutes=5) and st == "SENSOR_FAILURE"
            if cont:
                run.append(ts)
                continue
            if run:
                want.append((*lane, run[0], run[-1] + dt.timedelta(minutes=5), len(run)))
            run = [ts] if st == "SENSOR_FAILURE" else []
    assert got == sorted(want)


def test_superseded_skips_repeats(spark):
    later = BASE_TIME + dt.timedelta(hours=3)
    rows = [reading(1, lane_count=1), reading(1, lane_count=1), reading(2, lane_count=2, received_time=later),
            reading(3, lane_id=2)]
    got = [tuple(r) for r in f.superseded_readings(raw_frame(spark, rows)).collect()]
    assert len(got) == 1 and got[0][0] == 1 and got[0][2] == 2 and got[0][6] == 2


def test_longest_slow_run(spark):
    speeds = [30, 30, 50, 30, 30, 30, 50]
    rows = [reading(i + 1, lane_speed=s, cst_time=BASE_TIME + dt.timedelta(hours=i)) for i, s in enumerate(speeds)]
    out = f.persistent_congestion_sites(clean_readings(raw_frame(spark, rows))).collect()[0]
    assert (out.n_hours, out.n_slow_hours, out.longest_slow_run) == (7, 5, 3)


def test_declining_sensor_slope(spark):
    rows, rid = [], 0
    for day in range(8):
        for i in range(4):
            rid += 1
            fail = i < day % 5
            rows.append(reading(rid, status="SENSOR_FAILURE" if fail else "OK",
                                cst_time=dt.datetime(2023, 11, 1 + day, 1, 5 * i)))
    out = f.declining_sensors(clean_readings(raw_frame(spark, rows))).collect()[0]
    assert out.n_days == 8
    assert out.rate_slope > 0


def test_approx_distinct_small_counts_exact(spark):
    rows = [reading(i + 1, detector_id=f"D{i}", device_id=f"X-{i % 7}-N") for i in range(90)]
    out = f.approx_distinct_detectors_by_day(clean_readings(raw_frame(spark, rows))).collect()[0]
    assert (out.approx_detectors, out.approx_devices) == (90, 7)


def test_distinct_sketch_exact_up_to_100_and_close_beyond(spark):
    from pyspark.sql import functions as F

    groups = spark.range(1, 301).select(F.col("id").alias("g"))
    ids = groups.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("g")))).select(
        "g", F.concat(F.lit("D"), (F.col("i") * 7919 + F.col("g")).cast("string")).alias("detector_id"),
        F.concat(F.lit("X-"), F.col("i").cast("string"), F.lit("-N")).alias("device_id"),
        F.col("g").cast("int").alias("reading_date"),
    )
    out = f.approx_distinct_detectors_by_day(ids).collect()
    for r in out:
        n = r.reading_date
        if n <= 100:
            assert (r.approx_detectors, r.approx_devices) == (n, n)
        assert abs(r.approx_detectors - n) <= 0.05 * n
