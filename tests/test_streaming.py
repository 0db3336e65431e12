import datetime as dt
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from lanewise.operators.clean import clean_readings
from lanewise.operators.trends import daily_volume_trend
from lanewise.plans.streams import stream_upsert_latest_readings
from lanewise.plans_support import output_dir
from lanewise.sources.tables import readings_at
from lanewise import fs
from lanewise.streaming.feed import run_batches, run_feed
from lanewise.streaming.table import CleanReadingsTable
from lanewise.streaming.views import daily_volume_state, daily_volume_trend as view_trend
from lanewise.streaming.views import failure_count_state, failure_counts
from tests.conftest import BASE_TIME, raw_frame, reading


def _rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _batch_failure_counts(r):
    return r.groupBy("device_id", "reading_date").agg(
        F.count_if(F.coalesce(F.col("status") == "SENSOR_FAILURE", F.lit(False))).alias("n_failures"),
        F.count(F.lit(1)).alias("n_readings"),
    ).where("n_failures > 0")


def _land(raw, folder, cuts):
    """Write the feed as landing files, one per received_time slice."""
    lo = None
    for i, hi in enumerate(cuts + [None]):
        part = raw
        if lo is not None:
            part = part.where(F.col("received_time") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            part = part.where(F.col("received_time") < F.lit(hi).cast("timestamp_ntz"))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice={i:03d}")
        lo = hi


def test_stream_matches_batch_and_restarts(spark, scratch, data_dir):
    raw = readings_at(spark, f"{data_dir}/sf0.001")
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    landing = f"{base}/landing"
    _land(raw.where(F.col("received_time") < F.lit("2023-12-20").cast("timestamp_ntz")), landing,
          ["2023-11-10", "2023-11-25", "2023-12-05"])
    views = [daily_volume_state(spark, f"{base}/v/daily"), failure_count_state(spark, f"{base}/v/fail")]
    # Landing slices are read one file per micro-batch.
    run_feed(spark, f"{landing}/*", f"{base}/table", f"{base}/ck", views, max_files_per_trigger=1)
    first = CleanReadingsTable(spark, f"{base}/table").read()
    assert first.count() > 0
    # Later arrivals land after a stop; the restarted query resumes.
    rest = raw.where(F.col("received_time") >= F.lit("2023-12-20").cast("timestamp_ntz"))
    rest.write.mode("overwrite").parquet(f"{landing}/slice=999")
    run_feed(spark, f"{landing}/*", f"{base}/table", f"{base}/ck", views, max_files_per_trigger=1)
    run_feed(spark, f"{landing}/*", f"{base}/table", f"{base}/ck", views, max_files_per_trigger=1)

    want = clean_readings(raw)
    table = CleanReadingsTable(spark, f"{base}/table").read()
    assert _rows(table) == _rows(want)
    assert _rows(view_trend(views[0].current())) == _rows(daily_volume_trend(want))
    assert _rows(failure_counts(views[1].current())) == _rows(_batch_failure_counts(want))


def test_segments_stay_few_over_many_batches(spark, scratch):
    base = f"{scratch}/many-{uuid.uuid4().hex[:8]}"
    rows = [reading(i, lane_id=i % 4, received_time=BASE_TIME + dt.timedelta(hours=i), status=["OK", "SENSOR_FAILURE"][i % 3 == 0]) for i in range(13)]
    for row in rows:
        raw_frame(spark, [row]).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    view = failure_count_state(spark, f"{base}/view")
    run_feed(spark, f"{base}/landing", f"{base}/table", f"{base}/ck", [view], max_files_per_trigger=1, batches_per_fold=3)
    want = clean_readings(raw_frame(spark, rows))
    assert _rows(CleanReadingsTable(spark, f"{base}/table").read()) == _rows(want)
    assert _rows(failure_counts(view.current())) == _rows(_batch_failure_counts(want))
    assert fs.child_names(spark, f"{base}/table/changes") == []
    assert len(fs.partition_names(spark, view.path)) <= 3
    assert len(fs.child_names(spark, f"{view.path}/folded")) == 1
    # A batch that is already part of the fold is not added again.
    view.apply(CleanReadingsTable(spark, f"{base}/other").merge(raw_frame(spark, rows), 0), 2)
    assert _rows(failure_counts(view.current())) == _rows(_batch_failure_counts(want))


def test_corrections_replays_and_out_of_order(spark, scratch):
    base = f"{scratch}/merge-{uuid.uuid4().hex[:8]}"
    table = CleanReadingsTable(spark, f"{base}/table")
    view = failure_count_state(spark, f"{base}/v/fail")
    later = BASE_TIME + dt.timedelta(days=2)
    b0 = [reading(1, status="SENSOR_FAILURE"), reading(2, lane_id=2, received_time=later, lane_count=3)]
    # Batch 1 repeats record 1, corrects it (no longer a failure) and brings an
    # older delivery of lane 2 that must lose to the one already merged.
    b1 = [reading(1, status="SENSOR_FAILURE"), reading(3, status="OK", received_time=later),
          reading(4, lane_id=2, lane_count=99)]
    for i, rows in enumerate([b0, b1]):
        changes = table.merge(raw_frame(spark, rows), i)
        view.apply(changes, i)
        if i == 0:
            assert failure_counts(view.current()).first().n_failures == 1
    # Running batch 1 again changes nothing.
    view.apply(table.merge(raw_frame(spark, b1), 1), 1)
    got = {r.lane_id: (r.record_id, r.lane_count) for r in table.read().collect()}
    assert got == {1: (3, 10), 2: (2, 3)}
    assert failure_counts(view.current()).count() == 0
    assert view.current().first().n_rows == 2


def test_correction_writes_only_its_changes(spark, scratch):
    table = CleanReadingsTable(spark, f"{scratch}/small-{uuid.uuid4().hex[:8]}")
    table.merge(raw_frame(spark, [reading(i, lane_id=i) for i in range(1, 50)]), 0)
    table.fold()
    later = BASE_TIME + dt.timedelta(days=1)
    copies = [reading(100, lane_id=7, received_time=later, lane_count=1)] * 20
    changes = table.merge(raw_frame(spark, [*copies, reading(7, lane_id=7)]), 1)
    assert sorted((r.record_id, r.sign) for r in changes.collect()) == [(7, -1), (100, 1)]
    before = _rows(table.read())
    table.fold()
    assert _rows(table.read()) == before and len(before) == 49
    assert fs.child_names(spark, f"{table.path}/changes") == []


def _before(raw, when):
    return raw.where(F.col("received_time") < F.lit(when).cast("timestamp_ntz"))


def test_batch_upsert_resumes(spark, scratch, data_dir):
    raw = readings_at(spark, f"{data_dir}/sf0.001")
    path = f"{scratch}/upsert-{uuid.uuid4().hex[:8]}"
    first = run_batches(spark, _before(raw, "2023-11-20"), path, days=10)
    assert first.count() > 0
    done = CleanReadingsTable(spark, path).last_batch()
    out = run_batches(spark, raw, path, days=10)
    assert CleanReadingsTable(spark, path).last_batch() > done
    assert _rows(out) == _rows(clean_readings(raw))


@pytest.mark.parametrize("stop", ["_write_changes", "fold"])
def test_rows_that_arrive_after_a_stop_are_merged(spark, scratch, data_dir, monkeypatch, stop):
    raw = readings_at(spark, f"{data_dir}/sf0.001")
    path = f"{scratch}/stopped-{uuid.uuid4().hex[:8]}"

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(CleanReadingsTable, stop, stopped)
        with pytest.raises(InterruptedError):
            run_batches(spark, _before(raw, "2023-11-05"), path, days=7)
    # The new rows fall into the week whose batch was stopped.
    more = _before(raw, "2023-11-07")
    assert _rows(run_batches(spark, more, path, days=7)) == _rows(clean_readings(more))


def test_delivery_at_the_last_merged_instant(spark, scratch):
    path = f"{scratch}/instant-{uuid.uuid4().hex[:8]}"
    rows = [reading(1), reading(2, lane_id=2)]
    run_batches(spark, raw_frame(spark, rows[:1]), path)
    assert {r.record_id for r in run_batches(spark, raw_frame(spark, rows), path).collect()} == {1, 2}


def test_day_without_known_counts_stays_in_the_view(spark, scratch):
    base = f"{scratch}/null-{uuid.uuid4().hex[:8]}"
    raw = raw_frame(spark, [reading(1, lane_count=None), reading(2, cst_time=BASE_TIME + dt.timedelta(days=1))])
    view = daily_volume_state(spark, f"{base}/view")
    view.apply(CleanReadingsTable(spark, f"{base}/table").merge(raw, 0), 0)
    assert _rows(view_trend(view.current())) == _rows(daily_volume_trend(clean_readings(raw)))
    assert view_trend(view.current()).count() == 2


def test_replaced_file_is_read_in_full(spark, scratch):
    folder = f"{scratch}/replaced-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    for n in (1, 3):
        parts = f"{folder}/rows-{n}"
        raw_frame(spark, [reading(i, lane_id=i) for i in range(n)]).coalesce(1).write.parquet(parts)
        file = next(f for f in os.listdir(parts) if f.endswith(".parquet"))
        shutil.copy(f"{parts}/{file}", f"{folder}/detector_readings.parquet")
        assert stream_upsert_latest_readings(spark, folder).count() == n


def test_dates_of_one_batch_are_neither_resolved_nor_folded(spark, scratch):
    table = CleanReadingsTable(spark, f"{scratch}/apart-{uuid.uuid4().hex[:8]}")
    days = [BASE_TIME, BASE_TIME + dt.timedelta(days=1), None]
    batches = [[reading(10 * i + lane, lane_id=lane, cst_time=day) for lane in (1, 2)] for i, day in enumerate(days)]
    for i, rows in enumerate(batches):
        table.merge(raw_frame(spark, rows * 2), i)
    table.fold()
    assert fs.child_names(spark, f"{table.path}/folded") == []
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    # Corrections of two dates, of which one is unknown, beside a new date.
    late = [reading(90 + i, lane_id=1, cst_time=day, received_time=BASE_TIME + dt.timedelta(days=9)) for i, day in enumerate([*days[1:], days[1] + dt.timedelta(days=1)])]
    changes = table.merge(raw_frame(spark, late), 3)
    assert sorted((r.record_id, r.sign) for r in changes.collect()) == [(11, -1), (21, -1), (90, 1), (91, 1), (92, 1)]
    want = _rows(clean_readings(raw_frame(spark, [*sum(batches, []), *late])))
    assert _rows(table.read()) == want
    table.fold()
    assert _rows(table.read()) == want
    assert len(fs.partition_names(spark, f"{table.path}/folded/upto=3")) == 2


def test_all_files_that_have_arrived_are_one_batch(spark, scratch):
    folder = f"{scratch}/landed-{uuid.uuid4().hex[:8]}"
    raw = raw_frame(spark, [reading(i, lane_id=i) for i in range(303)])
    raw.repartitionByRange(101, "record_id").write.parquet(f"{folder}/detector_readings.parquet")
    assert stream_upsert_latest_readings(spark, folder).count() == 303
    assert fs.child_names(spark, f"{output_dir(spark, folder, 'readings_stream')}/checkpoint/commits") == ["0"]


def test_stream_reads_small_parts(spark, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    raw_frame(spark, [reading(1)]).write.parquet(f"{base}/landing")
    sizes = []

    class Watcher:
        def apply(self, changes, batch_id):
            sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes", None))

    run_feed(spark, f"{base}/landing", f"{base}/table", f"{base}/ck", [Watcher()])
    assert sizes == ["32m"] and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
