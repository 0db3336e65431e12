import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lanewise.operators import distributions as d


def _values(spark, vals, name="lane_speed"):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(vals)],
                                 f"record_id long, {name} double")


def test_exact_quartiles_and_fences(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 6, 7, 12])
    row = d.iqr_fences(df, ["lane_speed"]).collect()[0]
    assert (row.q1, row.q3, row.lower_fence, row.upper_fence, row.n_values) == (2, 6, -4, 12, 8)
    flagged = d.flag_outliers(df, ["lane_speed"]).where("total_outliers > 0").count()
    assert flagged == 0


def test_outlier_above_fence_and_null_scores_zero(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 6, 7, 13, None])
    out = {r.record_id: r.total_outliers for r in d.flag_outliers(df, ["lane_speed"]).collect()}
    assert out[7] == 1 and out[8] == 0 and sum(out.values()) == 1


def test_empty_column_has_no_fences(spark):
    df = _values(spark, [None, None])
    row = d.iqr_fences(df, ["lane_speed"]).collect()[0]
    assert row.n_values == 0 and row.q1 is None
    assert {r.total_outliers for r in d.flag_outliers(df, ["lane_speed"]).collect()} == {0}


def test_box_stats_interpolate(spark):
    rows = [(dt.date(2023, 11, 1), float(v), 1, 1.0) for v in [1, 2, 3, 4, 5, 6, 7, 12]]
    totals = spark.createDataFrame(rows, "reading_date date, total_speed double, total_count long, total_occupancy double")
    out = d.daily_box_stats(totals, ["total_speed"]).collect()[0]
    assert (out.q1, out.q3, out.whisker_low, out.whisker_high, out.n_fliers) == (2.75, 6.25, 1.0, 7.0, 1)


def test_measure_pairs_bins(spark):
    rows = [(float(x), 5, 1.0) for x in [0, 10, 19.99, 20]]
    totals = spark.createDataFrame(rows, "total_speed double, total_count long, total_occupancy double")
    out = {(r.pair, r.x_bin, r.y_bin): r.n_points for r in d.measure_pairs(totals).collect()}
    assert out[("speed_count", 0, 0)] == 1
    assert out[("speed_count", 19, 0)] == 2
    assert out[("speed_count", 10, 0)] == 1
    assert out[("count_occupancy", 0, 0)] == 4


def test_approx_quartiles_are_close(spark):
    vals = list(range(1000))
    df = _values(spark, vals)
    row = d.approx_iqr_fences(df, ["lane_speed"]).collect()[0]
    exact = d.iqr_fences(df, ["lane_speed"]).collect()[0]
    assert abs(row.q1 - exact.q1) <= 10 and abs(row.q3 - exact.q3) <= 10
    assert row.q1 in vals and row.n_values == 1000


def test_exact_quartiles_on_many_distinct_values(spark):
    rng = random.Random(3)
    vals = [round(rng.lognormvariate(0, 1), 6) for _ in range(5000)] + [1.0] * 700 + [None] * 5
    df = _values(spark, vals)
    row = d.iqr_fences(df, ["lane_speed"]).collect()[0]
    known = sorted(v for v in vals if v is not None)
    n = len(known)

    def disc(p):
        return next(v for i, v in enumerate(known, 1) if i * 100 >= p * n)

    assert (row.n_values, row.q1, row.q3) == (n, disc(25), disc(75))


def test_box_stats_of_many_days_equal_sparks_percentile(spark):
    rng = random.Random(8)
    days = [None, *(dt.date(2023, 11, day) for day in range(1, 8))]
    rows = [(rng.choice(days), rng.choice([None, 5.0, rng.gauss(0, 9)])) for _ in range(3000)]
    totals = spark.createDataFrame(rows, "reading_date date, total_speed double")
    out = {r.reading_date: r for r in d.daily_box_stats(totals, ["total_speed"]).collect()}
    exact = totals.groupBy("reading_date").agg(F.percentile("total_speed", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"), F.count("total_speed").alias("n"))
    assert len(out) == len(days)
    for r in exact.collect():
        row = out[r.reading_date]
        assert row.n_values == r.n
        assert [row.q1, row.median, row.q3] == pytest.approx(r.q)
