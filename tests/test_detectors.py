"""Drift points, profile groups and speed summaries on small made-up readings."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from lanewise.operators import detector_levels as levels
from lanewise.operators import speed_summaries as summaries


def all_cuts(n, shortest):
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            if all(b - a >= shortest for a, b in zip([0, *cuts], [*cuts, n], strict=True)):
                yield [0, *cuts]
    if n < shortest:
        yield [0]


def cost(values, starts, price):
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(values, starts[1:]))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 11, 14])
def test_cuts_equal_an_exhaustive_search(n):
    rng = np.random.default_rng(n)
    for _ in range(30):
        values = np.repeat(rng.normal(size=n), rng.integers(1, 6, n))[:n] + rng.normal(size=n) / 5
        found = levels.cheapest_cut(values, 3, 0.2)
        assert found in list(all_cuts(n, 3))
        assert cost(values, found, 0.2) == pytest.approx(min(cost(values, cut, 0.2) for cut in all_cuts(n, 3)))


def test_a_lasting_shift_is_found(spark):
    """Counts double for good on 2023-11-15; gaps and a lane that goes silent don't matter."""
    rows = []
    for day in range(28):
        for hour in range(24):
            for lane, scale in ((1, 1), (2, 3)):
                if (day + hour) % 5 and not (lane == 2 and day in (3, 20)):
                    rows.append(("D1", lane, dt.datetime(2023, 11, 1 + day, hour), "OK", scale * (hour + 1) * (2 if day >= 14 else 1)))
    rows += [("D2", 1, dt.datetime(2023, 11, 1), "OK", 0), ("D3", 1, dt.datetime(2023, 11, 1), "OK", 4), ("D3", 1, dt.datetime(2023, 11, 2), "SENSOR_FAILURE", 9)]
    r = spark.createDataFrame(rows, "detector_id string, lane_id int, reading_hour timestamp_ntz, status string, lane_count int")
    found = sorted(levels.level_stretches(levels.daily_levels(r)).collect())
    assert [(x.detector_id, x.start_date.day, x.end_date.day, x.n_dates) for x in found] == [("D1", 1, 14, 14), ("D1", 15, 28, 14), ("D3", 1, 1, 1)]
    assert found[1].level > 1.9 * found[0].level and found[2].level == 1


def profile_rows(rng, n):
    """Detectors of four shapes, with ids in random order."""
    shapes = [np.roll(np.r_[np.full(10, 4.0), np.full(38, 0.2)], turn) for turn in (0, 12, 24, 36)]
    ids = rng.sample(range(1000), n)
    return [(f"D{i}", (shapes[i % 4] + np.array([rng.random() / 20 for _ in range(48)])).tolist()) for i in ids]


def test_planted_groups_are_found_whatever_the_order(spark):
    rows = profile_rows(random.Random(4), 60)
    results = []
    for parts, some in ((1, rows), (7, rows[::-1])):
        table = spark.createDataFrame(some, "detector_id string, profile array<double>").repartition(parts)
        results.append({r.detector_id: r.group_id for r in levels.profile_groups(table).collect()})
    assert results[0] == results[1]
    assert len({(int(d[1:]) % 4, g) for d, g in results[0].items()}) == 4 and set(results[0].values()) == {1, 2, 3, 4}


def test_groups_are_stable(spark, data_dir):
    from lanewise.plans.detectors import detector_profile_groups

    rows = detector_profile_groups(spark, f"{data_dir}/sf0.01").collect()
    groups = {g: np.mean([r.profile for r in rows if r.group_id == g], axis=0) for g in {r.group_id for r in rows}}
    assert len(groups) == 4
    for r in rows:
        distances = {g: np.linalg.norm(np.array(r.profile) - mean) for g, mean in groups.items()}
        assert distances[r.group_id] <= min(distances.values()) + 1e-6 and np.mean(r.profile) == pytest.approx(1)


def test_few_profiles(spark):
    schema = "detector_id string, profile array<double>"
    assert levels.profile_groups(spark.createDataFrame([], schema)).count() == 0
    assert levels.profile_groups(spark.createDataFrame([("A", [1.0]), ("B", [1.0])], schema)).count() == 2


def speeds(spark, rows):
    return spark.createDataFrame(rows, "site_key string, reading_date date, lane_speed int")


def test_percentiles_of_every_period(spark, scratch):
    rng = random.Random(9)
    first = dt.date(2023, 11, 28)
    rows = [(rng.choice("ABB"), first + dt.timedelta(rng.randrange(12)), int(rng.gauss(60, 15))) for _ in range(40_000)]
    rows += [("C", dt.date(2023, 12, 3), 50), ("C", dt.date(2023, 12, 4), 70), ("C", None, 1), (None, first, 1), ("C", first, None)]
    path = f"{scratch}/speed-summaries"
    summaries.add_days(speeds(spark, [r for r in rows if r[1] != dt.date(2023, 12, 4)]), path)
    summaries.add_days(speeds(spark, [("A", dt.date(2023, 12, 4), 1)]), path)
    # A date added again replaces its own summaries only.
    summaries.add_days(speeds(spark, [r for r in rows if r[1] == dt.date(2023, 12, 4)]), path)
    found = summaries.speed_percentiles(summaries.read_days(spark, path)).collect()
    expected = {}
    for site, date, speed in rows:
        if site and date and speed is not None:
            for key in ((site, "week", date - dt.timedelta(date.weekday())), (site, "month", date.replace(day=1)), (site, "all", first)):
                expected.setdefault(key, []).append(speed)
    assert {(r.site_key, r.period, r.period_start) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        values = np.array(expected[r.site_key, r.period, r.period_start])
        assert r.n_values == len(values)
        for rank, value in ((0.15, r.p15), (0.5, r.p50), (0.85, r.p85)):
            assert value in values
            assert (values < value).sum() <= (rank + 0.01) * len(values) and (values <= value).sum() >= (rank - 0.01) * len(values)
