"""Estimated volumes and nearest sites on small made-up tables."""

import datetime as dt
import math
import random

import pytest

from lanewise.operators import nearest, volumes
from lanewise.plans.lanes import missing_volume_estimates
from lanewise.plans.readings import clean_readings_at


def test_estimates_beat_the_lanes_hourly_mean(spark, data_dir):
    """Every lane and hour occurs once, and hidden hours are estimated better than by their mean."""
    hours = volumes.lane_hours(clean_readings_at(spark, f"{data_dir}/sf0.01"))
    errors = volumes.estimate_errors(hours).first()
    assert errors.n_hidden > 100 and errors.rmse < 0.9 * errors.rmse_of_lane_mean
    filled = missing_volume_estimates(spark, f"{data_dir}/sf0.01")
    n_lanes, n_hours = (hours.select(*c).distinct().count() for c in (volumes.LANE, ["reading_hour"]))
    assert filled.count() == n_lanes * n_hours == filled.dropDuplicates([*volumes.LANE, "reading_hour"]).count()
    assert filled.where("(avg_count is null) = (estimate is null) or estimate < 0 or isnan(estimate)").count() == 0


def test_lanes_without_traffic_or_usual_hours(spark):
    start = dt.datetime(2023, 11, 6)
    rows = [("A", 1, start + dt.timedelta(hours=h), 12.0 if h % 24 == 8 else 4.0) for h in range(48)]
    rows += [("B", 1, start + dt.timedelta(hours=1), 8.0), ("C", 1, start, 0.0)]
    hours = spark.createDataFrame(rows, "detector_id string, lane_id int, reading_hour timestamp_ntz, avg_count double")
    found = {(r.detector_id, r.reading_hour): r for r in volumes.complete_volumes(hours).collect()}
    assert len(found) == 3 * 48
    at_eight, at_nine = (found["B", start + dt.timedelta(hours=h)].estimate for h in (8, 9))
    assert at_eight == pytest.approx(3 * at_nine) and found["C", start + dt.timedelta(hours=8)].estimate == 0
    assert found["A", start].estimate is None
    assert volumes.complete_volumes(hours.where("false")).count() == 0


def km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_sites_equal_a_full_comparison(spark):
    """Clusters far apart, both poles, the date line, sites listed twice and equal distances."""
    rng = random.Random(3)
    places = [(f"S{rng.randrange(60)}", max(-90.0, min(90.0, lat + rng.gauss(0, 0.5))), (lon + rng.gauss(0, 0.5) + 180) % 360 - 180) for lat, lon in ((40, -90), (-30, 179.9), (89.9, 0), (0, 0)) for _ in range(25)]
    places += [("N1", -89.0, 10.0), ("T1", 10.0, 50.0), ("T2", 10.0, 50.0), ("T0", 10.0, 50.0), ("X", 91.0, 0.0), ("X", None, 0.0)]
    reported = {site: float(i) for i, site in enumerate(sorted({p[0] for p in places})) if i % 3}
    found = nearest.nearest_site_volume(spark.createDataFrame([*reported.items()], "site string, volume double"), spark.createDataFrame(places, "infodevice_id string, latitude double, longitude double")).collect()
    valid = {p for p in places if p[1] is not None and p[1] <= 90}
    assert len(found) == len(valid)
    for r in found:
        distances = {}
        for site, *at in valid:
            if site != r.infodevice_id and site in reported:
                distances[site] = min(km((r.latitude, r.longitude), at), distances.get(site, math.inf))
        best = sorted((round(d, 6), site) for site, d in distances.items())[:3]
        assert r.own_count == reported.get(r.infodevice_id)
        assert r.estimate == pytest.approx(sum(reported[site] for _, site in best) / 3) and r.nearest_km == pytest.approx(best[0][0], abs=1e-5)


def test_fewer_sites_than_asked_for(spark):
    places = spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0), ("C", -80.0, 170.0)], "infodevice_id string, latitude double, longitude double")
    found = {r.infodevice_id: r.estimate for r in nearest.nearest_site_volume(spark.createDataFrame([("A", 5.0)], "site string, volume double"), places).collect()}
    assert found == {"A": None, "B": 5.0, "C": 5.0}
    assert nearest.nearest_site_volume(spark.createDataFrame([], "site string, volume double"), places).where("estimate is null").count() == 3
