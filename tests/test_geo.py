import json

from lanewise.operators import geo as g
from lanewise.operators.clean import clean_readings
from tests.conftest import raw_frame, reading


def _counties(spark, features):
    rows = [(i + 1, name, f"C{i + 1:03d}", json.dumps(geom)) for i, (name, geom) in enumerate(features)]
    raw = spark.createDataFrame(rows, "feature_id long, county_name string, county_code string, geometry string")
    return g.parse_boundaries(raw)


def _locations(spark, pts):
    rows = [(f"S-{i}", float(lat), float(lon)) for i, (lon, lat) in enumerate(pts)]
    return spark.createDataFrame(rows, "location_id string, latitude double, longitude double")


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _county_of(spark, features, pts):
    out = g.assign_counties(_locations(spark, pts), _counties(spark, features)).collect()
    by_id = {r.location_id: r.county_name for r in out}
    return [by_id[f"S-{i}"] for i in range(len(pts))]


def test_concave_ring(spark):
    ring = [[0, 0], [4, 0], [4, 4], [2, 1], [0, 4], [0, 0]]
    got = _county_of(spark, [("A", {"type": "Polygon", "coordinates": [ring]})], [(1, 1), (2, 3), (5, 1)])
    assert got == ["A", None, None]


def test_hole_enclave_and_island(spark):
    outer = {"type": "Polygon", "coordinates": [_square(0, 0, 10, 10), _square(4, 4, 6, 6)[::-1]]}
    enclave = {"type": "Polygon", "coordinates": [_square(4, 4, 6, 6)]}
    island = {"type": "MultiPolygon", "coordinates": [[_square(20, 0, 22, 2)], [_square(30, 0, 31, 1)]]}
    got = _county_of(spark, [("Outer", outer), ("Enclave", enclave), ("Island", island)],
                     [(5, 5), (1, 1), (30.5, 0.5), (21, 1), (50, 50)])
    assert got == ["Enclave", "Outer", "Island", "Island", None]


def test_shared_border_points_get_one_county(spark):
    west = {"type": "Polygon", "coordinates": [_square(0, 0, 1, 1)]}
    east = {"type": "Polygon", "coordinates": [_square(1, 0, 2, 1)]}
    north = {"type": "Polygon", "coordinates": [_square(0, 1, 1, 2)]}
    got = _county_of(spark, [("W", west), ("E", east), ("N", north)], [(1.0, 0.5), (0.5, 1.0), (1.0, 1.0)])
    assert got == ["E", "N", None]


def test_null_coordinates_and_repeats_kept(spark):
    feats = [("A", {"type": "Polygon", "coordinates": [_square(0, 0, 1, 1)]})]
    locs = spark.createDataFrame(
        [("S-1", 0.5, 0.5), ("S-1", 0.5, 0.5), ("S-2", None, 0.5)],
        "location_id string, latitude double, longitude double",
    )
    out = sorted((r.location_id, r.county_name) for r in g.assign_counties(locs, _counties(spark, feats)).collect())
    assert out == [("S-1", "A"), ("S-1", "A"), ("S-2", None)]


def test_unsupported_geometry_rejected(spark):
    rows = [(1, "P", "C001", json.dumps({"type": "Point", "coordinates": [0, 0]})),
            (2, "Q", "C002", json.dumps({"type": "Polygon", "coordinates": [_square(0, 0, 1, 1)]}))]
    raw = spark.createDataFrame(rows, "feature_id long, county_name string, county_code string, geometry string")
    assert [r.county_id for r in g.parse_boundaries(raw).collect()] == [2]
    rej = g.rejected_boundaries(raw).collect()
    assert [r.feature_id for r in rej] == [1] and "Point" in rej[0].reason
    c = g.parse_boundaries(raw).collect()[0]
    assert (c.min_lon, c.max_lon, c.min_lat, c.max_lat) == (0, 1, 0, 1)


def test_broken_coordinates_are_rejected(spark):
    # Geometries made up with missing or unreadable parts.
    broken = [{"type": "Polygon"}, {"type": "Polygon", "coordinates": "x"}, {"type": "Polygon", "coordinates": []},
              {"type": "Polygon", "coordinates": [[[0, None], [1, 1]]]}, {"type": "MultiPolygon", "coordinates": [None]}]
    rows = [(i, "A", "C1", json.dumps(geometry)) for i, geometry in enumerate(broken)]
    raw = spark.createDataFrame(rows, "feature_id long, county_name string, county_code string, geometry string")
    assert g.parse_boundaries(raw).count() == 0
    assert {r.reason for r in g.rejected_boundaries(raw).collect()} == {"coordinates do not parse"}
    assert g.rejected_boundaries(raw).count() == len(rows)


def test_location_totals_and_duplicate_listing(spark):
    rows = [
        reading(1, device_id="A-1-N", lane_count=5, lane_id=1),
        reading(2, device_id="B-2-N", lane_count=7, lane_id=2),
        reading(3, device_id="C-3-N", lane_count=11, lane_id=3),
        reading(4, device_id="D-4-N", lane_count=13, lane_id=4),
    ]
    r = clean_readings(raw_frame(spark, rows))
    locs = spark.createDataFrame(
        [("A-1", 1.0, 1.0), ("B-2", 2.0, 2.0), ("B-2", 2.0, 2.0)], "location_id string, latitude double, longitude double")
    out = {(x.location_id, x.latitude): x.total_lane_count for x in g.location_volume(r, locs).collect()}
    assert out == {("A-1", 1.0): 5, ("B-2", 2.0): 14, (None, None): 24}
    attached = g.attach_locations(r, locs).collect()
    assert len(attached) == 5
