import json

import pytest
from pyspark.sql import functions as F

from lanewise.operators.clean import clean_readings
from lanewise.operators.geo import parse_boundaries
from lanewise.sources import (
    read_boundaries_geojson,
    read_locations_csv,
    read_raw_readings,
    read_readings_csv,
    schema_overview,
    table_path,
    write_readings_csv,
)
from lanewise.schema import RAW_READINGS_COLUMNS
from tests.conftest import raw_frame, reading


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_readings_csv_round_trip(spark, scratch):
    rows = [reading(1), reading(2, lane_id=2, lane_speed=None, status="sensor_failure"), reading(3, lane_id=3)]
    raw = raw_frame(spark, rows)
    path = f"{scratch}/csv_round_trip"
    write_readings_csv(raw, path)
    header = spark.read.text(path).first()[0]
    assert "start-ime" in header and "lane-occupancy" in header
    back = read_readings_csv(spark, path)
    assert back.columns == RAW_READINGS_COLUMNS
    assert _rows(back) == _rows(raw)


def test_readings_csv_headers_and_fractions(spark, scratch):
    path = f"{scratch}/csv_headers"
    raw = raw_frame(spark, [reading(1)])
    write_readings_csv(raw.withColumn("lane_speed", F.lit(61.5)), path)
    written = spark.read.option("header", True).csv(path)
    renamed = written.toDF(*[{"start-ime": "Start-Time"}.get(c, c.title()) for c in written.columns])
    renamed.write.option("header", True).csv(f"{path}_renamed")
    row = read_readings_csv(spark, f"{path}_renamed").first()
    assert (row.lane_speed, row.start_time, row.lane_occupancy) == (61.5, 80000, 5.0)
    assert clean_readings(read_readings_csv(spark, f"{path}_renamed")).first().lane_speed == 61.5
    renamed.drop("Lane-Count").write.option("header", True).csv(f"{path}_missing")
    with pytest.raises(ValueError, match="lane_count"):
        read_readings_csv(spark, f"{path}_missing")


def test_locations_csv(spark, scratch):
    path = f"{scratch}/locations_csv"
    spark.createDataFrame([("A-1", 41.5, -93.25)], "`Infodevice-Id` string, Latitude double, Longitude double") \
        .write.mode("overwrite").option("header", True).csv(path)
    out = read_locations_csv(spark, path).collect()
    assert [tuple(r) for r in out] == [("A-1", 41.5, -93.25)]


def test_geojson_feature_collection(spark, scratch):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"county_name": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"county_name": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]]]}},
    ]}
    path = f"{scratch}/counties.geojson"
    with open(path, "w") as fh:
        json.dump(doc, fh)
    counties = parse_boundaries(read_boundaries_geojson(spark, path)).orderBy("county_id").collect()
    assert [c.county_name for c in counties] == ["A", "B"]
    assert counties[1].polygons == [[[[2.0, 2.0], [3.0, 2.0], [3.0, 3.0], [2.0, 2.0]]]]
    assert counties[0].max_lat == 1.0


def test_schema_overview(spark, data_dir):
    stored = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "detector_readings"))
    out = schema_overview(spark, stored).collect()
    assert out[0].position == 1 and out[0].column_name == "record_id" and out[0].data_type == "bigint"
    assert {r.data_type for r in out} >= {"string", "int", "double", "timestamp_ntz"}


def test_explicit_schema_read(spark, data_dir):
    raw = read_raw_readings(spark, table_path(f"{data_dir}/sf0.001", "detector_readings"))
    assert raw.columns == RAW_READINGS_COLUMNS
    assert clean_readings(raw).count() > 0


def test_readings_csv_with_inferred_types(spark, scratch):
    rows = [reading(1), reading(2, lane_id=2, lane_occupancy=0.0, lane_count=4)]
    path = f"{scratch}/csv_inferred"
    write_readings_csv(raw_frame(spark, rows), path)
    back = read_readings_csv(spark, path, infer=True)
    assert back.columns == RAW_READINGS_COLUMNS
    clean = clean_readings(back).orderBy("record_id").collect()
    assert [r.start_clock for r in clean] == ["08:00:00", "08:00:00"]
    assert clean[1].lane_count == 4 and clean[0].site_key == "TQ-1"


def test_wall_clock_parsing(spark):
    import datetime as dt

    from lanewise.sources.files import _wall_clock

    texts = ["2023-11-05 01:30:00", "2023-03-12 02:30:00.250000", "2023-11-31 00:00:00", "2023-11-05 01:30:60",
             "not a time", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = [r[0] for r in df.select(_wall_clock(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2023, 11, 5, 1, 30), dt.datetime(2023, 3, 12, 2, 30, 0, 250000), None, None, None, None]
