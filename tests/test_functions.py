import datetime as dt

from pyspark.sql import functions as F

from lanewise.functions.ids import site_key
from lanewise.functions.time import clock_text, reading_date, reading_hour, weekday


def test_clock_text_valid_values(spark):
    df = spark.createDataFrame([(0,), (500,), (93000,), (235959,)], "v int")
    got = [r[0] for r in df.select(clock_text("v")).collect()]
    assert got == ["00:00:00", "00:05:00", "09:30:00", "23:59:59"]


def test_clock_text_invalid_values_are_null(spark):
    df = spark.createDataFrame([(240000,), (126000,), (120060,), (1234567,), (-1,), (None,)], "v int")
    assert [r[0] for r in df.select(clock_text("v")).collect()] == [None] * 6


def test_reading_date_impossible_date_is_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 11, 30, 1, 0), 11, 31, 10000), (dt.datetime(2023, 11, 30, 1, 0), 11, 30, 10000),
         (None, 11, 30, 0), (dt.datetime(2023, 12, 1, 1, 0), 12, None, 0)],
        "ts timestamp_ntz, m int, d int, st int",
    )
    out = df.select(reading_date("ts", "m", "d").alias("rd")).collect()
    assert [r.rd for r in out] == [None, dt.date(2023, 11, 30), None, None]


def test_reading_hour_keeps_date_when_clock_invalid(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 30), 126000), (dt.date(2023, 11, 30), 93000)], "rd date, st int")
    out = df.select(reading_hour("rd", "st").alias("h")).collect()
    assert out[0].h is None
    assert out[1].h == dt.datetime(2023, 11, 30, 9, 0)


def test_site_key_cases(spark):
    ids = [("WV-1-N",), ("WV-1",), ("WV-1-N-X",), ("WV",), (None,), (" WV-1-N",), ("WV--N",)]
    df = spark.createDataFrame(ids, "d string")
    got = [r[0] for r in df.select(site_key("d")).collect()]
    assert got == ["WV-1", "WV-1", "WV-1", None, None, " WV-1", "WV-"]


def test_weekday_is_iso(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 13),), (dt.date(2023, 11, 19),)], "d date")
    assert [r[0] for r in df.select(weekday(F.col("d"))).collect()] == [1, 7]


def test_preparation_steps(spark):
    from lanewise.operators.prepare import add_time_buckets, decode_clocks, normalize_columns, parse_device_id

    df = spark.createDataFrame(
        [("WV-1-N", 93000, 0, dt.datetime(2023, 11, 16, 9, 30), 11, 16)],
        "`device-id` string, `start-ime` int, `end-time` int, `cst-time` timestamp_ntz, month int, day int",
    )
    out = df.transform(normalize_columns).transform(decode_clocks).transform(parse_device_id)
    out = out.transform(add_time_buckets).collect()[0]
    assert (out.start_clock, out.end_clock, out.site_key, out.device_direction) == ("09:30:00", "00:00:00", "WV-1", "N")
    assert out.reading_hour == dt.datetime(2023, 11, 16, 9, 0)
    fixed = df.transform(normalize_columns).transform(lambda d: add_time_buckets(d, year=2022)).collect()[0]
    assert fixed.reading_date == dt.date(2022, 11, 16)


def test_project_columns(spark):
    from lanewise.operators.prepare import project_columns

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_columns(df, keep=["c", "a"]).columns == ["c", "a"]
    assert project_columns(df, drop=["b"]).columns == ["a", "c"]
    assert project_columns(df, keep=["a", "b"], drop=["b"]).columns == ["a"]
