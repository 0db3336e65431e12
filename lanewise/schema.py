"""Column names and types of the raw and clean readings tables."""

from pyspark.sql import types as T

# Raw per-lane readings as the feed delivers them, in table order.
RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("detector_id", T.StringType()),
        T.StructField("lane_id", T.IntegerType()),
        T.StructField("link_direction", T.StringType()),
        T.StructField("date_raw", T.IntegerType()),
        T.StructField("time_raw", T.IntegerType()),
        T.StructField("start_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
        T.StructField("cst_time", T.TimestampNTZType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("lane_count", T.IntegerType()),
        T.StructField("lane_occupancy", T.DoubleType()),
        T.StructField("lane_speed", T.IntegerType()),
        T.StructField("small_class_count", T.IntegerType()),
        T.StructField("medium_class_count", T.IntegerType()),
        T.StructField("large_class_count", T.IntegerType()),
        T.StructField("received_time", T.TimestampNTZType()),
    ]
)

RAW_READINGS_COLUMNS = [f.name for f in RAW_READINGS_SCHEMA.fields]

# Columns that ingest adds to every clean reading.
DERIVED_COLUMNS = ["start_clock", "end_clock", "reading_date", "reading_hour", "site_key"]

CLEAN_READINGS_COLUMNS = RAW_READINGS_COLUMNS + DERIVED_COLUMNS

# A reading is one lane's interval; the feed may deliver it several times.
READING_IDENTITY = ["device_id", "detector_id", "lane_id", "cst_time"]

# The same key, ordered for sorting: the timestamp first gives Spark's sorter
# a numeric, high-cardinality prefix to compare, instead of device ids that
# share long common prefixes.
READING_IDENTITY_SORTED = ["cst_time", "lane_id", "detector_id", "device_id"]

# A physical lane of a detector.
LANE = ["device_id", "detector_id", "lane_id"]

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("infodevice_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

# Status text of a failed sensor; matched exactly, case and spaces included.
SENSOR_FAILURE = "SENSOR_FAILURE"

# The five-minute reporting interval of the detectors.
INTERVAL_MINUTES = 5
INTERVALS_PER_DAY = 24 * 60 // INTERVAL_MINUTES

# Header names of the detector export CSV, mapped to our column names.  The
# export misspells the start-time header as "start-ime".
CSV_READINGS_HEADERS = {
    "device-id": "device_id",
    "detector-id": "detector_id",
    "lane-id": "lane_id",
    "link-direction": "link_direction",
    "date": "date_raw",
    "time": "time_raw",
    "start-ime": "start_time",
    "end-time": "end_time",
    "cst-time": "cst_time",
    "month": "month",
    "day": "day",
    "status": "status",
    "lane-count": "lane_count",
    "lane-occupancy": "lane_occupancy",
    "lane-speed": "lane_speed",
    "small-class-count": "small_class_count",
    "medium-class-count": "medium_class_count",
    "large-class-count": "large_class_count",
}

# Header names of the site location CSV.
CSV_LOCATIONS_HEADERS = {
    "Infodevice-Id": "location_id",
    "Latitude": "latitude",
    "Longitude": "longitude",
}
