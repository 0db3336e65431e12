"""Readers for the detector export files: CSV readings and locations, and a
GeoJSON FeatureCollection of county boundaries.

CSV column order is not fixed by the export, and Spark applies an explicit CSV
schema by position, so the CSV is read as text by header and each column is
cast by name.  `try_cast` turns an unparsable cell into NULL instead of failing
the job.  Headers match in any case; a missing column is an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise.schema import (
    CSV_LOCATIONS_HEADERS,
    CSV_READINGS_HEADERS,
    RAW_READINGS_SCHEMA,
)

# Spellings that later exports use for the same columns.
CORRECTED_HEADERS = {"start-time": "start_time"}

# Wall-clock timestamps in the export: date, time and up to six fraction digits.
_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"


def _wall_clock(text):
    """A zone-less timestamp from 'yyyy-MM-dd HH:mm:ss[.SSSSSS]' text, built
    from its fields so no session time zone is involved; NULL when the text
    does not match or names an impossible time."""
    part = [F.regexp_extract(text, _TIMESTAMP_PATTERN, i) for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(
        part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
        part[3].cast("int"), part[4].cast("int"), part[5].cast("decimal(8,6)"),
    )
    # try_make_timestamp_ntz would roll second 60 over into the next minute.
    return F.when(text.rlike(_TIMESTAMP_PATTERN) & (part[5].cast("decimal(8,6)") < 60), ts)


def _header_columns(df: DataFrame, names: dict, optional=()) -> dict:
    """The file's own spelling of the header of each column in `names`."""
    spelled = {column.strip().lower(): column for column in df.columns}
    found = {}
    for header, name in names.items():
        if header.lower() in spelled:
            found.setdefault(name, spelled[header.lower()])
    missing = [name for name in dict.fromkeys(names.values()) if name not in found and name not in optional]
    if missing:
        raise ValueError(f"the file has no column for {', '.join(missing)}; its headers are {', '.join(df.columns)}")
    return found


def _typed_from_text(df: DataFrame, names: dict, types: dict, optional=()) -> DataFrame:
    headers = _header_columns(df, names, optional)
    cols = []
    for name in dict.fromkeys(names.values()):
        t = types[name]
        if name not in headers:
            cols.append(F.lit(None).cast(t).alias(name))
            continue
        text = F.col(f"`{headers[name]}`")
        if isinstance(t, T.TimestampNTZType):
            cols.append(_wall_clock(text).alias(name))
        elif isinstance(t, T.StringType):
            cols.append(text.alias(name))
        else:
            cols.append(text.try_cast(t).alias(name))
    return df.select(*cols)


def read_readings_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Readings from a detector export CSV with the source headers
    ("device-id", "start-ime", ...), renamed to the table's names.

    With infer=True the types come from Spark's schema inference (an extra
    pass over the file); otherwise from the readings schema, but for speeds,
    which exports may give with fractions.  A `record_id` or `received_time`
    column is kept when the file has one.
    """
    raw = spark.read.option("header", True).option("inferSchema", infer).csv(path)
    types = {f.name: f.dataType for f in RAW_READINGS_SCHEMA.fields} | {"lane_speed": T.DoubleType()}
    names = {"record_id": "record_id", **CSV_READINGS_HEADERS, **CORRECTED_HEADERS, "received_time": "received_time"}
    optional = ("record_id", "received_time")
    if infer:
        headers = _header_columns(raw, names, optional)
        order = [name for name in dict.fromkeys(names.values()) if name in headers]
        return raw.select(*[F.col(f"`{headers[name]}`").alias(name) for name in order])
    return _typed_from_text(raw, names, types, optional)


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write readings as a detector export CSV with the source headers."""
    back = {v: k for k, v in CSV_READINGS_HEADERS.items()}
    cols = [F.col(c).alias(back.get(c, c)) for c in readings.columns]
    (
        readings.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_locations_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Site locations from the location CSV ("Infodevice-Id", "Latitude",
    "Longitude"), as location_id, latitude, longitude."""
    raw = spark.read.option("header", True).option("inferSchema", infer).csv(path)
    types = {"location_id": T.StringType(), "latitude": T.DoubleType(), "longitude": T.DoubleType()}
    if infer:
        headers = _header_columns(raw, CSV_LOCATIONS_HEADERS)
        return raw.select(*[F.col(f"`{header}`").alias(name) for name, header in headers.items()])
    return _typed_from_text(raw, CSV_LOCATIONS_HEADERS, types)


def read_boundaries_geojson(
    spark: SparkSession, path: str, name_property: str = "county_name"
) -> DataFrame:
    """County boundaries from a GeoJSON FeatureCollection file.

    Returns the same columns as the boundaries table (feature_id, county_name,
    county_code, geometry), with geometry kept as GeoJSON text so the parsing
    rules of `operators.geo.parse_boundaries` apply to both sources.  The
    schema is explicit: a geometry read into a string field keeps its raw
    JSON, whatever the nesting depth of its coordinates.  The feature id is
    the feature's position in the collection, counted from 1.
    """
    schema = T.StructType([
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
            T.StructField("geometry", T.StringType()),
        ]))),
    ])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    features = doc.select(F.posexplode("features").alias("pos", "feature"))
    props = F.col("feature.properties")
    return features.select(
        (F.col("pos") + 1).cast("bigint").alias("feature_id"),
        props[name_property].alias("county_name"),
        props["county_code"].alias("county_code"),
        F.col("feature.geometry").alias("geometry"),
    )
