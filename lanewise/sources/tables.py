"""Parquet tables of a dataset folder.

A dataset folder holds one Parquet table per name: detector_readings,
detector_locations and county_boundaries.  Reading with an explicit schema
skips schema inference and fails fast if the feed changes a column's type.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.schema import BOUNDARIES_SCHEMA, LOCATIONS_SCHEMA, RAW_READINGS_SCHEMA

READINGS_TABLE = "detector_readings"
LOCATIONS_TABLE = "detector_locations"
BOUNDARIES_TABLE = "county_boundaries"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table `name` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings exactly as delivered, with the feed's twenty columns."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def read_raw_locations(spark: SparkSession, path: str) -> DataFrame:
    """Raw site location list."""
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(path)


def read_raw_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Raw county boundaries, one GeoJSON geometry text per county."""
    return spark.read.schema(BOUNDARIES_SCHEMA).parquet(path)


def readings_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_readings(spark, table_path(folder, READINGS_TABLE))


def locations_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_locations(spark, table_path(folder, LOCATIONS_TABLE))


def boundaries_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_boundaries(spark, table_path(folder, BOUNDARIES_TABLE))
