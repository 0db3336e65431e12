"""Readers for the raw tables, always with an explicit schema."""

from lanewise.sources.tables import (
    table_path,
    read_raw_readings,
    read_raw_locations,
    read_raw_boundaries,
)
from lanewise.sources.files import (
    read_readings_csv,
    read_locations_csv,
    read_boundaries_geojson,
    write_readings_csv,
)
from lanewise.sources.schema_info import schema_overview

__all__ = [
    "table_path",
    "read_raw_readings",
    "read_raw_locations",
    "read_raw_boundaries",
    "read_readings_csv",
    "read_locations_csv",
    "read_boundaries_geojson",
    "write_readings_csv",
    "schema_overview",
]
