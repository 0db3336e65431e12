"""Column-level preparation steps, each usable with `DataFrame.transform`.

`clean.derive_fields` applies the same rules in one projection; these
functions expose the steps one at a time for readings that arrive with other
layouts (for example export CSVs with source headers).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.ids import device_id_parts, site_key
from lanewise.functions.time import clock_hour, clock_text
from lanewise.schema import CSV_READINGS_HEADERS


def project_columns(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Keep the `keep` columns (in that order) and/or drop the `drop` ones."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename export headers ("device-id", the misspelt "start-ime", ...) to
    the table's snake_case names; other columns are left as they are."""
    present = {h: n for h, n in CSV_READINGS_HEADERS.items() if h in df.columns and h != n}
    return df.withColumnsRenamed(present) if present else df


def decode_clocks(df: DataFrame) -> DataFrame:
    """Add start_clock and end_clock ('HH:mm:ss') from the HHmmss integers
    start_time and end_time; invalid clocks give NULL."""
    return df.withColumns({"start_clock": clock_text("start_time"), "end_clock": clock_text("end_time")})


def add_time_buckets(df: DataFrame, year: int = None) -> DataFrame:
    """Add reading_date (year, month and day columns) and reading_hour (that
    date at the start clock's hour).  The year is the year of cst_time
    unless a fixed `year` is given.  Impossible dates and invalid clocks
    give NULL."""
    y = F.year("cst_time") if year is None else F.lit(year)
    date = F.try_make_timestamp_ntz(y, F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    hour = F.try_make_timestamp_ntz(y, F.col("month"), F.col("day"), clock_hour("start_time"), F.lit(0), F.lit(0))
    return df.withColumns({"reading_date": date, "reading_hour": hour})


def parse_device_id(df: DataFrame) -> DataFrame:
    """Add the three '-'-separated parts of device_id (route, site number,
    direction; NULL past the end) and site_key, the first two joined."""
    parts = device_id_parts("device_id")
    return df.withColumns(
        {
            "device_route": F.get(parts, 0),
            "device_site": F.get(parts, 1),
            "device_direction": F.get(parts, 2),
            "site_key": site_key("device_id"),
        }
    )
