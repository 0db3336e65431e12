"""From raw deliveries to clean readings.

The feed delivers a reading (one lane, one interval) one or more times: exact
repeats of a record, and corrections that carry a new record_id and a later
received_time.  The clean table keeps one row per reading, the latest
delivery, and adds decoded clocks, the reading's date and hour, and its site.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.ids import site_key
from lanewise.functions.time import clock_text, reading_date, reading_hour
from lanewise.schema import CLEAN_READINGS_COLUMNS, RAW_READINGS_COLUMNS, READING_IDENTITY_SORTED

_RANK = "_delivery_rank"


def delivery_order():
    """Newest delivery first: latest received_time, then largest record_id."""
    return [F.col("received_time").desc(), F.col("record_id").desc()]


def latest_delivery(raw: DataFrame, identity=READING_IDENTITY_SORTED) -> DataFrame:
    """Keep the newest delivery of each reading.

    Readings are identified by `identity`, NULL matching NULL (window
    partitions group NULLs together).  Spark plans `row_number() = 1` with a
    partial per-partition limit before the shuffle, so a key delivered many
    times sends at most one row per map task over the network.
    """
    w = Window.partitionBy(*identity).orderBy(*delivery_order())
    return raw.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def derive_fields(df: DataFrame) -> DataFrame:
    """Add start_clock, end_clock, reading_date, reading_hour and site_key, and
    turn NaN occupancy into NULL.  Other values are left as delivered."""
    return derive_fields_keep(df, [])


def derive_fields_keep(df: DataFrame, keep) -> DataFrame:
    """`derive_fields`, also passing through the columns in `keep`."""
    occupancy = F.col("lane_occupancy")
    out = df.withColumns(
        {
            "lane_occupancy": F.when(~F.isnan(occupancy), occupancy),
            "start_clock": clock_text("start_time"),
            "end_clock": clock_text("end_time"),
            "reading_date": reading_date("cst_time", "month", "day"),
            "site_key": site_key("device_id"),
        }
    )
    out = out.withColumn("reading_hour", reading_hour("reading_date", "start_time"))
    return out.select(*CLEAN_READINGS_COLUMNS, *keep)


def derive_by_date(kept: DataFrame, date: str, keep=()) -> DataFrame:
    """`derive_fields` of rows gathered by the date of cst_time, in column `date`.

    Rebalancing gathers a date in few files and still splits a large one.  Fields
    are derived after it, so they are not shuffled.
    """
    dated = kept.withColumn(date, F.to_date("cst_time")).hint("rebalance", date)
    return derive_fields_keep(dated, [*keep, date])


def clean_readings(raw: DataFrame) -> DataFrame:
    """Clean readings: the latest delivery of each reading with derived fields."""
    return derive_fields(latest_delivery(raw.select(*RAW_READINGS_COLUMNS)))
