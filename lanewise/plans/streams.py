"""Incremental jobs: batch upserts and the streaming feed with its views."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans.readings import over_clean
from lanewise.plans.readings import INGEST_READINGS_SQL
from lanewise.plans.trends import DAILY_VOLUME_TREND_SQL
from lanewise.plans_support import output_dir
from lanewise.sources.tables import READINGS_TABLE, readings_at, table_path
from lanewise import fs
from lanewise.streaming.feed import run_batches, run_feed
from lanewise.streaming.table import CleanReadingsTable
from lanewise.streaming.views import (
    daily_volume_state,
    daily_volume_trend,
    failure_count_state,
    failure_counts,
)


def upsert_latest_readings(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Merge the raw feed into the clean table in batches of `days` days of
    delivery; a rerun resumes after the last merged batch.  Returns the clean
    table."""
    out = output_dir(spark, folder, "upsert_latest_readings")
    return run_batches(spark, readings_at(spark, folder), f"{out}/clean_readings", days=days)


def _feed(spark: SparkSession, folder: str):
    """Run the readings stream (resuming from its checkpoint) and return the
    clean table and the views it keeps up to date.

    All files that have arrived in a landing folder are merged at once: a batch is
    compared with the kept readings of its dates, so many small batches over the
    same dates would read these again and again.  A table that is a single file has
    a state of its own for each version, so a replaced file is read in full.
    """
    source = table_path(folder, READINGS_TABLE)
    out = output_dir(spark, folder, f"readings_stream{fs.version(spark, source)}")
    views = {
        "daily_volume": daily_volume_state(spark, f"{out}/views/daily_volume"),
        "failure_counts": failure_count_state(spark, f"{out}/views/failure_counts"),
    }
    run_feed(spark, source, f"{out}/clean_readings", f"{out}/checkpoint", views.values())
    return CleanReadingsTable(spark, f"{out}/clean_readings"), views


def stream_upsert_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean readings table as maintained by the streaming merge."""
    table, _ = _feed(spark, folder)
    return table.read()


def stream_daily_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The daily average-detector vehicle trend as maintained by the stream."""
    _, views = _feed(spark, folder)
    return daily_volume_trend(views["daily_volume"].current())


def stream_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failure and reading counts per device and day as maintained by the
    stream."""
    _, views = _feed(spark, folder)
    return failure_counts(views["failure_counts"].current())


UPSERT_LATEST_READINGS_SQL = INGEST_READINGS_SQL
STREAM_UPSERT_LATEST_READINGS_SQL = INGEST_READINGS_SQL
STREAM_DAILY_VOLUME_TREND_SQL = DAILY_VOLUME_TREND_SQL
STREAM_FAILURE_COUNTS_SQL = over_clean("""
SELECT device_id, reading_date, count(*) FILTER (WHERE status = 'SENSOR_FAILURE') AS n_failures,
       count(*) AS n_readings
FROM r GROUP BY device_id, reading_date
HAVING count(*) FILTER (WHERE status = 'SENSOR_FAILURE') > 0
""")
