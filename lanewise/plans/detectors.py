"""Jobs that compare detectors and sites over longer times."""

import time

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import detector_levels as levels
from lanewise.operators import speed_summaries as summaries
from lanewise.plans.readings import clean_readings_at
from lanewise.plans_support import materialize, output_dir


def speed_percentiles_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Speed percentiles per site for each week, month and the whole time.

    The readings are read once, for a new store of daily summaries; every period is
    answered from the store.  `speed_summaries.add_days` adds further days to it.
    """
    store = f"{output_dir(spark, folder, 'speed_summaries')}/{time.time_ns()}"
    summaries.add_days(clean_readings_at(spark, folder), store)
    return summaries.speed_percentiles(summaries.read_days(spark, store))


def detector_drift_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of dates between lasting shifts of a detector's traffic, to find sensors
    that need recalibration and lasting road changes."""
    return levels.level_stretches(levels.daily_levels(clean_readings_at(spark, folder)))


def detector_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Detectors grouped by the shape of their weekday and weekend traffic, such as
    commuter, leisure or all-day roads."""
    return levels.profile_groups(materialize(levels.day_profiles(clean_readings_at(spark, folder))))
