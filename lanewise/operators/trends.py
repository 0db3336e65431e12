"""Traffic trends: what the average detector sees per hour or day.

Every trend is a sum per (bucket, detector) followed by a mean over the
detectors of the bucket.  Both steps are hash aggregations with a partial
(map-side) phase, so a busy detector or a busy day is combined inside each
task before anything is shuffled.  Speed and occupancy are summed, not
averaged, per detector and bucket, so those totals grow with the number of
readings; the output names say "total" for that reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.time import day_type, weekday

# Measures of the daily report and the names of their detector means.
DAILY_MEASURES = {
    "lane_count": "avg_total_count",
    "small_class_count": "avg_total_small",
    "medium_class_count": "avg_total_medium",
    "large_class_count": "avg_total_large",
    "lane_occupancy": "avg_total_occupancy",
    "lane_speed": "avg_total_speed",
}


def detector_totals(r: DataFrame, bucket: str, measures: dict, detector: str = "detector_id") -> DataFrame:
    """Sum of each measure per (bucket, detector); NULL when all its values are
    NULL.  NULL bucket and NULL detector are group values."""
    return r.groupBy(bucket, detector).agg(
        *[F.sum(m).alias(f"_total_{m}") for m in measures]
    )


def detector_mean(r: DataFrame, bucket: str, measures: dict, detector: str = "detector_id") -> DataFrame:
    """Per bucket, the mean over detectors of each detector's total.

    `measures` maps a measure column to its output name.  A detector whose
    total is NULL (only NULL values) is skipped, and detectors that did not
    report are not counted as zero.
    """
    totals = detector_totals(r, bucket, measures, detector)
    return totals.groupBy(bucket).agg(
        *[F.avg(f"_total_{m}").cast("double").alias(name) for m, name in measures.items()]
    )


def daily_trend(r: DataFrame, measures: dict = None) -> DataFrame:
    """Daily detector means of vehicles, size classes, occupancy and speed
    totals; the NULL date is kept as one row."""
    return detector_mean(r, "reading_date", measures or DAILY_MEASURES).orderBy(
        F.col("reading_date").asc_nulls_last()
    )


def daily_volume_trend(r: DataFrame) -> DataFrame:
    """Daily mean over detectors of each detector's vehicle total."""
    return daily_trend(r, {"lane_count": "avg_total_count"})


CLASS_MEASURES = {
    "small_class_count": "avg_total_small",
    "medium_class_count": "avg_total_medium",
    "large_class_count": "avg_total_large",
}


def daily_class_trend(r: DataFrame) -> DataFrame:
    """Daily detector means of the small, medium and large class totals."""
    return daily_trend(r, CLASS_MEASURES)


def daily_occupancy_trend(r: DataFrame) -> DataFrame:
    """Daily detector means of summed occupancy."""
    return daily_trend(r, {"lane_occupancy": "avg_total_occupancy"})


def daily_speed_trend(r: DataFrame) -> DataFrame:
    """Daily detector means of summed speed (a total, not a mean speed)."""
    return daily_trend(r, {"lane_speed": "avg_total_speed"})


def hourly_detector_volume(r: DataFrame) -> DataFrame:
    """Vehicles per (reading_hour, detector_id); NULL keys are group values."""
    return r.groupBy("reading_hour", "detector_id").agg(
        F.sum("lane_count").cast("bigint").alias("total_count")
    )


def hourly_volume_trend(r: DataFrame) -> DataFrame:
    """Hourly mean over detectors of vehicle totals, without a NULL hour."""
    return (
        detector_mean(r.where(F.col("reading_hour").isNotNull()), "reading_hour",
                      {"lane_count": "avg_total_count"})
        .orderBy("reading_hour")
    )


def detector_day_totals(r: DataFrame) -> DataFrame:
    """Per (detector_id, reading_date): total speed, count and occupancy."""
    return r.groupBy("detector_id", "reading_date").agg(
        F.sum("lane_speed").cast("bigint").alias("total_speed"),
        F.sum("lane_count").cast("bigint").alias("total_count"),
        F.sum("lane_occupancy").cast("double").alias("total_occupancy"),
    )


def weekday_volume_pattern(r: DataFrame) -> DataFrame:
    """Mean detector-hour vehicle total by ISO weekday and hour of day."""
    hourly = hourly_detector_volume(r).where(
        F.col("reading_hour").isNotNull() & F.col("total_count").isNotNull()
    )
    return (
        hourly.groupBy(
            weekday("reading_hour").alias("weekday"),
            F.hour("reading_hour").cast("int").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("total_count").cast("double").alias("avg_total_count"),
        )
        .orderBy("weekday", "hour_of_day")
    )


def month_volume_pattern(r: DataFrame) -> DataFrame:
    """Mean detector-day vehicle total by 'yyyy-MM' month and weekday/weekend."""
    daily = (
        r.groupBy("detector_id", "reading_date")
        .agg(F.sum("lane_count").alias("total_count"))
        .where(F.col("reading_date").isNotNull() & F.col("total_count").isNotNull())
    )
    return (
        daily.groupBy(
            F.date_format("reading_date", "yyyy-MM").alias("year_month"),
            day_type("reading_date").alias("day_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_detector_days"),
            F.avg("total_count").cast("double").alias("avg_total_count"),
        )
        .orderBy("year_month", "day_type")
    )


def hourly_occupancy_profile(r: DataFrame) -> DataFrame:
    """Mean and peak lane occupancy by weekday/weekend and hour of day."""
    rows = r.where(F.col("reading_hour").isNotNull() & F.col("lane_occupancy").isNotNull())
    return (
        rows.groupBy(
            day_type("reading_hour").alias("day_type"),
            F.hour("reading_hour").cast("int").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("lane_occupancy").cast("double").alias("avg_occupancy"),
            F.max("lane_occupancy").cast("double").alias("max_occupancy"),
        )
        .orderBy("day_type", "hour_of_day")
    )


def peak_occupancy_by_lane(r: DataFrame) -> DataFrame:
    """Per lane, the hour of day with the highest mean occupancy (earliest hour
    on ties), that mean and the lane's number of readings in that hour."""
    lane = ["device_id", "detector_id", "lane_id"]
    rows = r.where(
        F.col("device_id").isNotNull()
        & F.col("detector_id").isNotNull()
        & F.col("lane_id").isNotNull()
        & F.col("reading_hour").isNotNull()
        & F.col("lane_occupancy").isNotNull()
    )
    # Occupancy is summed as a decimal, which holds all digits of a double from 0
    # to 100, so equal means tie and the earliest hour wins instead of whichever
    # float rounding happened to favour.
    per_hour = rows.groupBy(*lane, F.hour("reading_hour").cast("int").alias("hour_of_day")).agg(
        F.sum(F.col("lane_occupancy").cast("decimal(28,15)")).alias("occ_sum"),
        F.avg("lane_occupancy").alias("mean_occupancy"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("mean_key", F.col("occ_sum") / F.col("n_rows").cast("decimal(20,0)"))
    # At most 24 rows per lane reach this step; the best one wins by
    # (highest mean, earliest hour).
    best = per_hour.groupBy(*lane).agg(
        F.max(
            F.struct(
                F.col("mean_key"),
                (-F.col("hour_of_day")).alias("neg_hour"),
                F.col("hour_of_day"),
                F.col("mean_occupancy"),
                F.col("n_rows"),
            )
        ).alias("best")
    )
    return best.select(
        *lane,
        F.col("best.hour_of_day").alias("peak_hour"),
        F.col("best.mean_occupancy").cast("double").alias("peak_occupancy"),
        F.col("best.n_rows").alias("n_rows"),
    )


def vehicle_mix_by_hour(r: DataFrame) -> DataFrame:
    """Sums and shares of small, medium and large vehicles by hour of day,
    over readings with all three class counts known."""
    rows = r.where(
        F.col("reading_hour").isNotNull()
        & F.col("small_class_count").isNotNull()
        & F.col("medium_class_count").isNotNull()
        & F.col("large_class_count").isNotNull()
    )
    sums = rows.groupBy(F.hour("reading_hour").cast("int").alias("hour_of_day")).agg(
        F.sum("small_class_count").cast("bigint").alias("small"),
        F.sum("medium_class_count").cast("bigint").alias("medium"),
        F.sum("large_class_count").cast("bigint").alias("large"),
    )
    total = F.col("small") + F.col("medium") + F.col("large")
    return sums.select(
        "hour_of_day",
        "small",
        "medium",
        "large",
        *[
            F.when(total != 0, F.col(c) / total).cast("double").alias(f"share_{c}")
            for c in ("small", "medium", "large")
        ],
    ).orderBy("hour_of_day")


def speed_volume_correlation(r: DataFrame) -> DataFrame:
    """Pearson correlation of vehicle count and speed per detector.

    Written as population covariance over the product of population standard
    deviations, guarded so that fewer than two rows or a constant column give
    NULL instead of an error.
    """
    rows = r.where(F.col("lane_count").isNotNull() & F.col("lane_speed").isNotNull())
    stats = rows.groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop("lane_count", "lane_speed").alias("cov"),
        F.stddev_pop("lane_count").alias("sd_x"),
        F.stddev_pop("lane_speed").alias("sd_y"),
    )
    denom = F.col("sd_x") * F.col("sd_y")
    return stats.select(
        "detector_id",
        "n_rows",
        F.when((F.col("n_rows") >= 2) & (denom > 0), F.col("cov") / denom)
        .cast("double")
        .alias("correlation"),
    )
