"""Data-quality checks over clean readings.

Comparisons follow SQL three-valued logic: a NULL measure never satisfies a
condition by itself and is never replaced by 0, so a NULL count is not a
contradiction on its own.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.schema import SENSOR_FAILURE

CLASS_COUNTS = ["small_class_count", "medium_class_count", "large_class_count"]


def _true(cond):
    """A predicate that is false (not NULL) where `cond` is NULL."""
    return F.coalesce(cond, F.lit(False))


def is_zero_occupancy():
    return _true(F.col("lane_occupancy") == 0)


def is_occupancy_conflict():
    return _true((F.col("lane_occupancy") == 0) & (F.col("lane_count") != 0))


def is_zero_count():
    return _true(F.col("lane_count") == 0)


def is_class_conflict():
    any_class = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in CLASS_COUNTS])
    return _true((F.col("lane_count") == 0) & any_class)


def is_sensor_failure(status: str = SENSOR_FAILURE):
    return _true(F.col("status") == F.lit(status))


def zero_occupancy(r: DataFrame) -> DataFrame:
    """Readings with occupancy exactly 0."""
    return r.where(is_zero_occupancy())


def occupancy_conflicts(r: DataFrame) -> DataFrame:
    """Zero-occupancy readings that still counted vehicles."""
    return r.where(is_occupancy_conflict())


def zero_count(r: DataFrame) -> DataFrame:
    """Readings that counted no vehicles."""
    return r.where(is_zero_count())


def class_conflicts(r: DataFrame) -> DataFrame:
    """Readings that counted no vehicles but report vehicles in a size class."""
    return r.where(is_class_conflict())


def sensor_failures(r: DataFrame, status: str = SENSOR_FAILURE) -> DataFrame:
    """Readings whose status is exactly the failure status (case-sensitive)."""
    return r.where(is_sensor_failure(status))


def zero_occupancy_by_count(r: DataFrame) -> DataFrame:
    """Number of zero-occupancy readings per vehicle count (NULL one value)."""
    return zero_occupancy(r).groupBy("lane_count").agg(F.count(F.lit(1)).alias("n_rows"))


def zero_occupancy_by_direction(r: DataFrame) -> DataFrame:
    """Number of zero-occupancy readings per link direction as stored."""
    return zero_occupancy(r).groupBy("link_direction").agg(F.count(F.lit(1)).alias("n_rows"))


def occupancy_conflicts_by_device(r: DataFrame) -> DataFrame:
    """Number of zero-occupancy-with-vehicles readings per device."""
    return occupancy_conflicts(r).groupBy("device_id").agg(F.count(F.lit(1)).alias("n_rows"))


def zero_count_class_means(r: DataFrame) -> DataFrame:
    """Mean class counts of readings that counted no vehicles, per direction."""
    return zero_count(r).groupBy("link_direction").agg(
        F.avg("small_class_count").alias("avg_small"),
        F.avg("medium_class_count").alias("avg_medium"),
        F.avg("large_class_count").alias("avg_large"),
    )


def class_conflicts_by_device(r: DataFrame) -> DataFrame:
    """Devices by number of class conflicts, most first, ties by device_id."""
    return (
        class_conflicts(r)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("device_id").asc())
    )


def top_conflict_devices(r: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with the most occupancy conflicts, ranked from 1; ties go
    to the lower device_id.  The per-device counts are small (one row per
    device) and the top-k runs as a bounded TakeOrderedAndProject."""
    top = (
        occupancy_conflicts_by_device(r)
        .orderBy(F.col("n_rows").desc(), F.col("device_id").asc())
        .limit(k)
    )
    # k rows at most: ranking them in one window partition is bounded.
    by_count = Window.orderBy(F.col("n_rows").desc(), F.col("device_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(by_count).cast("int"))
    return ranked.select("rank", "device_id", "n_rows")


def status_distribution(r: DataFrame) -> DataFrame:
    """Number of readings per status exactly as stored (NULL one value)."""
    return r.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def failures_by_day(r: DataFrame, status: str = SENSOR_FAILURE) -> DataFrame:
    """Failure readings per reading_date, in calendar order with NULL last.
    Days without failures are absent."""
    return (
        sensor_failures(r, status)
        .groupBy("reading_date")
        .agg(F.count(F.lit(1)).alias("n_failures"))
        .orderBy(F.col("reading_date").asc_nulls_last())
    )


# The audit's checks, in report order: name and predicate over clean readings.
AUDIT_CHECKS = [
    ("zero_occupancy", is_zero_occupancy),
    ("occupancy_conflict", is_occupancy_conflict),
    ("zero_count", is_zero_count),
    ("class_conflict", is_class_conflict),
    ("sensor_failure", is_sensor_failure),
    ("null_speed", lambda: F.col("lane_speed").isNull()),
    ("invalid_clock", lambda: F.col("start_clock").isNull()),
    ("invalid_date", lambda: F.col("reading_date").isNull()),
]


def readings_quality_audit(r: DataFrame) -> DataFrame:
    """One row per check: rows meeting it, distinct devices among them and
    their share of all readings.

    Two aggregations, no row multiplication: per device, each check's row
    count (combined inside each task before the shuffle); then one global
    row that sums the counts and counts the devices with any such row
    (NULL device ids count rows but not devices).  Checks nobody meets
    still appear, with zero counts.
    """
    per_device = r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(pred()).alias(name) for name, pred in AUDIT_CHECKS],
    )
    known = F.col("device_id").isNotNull()
    totals = per_device.agg(
        F.sum("_all").alias("_all"),
        *[F.sum(name).alias(f"{name}__rows") for name, _ in AUDIT_CHECKS],
        *[F.count_if(known & (F.col(name) > 0)).alias(f"{name}__devices") for name, _ in AUDIT_CHECKS],
    )
    checks = F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(name).alias("check"),
                F.coalesce(F.col(f"{name}__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.col(f"{name}__devices"), F.lit(0)).cast("bigint").alias("n_devices"),
                F.try_divide(F.col(f"{name}__rows"), F.col("_all")).cast("double").alias("share"),
            )
            for i, (name, _) in enumerate(AUDIT_CHECKS)
        ]
    )
    return (
        totals.select(F.explode(checks).alias("c"))
        .select("c.*")
        .orderBy("ord")
        .select("check", "n_rows", "n_devices", "share")
    )
