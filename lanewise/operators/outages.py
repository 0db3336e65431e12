"""What surrounds sensor outages: the lane's last working reading, and other
devices that fail at the same time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.quality import is_sensor_failure
from lanewise.schema import INTERVAL_MINUTES, LANE


def failure_onset_context(r: DataFrame) -> DataFrame:
    """Each outage of a lane with the lane's latest reading before it that was no failure.

    An outage starts with a failure whose previous reading of the lane isn't a
    failure one interval earlier.  The latest other reading is carried along the
    lane in time order, however far back it lies, so one sorted window per lane
    finds both and no reading is joined with another.  An outage that a missing
    interval splits gives two rows with the same last reading.
    """
    failed = is_sensor_failure()
    rows = r.dropna(subset=[*LANE, "cst_time"]).select(*LANE, "cst_time", "status", "lane_count", "lane_occupancy", "lane_speed", failed.alias("failed"))
    lane = Window.partitionBy(*LANE).orderBy("cst_time")
    reading = F.struct("cst_time", "status", "lane_count", "lane_occupancy", "lane_speed")
    last_working = F.last(F.when(~F.col("failed"), reading), ignorenulls=True).over(lane.rowsBetween(Window.unboundedPreceding, -1))
    step = F.expr(f"INTERVAL {INTERVAL_MINUTES} MINUTES")
    goes_on = F.lag("failed").over(lane) & (F.lag("cst_time").over(lane) == F.col("cst_time") - step)
    starts = rows.select("*", last_working.alias("last"), F.coalesce(goes_on, F.lit(False)).alias("goes_on")).where("failed and not goes_on")
    return starts.select(
        *LANE,
        F.col("cst_time").alias("episode_start"),
        F.col("last.cst_time").alias("last_time"),
        F.timestamp_diff("MINUTE", F.col("last.cst_time"), F.col("cst_time")).alias("gap_minutes"),
        F.col("last.status").alias("last_status"),
        F.col("last.lane_count").alias("last_count"),
        F.col("last.lane_occupancy").alias("last_occupancy"),
        F.col("last.lane_speed").alias("last_speed"),
    )


def co_failing_devices(r: DataFrame) -> DataFrame:
    """Pairs of devices that fail in a common hour, and how much oftener than by chance.

    A device fails in an hour if one of its readings there is a failure.  `lift` is
    the number of common hours over the one expected if both failed
    independently.  Readings are first reduced to one row per device and failed
    hour, so only devices that are down at the same time are ever paired.
    """
    timed = r.where(F.col("reading_hour").isNotNull())
    n_hours = timed.agg(F.count_distinct("reading_hour").alias("n")).select("n").scalar()
    failed = timed.where(is_sensor_failure() & F.col("device_id").isNotNull()).select("device_id", "reading_hour").distinct()
    hours = failed.groupBy("device_id").agg(F.count("*").alias("n"))
    one, other = failed.withColumnRenamed("device_id", "device_a"), failed.withColumnRenamed("device_id", "device_b")
    pairs = one.join(other, "reading_hour").where("device_a < device_b").groupBy("device_a", "device_b").agg(F.count("*").alias("n_both"))
    pairs = pairs.join(hours.toDF("device_a", "n_a"), "device_a").join(hours.toDF("device_b", "n_b"), "device_b")
    lift = F.col("n_both") * F.col("n_hours") / (F.col("n_a") * F.col("n_b"))
    return pairs.withColumn("n_hours", n_hours).select("device_a", "device_b", "n_hours", "n_a", "n_b", "n_both", lift.alias("lift"))
