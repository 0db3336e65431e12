"""Estimates of hourly volumes that a lane didn't report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.time import day_type

LANE = ["detector_id", "lane_id"]
SLOT = ["hour_of_day", "day_type"]
# A lane's own mean at a slot counts as much as its usual shape after so many hours.
HALF_TRUSTED_HOURS = 6


def lane_hours(r: DataFrame) -> DataFrame:
    """Mean vehicle count per lane and hour, from working readings."""
    counted = r.where("status = 'OK'").dropna(subset=[*LANE, "reading_hour", "lane_count"])
    return counted.groupBy(*LANE, "reading_hour").agg(F.avg("lane_count").alias("avg_count"))


def with_slot(hours: DataFrame) -> DataFrame:
    return hours.withColumns({"hour_of_day": F.hour("reading_hour"), "day_type": day_type("reading_hour")})


def estimate_hours(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add `estimate` to the lanes and hours in `wanted`, learned from the lane hours in `known`.

    All lanes together give the shape of a day, and a lane's level is its count over
    what the shape has at the same hours.  A lane that often reported the slot is
    estimated by its own mean there, one that never did by shape and level, and others
    between the two.  Without any known hour of the lane, the mean of all lanes stands in.
    """
    rows = with_slot(known)
    means = rows.groupBy(*LANE).agg(F.avg("avg_count").alias("mean"))
    # Each count is compared with its lane's mean, as busy lanes may report at other hours.
    shape = rows.join(means, LANE).groupBy(*SLOT).agg(F.try_divide(F.sum("avg_count"), F.sum("mean")).alias("shape"))
    slots = rows.groupBy(*LANE, *SLOT).agg(F.count("*").alias("n"), F.sum("avg_count").alias("total"))
    levels = slots.join(shape, SLOT).groupBy(*LANE).agg(F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("shape"))).alias("level"))
    overall = known.agg(F.avg("avg_count").alias("m")).select("m").scalar()
    usual = F.coalesce(F.col("level") * F.coalesce("shape", F.lit(1.0)), overall, F.lit(0.0))
    n = F.coalesce("n", F.lit(0))
    estimate = (F.coalesce("total", F.lit(0.0)) + HALF_TRUSTED_HOURS * usual) / (n + HALF_TRUSTED_HOURS)
    joined = with_slot(wanted).join(shape, SLOT, "left").join(levels, LANE, "left").join(slots, [*LANE, *SLOT], "left")
    return joined.select(*wanted.columns, F.greatest(estimate, F.lit(0.0)).alias("estimate"))


def complete_volumes(hours: DataFrame) -> DataFrame:
    """Every lane at every hour that occurs, with `avg_count` or else an `estimate` of it.

    `hours` should be stored, as it is read several times.
    """
    occurring = hours.agg(F.collect_set("reading_hour").alias("hours")).select("hours").scalar()
    grid = hours.select(*LANE).distinct().select(*LANE, F.explode(occurring).alias("reading_hour"))
    filled = estimate_hours(hours, grid.join(hours, [*LANE, "reading_hour"], "left").select(*LANE, "reading_hour", "avg_count"))
    return filled.withColumn("estimate", F.when(F.col("avg_count").isNull(), F.col("estimate")))


def hidden(percent: int = 10) -> Column:
    """Lane hours to hide for a test, chosen by a hash of the lane and hour."""
    return F.pmod(F.xxhash64(*LANE, "reading_hour"), F.lit(100)) < percent


def estimate_errors(hours: DataFrame) -> DataFrame:
    """Root mean squared error of estimates for hidden lane hours, beside that of the
    lane's mean at the hour of day, over those where both exist."""
    known = hours.where(~hidden())
    plain = with_slot(known).groupBy(*LANE, "hour_of_day").agg(F.avg("avg_count").alias("lane_mean"))
    tested = with_slot(estimate_hours(known, hours.where(hidden()))).join(plain, [*LANE, "hour_of_day"])

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("avg_count"), 2)))

    return tested.agg(F.count("*").alias("n_hidden"), rmse("estimate").alias("rmse"), rmse("lane_mean").alias("rmse_of_lane_mean"))
