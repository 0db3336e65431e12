"""Traffic per lane: balance between lanes, average daily traffic, site summaries
and hours that differ from what a lane usually carries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.time import day_type

FIVE_MINUTES_PER_HOUR = 12
LANE = ["detector_id", "lane_id"]


def _counted(r: DataFrame) -> DataFrame:
    known = F.lit(True)
    for name in [*LANE, "reading_hour", "lane_count"]:
        known = known & F.col(name).isNotNull()
    return r.where(known).withColumn("hour_of_day", F.hour("reading_hour").cast("int"))


def lane_balance_by_detector(r: DataFrame) -> DataFrame:
    """Each lane's share of its detector's vehicles by hour of day.

    Lanes may report unequal numbers of intervals, so the lane's mean count per
    reading stands beside the mean over its neighbours' readings.  The share is
    NULL if the detector counted nothing, the neighbours' mean if there are none.
    """
    lanes = _counted(r).groupBy(*LANE, "hour_of_day").agg(
        F.sum("lane_count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("n")
    )
    detector = Window.partitionBy("detector_id", "hour_of_day")
    everything, rows = F.sum("total_count").over(detector), F.sum("n").over(detector)
    return lanes.select(
        *LANE,
        "hour_of_day",
        "total_count",
        F.try_divide("total_count", everything).alias("share"),
        (F.col("total_count") / F.col("n")).alias("avg_count"),
        F.try_divide(everything - F.col("total_count"), rows - F.col("n")).alias("neighbour_avg_count"),
    )


def average_daily_traffic(r: DataFrame) -> DataFrame:
    """Vehicles per average day at each detector, from working readings.

    An hour's volume is the lane's mean five-minute count times twelve, so gaps
    don't lower it.  A detector with an hour of day that some lane never
    reported has no estimate.
    """
    hours = _counted(r.where("status = 'OK'")).groupBy(*LANE, "hour_of_day").agg(
        (F.avg("lane_count") * FIVE_MINUTES_PER_HOUR).alias("volume")
    )
    lanes = hours.groupBy(*LANE).agg(F.count(F.lit(1)).alias("n_hours"), F.sum("volume").alias("volume"))
    detectors = lanes.groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("n_lanes"), F.sum(24 - F.col("n_hours")).alias("missing_hours"), F.sum("volume").alias("volume")
    )
    return detectors.select(
        "detector_id", "n_lanes", "missing_hours", F.when(F.col("missing_hours") == 0, F.col("volume")).alias("avg_daily_count")
    )


def site_traffic(r: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Average daily traffic, peak hour and truck share of each site, from working readings.

    An hour's volume is estimated per lane as in `average_daily_traffic` and summed
    over the site's lanes.  If some lane never reported at an hour of day, the site
    has neither a daily count nor a peak hour.  The first of several equal hours is
    the peak.  `large_share` covers the readings with all three class counts.
    """
    lane = ["site_key", *LANE]
    classified = F.col("small_class_count") + F.col("medium_class_count") + F.col("large_class_count")
    lane_hours = _counted(r.where("status = 'OK' and site_key is not null")).groupBy(*lane, "hour_of_day").agg(
        (F.avg("lane_count") * FIVE_MINUTES_PER_HOUR).alias("volume"),
        F.sum(classified).alias("classified"),
        F.sum(F.when(classified.isNotNull(), F.col("large_class_count"))).alias("large"),
    )
    hours = lane_hours.withColumn("lane_hours", F.count(F.lit(1)).over(Window.partitionBy(*lane))).groupBy("site_key", "hour_of_day").agg(
        F.sum("volume").alias("volume"), F.min("lane_hours").alias("lane_hours"), F.sum("classified").alias("classified"), F.sum("large").alias("large")
    )
    sites = hours.groupBy("site_key").agg(
        F.min("lane_hours").alias("lane_hours"),
        F.sum("volume").alias("daily"),
        F.max("volume").alias("most"),
        F.array_sort(F.collect_list(F.struct("hour_of_day", "volume"))).alias("hours"),
        F.try_divide(F.sum("large"), F.sum("classified")).alias("large_share"),
    )
    peak = F.filter("hours", lambda hour: hour["volume"] >= F.col("most") - tolerance)[0]
    complete = F.col("lane_hours") == 24
    return sites.select(
        "site_key",
        F.when(complete, F.col("daily")).alias("avg_daily_count"),
        F.when(complete, peak["hour_of_day"]).alias("peak_hour"),
        F.when(complete, F.try_divide(peak["volume"], F.col("daily"))).alias("peak_share"),
        "large_share",
    )


def unusual_traffic_hours(r: DataFrame, k: float = 1.5, tolerance: float = 1e-9) -> DataFrame:
    """Hours in which a lane's mean count lies outside the fences of its own
    values at the same hour of day on the same type of day.

    q1 and q3 are the smallest values with at least 25 and 75 percent of the
    values at or below them.  A comparison group has one row per day at most.
    """
    hours = _counted(r.where("status = 'OK'")).groupBy(*LANE, "hour_of_day", "reading_hour").agg(F.avg("lane_count").alias("avg_count"))
    group = Window.partitionBy(*LANE, "hour_of_day", "day_type")
    ranked = hours.withColumn("day_type", day_type("reading_hour")).select(
        "*", F.row_number().over(group.orderBy("avg_count")).alias("place"), F.count(F.lit(1)).over(group).alias("n_hours")
    )

    def quartile(percent: int):
        return F.min(F.when(F.col("place") * 100 >= F.col("n_hours") * percent, F.col("avg_count"))).over(group)

    fenced = ranked.select("*", quartile(25).alias("q1"), quartile(75).alias("q3"))
    reach = k * (F.col("q3") - F.col("q1")) + tolerance
    unusual = (F.col("avg_count") < F.col("q1") - reach) | (F.col("avg_count") > F.col("q3") + reach)
    return fenced.where(unusual).select(*LANE, "reading_hour", "avg_count", "q1", "q3", "n_hours")
