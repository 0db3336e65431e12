"""Sensor failures, gaps and feed behaviour over time."""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.time import weekday
from lanewise.operators.clean import delivery_order
from lanewise.operators.quality import is_sensor_failure
from lanewise.schema import INTERVAL_MINUTES, INTERVALS_PER_DAY, LANE, READING_IDENTITY_SORTED

def _where_all_known(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def declining_sensors(r: DataFrame, min_days: int = 7, origin: str = "2023-11-01") -> DataFrame:
    """Devices whose daily failure rate rises over time.

    Per device and date, rate = failures / readings.  Devices with rates on
    at least `min_days` dates get the least-squares slope of rate against the
    day number (days since `origin`), each date weighing equally, and their
    overall failure rate.
    """
    rows = _where_all_known(r, ["device_id", "reading_date"])
    daily = rows.groupBy("device_id", "reading_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_sensor_failure()).alias("f"),
    )
    day_no = F.datediff(F.col("reading_date"), F.lit(_dt.date.fromisoformat(origin))).cast("double")
    return (
        daily.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            (F.sum("f") / F.sum("n")).cast("double").alias("failure_rate"),
            F.regr_slope((F.col("f") / F.col("n")).cast("double"), day_no).alias("rate_slope"),
        )
        .where(F.col("n_days") >= min_days)
    )


def failure_episodes(r: DataFrame) -> DataFrame:
    """Outage episodes: maximal runs of a lane's failure readings, each exactly
    one interval after the lane's previous reading.

    One window per lane, ordered by time, marks the readings that start a
    new run: a failure whose previous reading of the lane is not a failure
    one interval earlier.  A running sum of those marks numbers the runs, and
    a grouping per run gives start, end and length.  Clean readings hold one
    row per lane and interval start, so a lane's window holds at most one
    row per interval of the period, however busy its device is; only five
    narrow columns are shuffled.
    """
    step = F.expr(f"INTERVAL {INTERVAL_MINUTES} MINUTES")
    rows = _where_all_known(r, LANE + ["cst_time"]).select(
        *LANE, "cst_time", is_sensor_failure().alias("fail")
    )
    w = Window.partitionBy(*LANE).orderBy("cst_time")
    continues = (
        F.col("fail")
        & F.coalesce(F.lag("fail").over(w), F.lit(False))
        & F.coalesce(F.lag("cst_time").over(w) == F.col("cst_time") - step, F.lit(False))
    )
    marked = rows.withColumn("starts", F.when(continues, 0).otherwise(1))
    numbered = marked.withColumn(
        "episode", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.where("fail")
        .groupBy(*LANE, "episode")
        .agg(
            F.min("cst_time").alias("episode_start"),
            (F.max("cst_time") + step).alias("episode_end"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .drop("episode")
    )


def detector_completeness(r: DataFrame) -> DataFrame:
    """Share of a day's five-minute intervals each lane reported.

    Clean readings hold one row per (lane, cst_time), so counting rows counts
    distinct intervals.
    """
    rows = _where_all_known(r, LANE + ["cst_time", "reading_date"])
    return rows.groupBy(*LANE, "reading_date").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.coalesce(F.col("status") == "OK", F.lit(False))).alias("n_ok"),
    ).withColumn("completeness", (F.col("n_intervals") / F.lit(INTERVALS_PER_DAY)).cast("double"))


def late_arrival_profile(raw: DataFrame, late_minutes: float = 60.0) -> DataFrame:
    """Delivery delay per calendar date of measurement.

    Lateness is received_time minus the interval end (cst_time plus one
    interval), in minutes.  Exact repeats of a record count once.
    """
    records = raw.select("record_id", "cst_time", "received_time").where(
        F.col("cst_time").isNotNull()
    ).distinct()
    end = F.col("cst_time") + F.expr(f"INTERVAL {INTERVAL_MINUTES} MINUTES")
    # Wall-clock difference of two zone-less timestamps; no session time
    # zone (or daylight-saving change) enters.
    lateness = F.timestamp_diff("MICROSECOND", end, F.col("received_time")) / F.lit(60_000_000.0)
    return (
        records.select(F.to_date("cst_time").alias("cst_date"), lateness.alias("lateness"))
        .groupBy("cst_date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("lateness") > late_minutes).alias("n_late"),
            F.max("lateness").cast("double").alias("max_lateness_minutes"),
        )
        .withColumn("share_late", (F.col("n_late") / F.col("n_records")).cast("double"))
        .select("cst_date", "n_records", "n_late", "share_late", "max_lateness_minutes")
        .orderBy("cst_date")
    )


def superseded_readings(raw: DataFrame) -> DataFrame:
    """Every delivered record that lost to a newer delivery of its reading,
    next to the record that was kept.

    Exact repeats of a record are collapsed first by a grouping on the
    reading identity and record_id, which combines copies inside each task
    before anything is shuffled, so a record delivered very many times costs
    one row.  One window over the reading identity (NULL matching NULL) then
    orders the distinct records newest first; the first is the kept one.
    """
    records = raw.groupBy(*READING_IDENTITY_SORTED, "record_id").agg(
        F.first("received_time").alias("received_time"),
        F.first("lane_count").alias("lane_count"),
        F.first("status").alias("status"),
    )
    w = Window.partitionBy(*READING_IDENTITY_SORTED).orderBy(*delivery_order())
    kept = F.first(F.struct("record_id", "received_time", "lane_count", "status")).over(w)
    marked = records.select("record_id", "received_time", "lane_count", "status", kept.alias("kept"))
    losers = marked.where(F.col("record_id") != F.col("kept.record_id"))
    return losers.select(
        "record_id",
        "received_time",
        F.col("kept.record_id").alias("kept_record_id"),
        F.col("kept.received_time").alias("kept_received_time"),
        "lane_count",
        "status",
        F.col("kept.lane_count").alias("kept_lane_count"),
        F.col("kept.status").alias("kept_status"),
    )


def persistent_congestion_sites(r: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Sites whose hourly mean speed is often below `threshold`, and the longest
    run of consecutive slow hours.

    Runs are numbered without a self-join: among a site's slow hours in
    time order, consecutive hours share (hour index - row number).  One
    grouping per (site, slow, run) and one per site then give the hour
    counts and the longest run.  The window sees at most one row per site
    and hour.
    """
    rows = _where_all_known(r, ["site_key", "reading_hour", "lane_speed"])
    hourly = rows.groupBy("site_key", "reading_hour").agg(F.avg("lane_speed").alias("mean_speed"))
    # Hours since 1970-01-01 on the wall clock, independent of the session
    # time zone, so hours on either side of a daylight-saving change stay
    # one apart.
    hour_index = (
        F.datediff(F.to_date("reading_hour"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
        + F.hour("reading_hour")
    )
    hourly = hourly.select("site_key", (F.col("mean_speed") < threshold).alias("slow"), hour_index.alias("h"))
    w = Window.partitionBy("site_key", "slow").orderBy("h")
    runs = (
        hourly.withColumn("run", F.col("h") - F.row_number().over(w))
        .groupBy("site_key", "slow", "run")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_site = runs.groupBy("site_key").agg(
        F.sum("n").cast("bigint").alias("n_hours"),
        F.sum(F.when(F.col("slow"), F.col("n")).otherwise(0)).cast("bigint").alias("n_slow_hours"),
        F.max(F.when(F.col("slow"), F.col("n"))).alias("longest_slow_run"),
    )
    return per_site.select(
        "site_key",
        "n_hours",
        "n_slow_hours",
        (F.col("n_slow_hours") / F.col("n_hours")).cast("double").alias("slow_share"),
        F.coalesce("longest_slow_run", F.lit(0)).cast("bigint").alias("longest_slow_run"),
    )


def approx_distinct_detectors_by_day(r: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct detectors and devices per reading_date.

    Uses mergeable HyperLogLog sketches (Spark's `hll_sketch_agg`): each task
    builds a small sketch per date and the sketches are merged, so the cost
    does not depend on how many distinct values there are.  With
    lg_config_k = 14 the relative error is about 0.8%; small sets are kept as
    lists of hash coupons inside the sketch and come out exact.
    """
    return r.groupBy("reading_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("detector_id", lg_config_k)).alias("approx_detectors"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).alias("approx_devices"),
    )


def weekday_failure_profile(r: DataFrame) -> DataFrame:
    """Failure rate per device, ISO weekday and hour of day.

    `n_failure_dates` counts the dates with a failure in the slot: an outage that
    recurs on many dates looks scheduled, one long outage does not.
    """
    hours = r.where(F.col("reading_hour").isNotNull()).groupBy("device_id", "reading_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_sensor_failure()).alias("failures")
    )
    slots = hours.groupBy("device_id", weekday("reading_hour").alias("weekday"), F.hour("reading_hour").cast("int").alias("hour_of_day"))
    return slots.agg(
        F.sum("n").alias("n_readings"),
        F.sum("failures").alias("n_failures"),
        (F.sum("failures") / F.sum("n")).alias("failure_rate"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("failures") > 0).alias("n_failure_dates"),
    )
