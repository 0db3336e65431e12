"""How detectors' traffic compares: lasting shifts of their level, and groups of
detectors with alike days."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.time import day_type

HOURS = 24


def daily_levels(r: DataFrame) -> DataFrame:
    """Each detector's `level` per date: its vehicles over those usual for the same readings.

    Usual is a lane's mean count at the hour of day on the type of day, so dates with
    gaps or missing lanes compare with full ones.  Dates without usual traffic are left out.
    """
    counted = r.where("status = 'OK'").dropna(subset=["detector_id", "lane_id", "reading_hour", "lane_count"])
    hours = counted.groupBy("detector_id", "lane_id", "reading_hour").agg(F.sum("lane_count").alias("total"), F.count("*").alias("n"))
    alike = Window.partitionBy("detector_id", "lane_id", F.hour("reading_hour"), day_type("reading_hour"))
    hours = hours.withColumn("usual", F.col("n") * F.sum("total").over(alike) / F.sum("n").over(alike))
    days = hours.groupBy("detector_id", F.to_date("reading_hour").alias("date")).agg(F.sum("total").alias("total"), F.sum("usual").alias("usual"))
    return days.where("usual > 0").select("detector_id", "date", (F.col("total") / F.col("usual")).alias("level"))


def cheapest_cut(levels: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where stretches start so that squared distances from their means plus `price` each are least.

    Dynamic programming over the end of the last stretch; running sums give the cost
    of any stretch at once.
    """
    centred = levels - levels.mean()
    sums, squares = (np.r_[0.0, np.cumsum(x)] for x in (centred, centred**2))
    n = len(levels)
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(min(shortest, n), n + 1):
        begins = np.arange(max(end - shortest, 0) + 1)
        spread = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        costs = best[begins] + spread + price
        start[end] = np.argmin(costs)
        best[end] = costs[start[end]]
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def level_stretches(levels: DataFrame, shortest: int = 7, price: float = 0.2) -> DataFrame:
    """Stretches of dates at one level; each but a detector's first begins with a lasting shift.

    A detector's dates, at most one row per day, are cut by one task.
    """

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values, dates = table["level"].to_numpy(), table["date"]
        starts = cheapest_cut(values, shortest, price)
        ends = [*starts[1:], len(values)]
        rows = [(table["detector_id"][0].as_py(), dates[a].as_py(), dates[b - 1].as_py(), b - a, float(values[a:b].mean())) for a, b in zip(starts, ends, strict=True)]
        types = (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
        names = ["detector_id", "start_date", "end_date", "n_dates", "level"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return levels.groupBy("detector_id").applyInArrow(cut, "detector_id string, start_date date, end_date date, n_dates long, level double")


def day_profiles(r: DataFrame) -> DataFrame:
    """`profile` per detector: mean count by hour on weekdays, then on weekends, over their mean.

    Detectors that lack an hour or have no traffic are left out.
    """
    counted = r.where("status = 'OK'").dropna(subset=["detector_id", "reading_hour", "lane_count"])
    slot = F.hour("reading_hour") + F.when(day_type("reading_hour") == "weekend", HOURS).otherwise(0)
    means = counted.groupBy("detector_id", slot.alias("slot")).agg(F.avg("lane_count").alias("mean"))
    whole = means.groupBy("detector_id").agg(F.array_sort(F.collect_list(F.struct("slot", "mean"))).alias("slots"), F.avg("mean").alias("level"))
    whole = whole.where((F.size("slots") == 2 * HOURS) & (F.col("level") > 0))
    return whole.select("detector_id", F.transform("slots.mean", lambda x: x / F.col("level")).alias("profile"))


def squared_distance(profile: str, centre: np.ndarray) -> Column:
    steps = F.zip_with(profile, F.lit(centre.tolist()), lambda a, b: (a - b) * (a - b))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def profile_groups(profiles: DataFrame, n_groups: int = 4) -> DataFrame:
    """Add `group_id`, from 1, such that each profile is nearest to its own group's mean.

    K-means that doesn't depend on the order of rows: the first centre is the profile
    of the first detector, and each further one the profile farthest from those
    before.  `profiles` should be stored, as each round reads it.  Only the groups'
    means reach the Spark driver.
    """
    first = profiles.orderBy("detector_id").select("profile").first()
    if first is None:
        return profiles.select("detector_id", F.lit(1).alias("group_id"), "profile")

    def farthest(centres: list[np.ndarray]) -> np.ndarray:
        nearest = F.array_min(F.array(*(squared_distance("profile", c) for c in centres)))
        return np.array(profiles.orderBy(nearest.desc(), "detector_id").select("profile").first()[0])

    centres = [np.array(first[0])]
    while len(centres) < n_groups:
        centres.append(farthest(centres))
    while True:
        distances = F.array(*(squared_distance("profile", c) for c in centres))
        grouped = profiles.select("detector_id", F.array_position(distances, F.array_min(distances)).cast("int").alias("group_id"), "profile")
        means = grouped.groupBy("group_id").agg(vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean"))
        found = {row["group_id"]: np.array(row["mean"]) for row in means.collect()}
        # A group that lost all its profiles starts again from the farthest one.
        moved = [found[i] if i in found else farthest([*found.values()]) for i in range(1, n_groups + 1)]
        if max(np.abs(a - b).max() for a, b in zip(moved, centres, strict=True)) < 1e-9:
            return grouped
        centres = moved
