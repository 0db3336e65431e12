"""Speed percentiles of any period from stored daily summaries.

A summary is a quantile sketch (KLL) of a site's speeds on one date.  Sketches merge
without loss of accuracy, so a week or a year is answered from its days' summaries,
and a new day needs only its own readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import fs
from lanewise.plans_support import write_table

# Keeps ranks within about 0.3 percent; up to this many values are kept exactly.
SKETCH_SIZE = 1000
PERCENTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def summarise_days(r: DataFrame) -> DataFrame:
    """One summary per site and date: the number of known speeds and their sketch."""
    known = r.dropna(subset=["site_key", "reading_date", "lane_speed"])
    speeds = F.kll_sketch_agg_double(F.col("lane_speed").cast("double"), SKETCH_SIZE)
    return known.groupBy("reading_date", "site_key").agg(F.count("*").alias("n_values"), speeds.alias("speeds"))


def add_days(r: DataFrame, path: str) -> None:
    """Store the summaries of all dates in `r`, which must hold these dates' readings in full.

    Summaries of other dates stay as they are.  A date that is added again, after
    corrections, replaces its earlier summaries for readers.
    """
    write_table(summarise_days(r), path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, for each date those added last."""
    runs = fs.numbered_segments(spark, path)
    if not runs:
        raise FileNotFoundError(f"no summaries at {path}")
    days = spark.read.option("basePath", path).parquet(*runs.values())
    newest = days.groupBy("reading_date").agg(F.max("run").alias("run"))
    return days.join(newest, ["reading_date", "run"]).drop("run")


def speed_percentiles(days: DataFrame) -> DataFrame:
    """Percentiles per site and week, month and whole time, from daily summaries alone.

    Weeks start on Monday.  The whole time starts at the first date of any site.
    """
    first = days.agg(F.min("reading_date").alias("first")).select("first").scalar()
    starts = {"week": F.trunc("reading_date", "week"), "month": F.trunc("reading_date", "month"), "all": first}
    periods = F.inline(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items())))
    merged = days.select("site_key", "n_values", "speeds", periods).groupBy("site_key", "period", "period_start").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds")
    )
    found = (F.kll_sketch_get_quantile_double("speeds", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items())
    return merged.select("site_key", "period", "period_start", "n_values", *found)
