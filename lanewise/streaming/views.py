"""Grouped sums kept up to date from the signed changes of each merge.

A correction contributes -1 times the record it replaced and +1 times itself,
so counts go down as well as up.  A batch appends the sums of its own changes;
reading a view adds them up.  `fold` replaces what many batches wrote by one set
of sums, so a view that is fed without end stays cheap to read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.quality import is_sensor_failure
from lanewise import fs


class IncrementalAggregate:
    """Sums of `measures` (name -> column over change rows) per `keys`.

    Each batch writes one small Parquet folder, `batch=N`, and `folded/upto=N` has
    the sums of all batches up to N.  A batch run again after a stop finds one of
    these and is not added twice.
    """

    def __init__(self, spark: SparkSession, path: str, keys, measures: dict, key_types: dict):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.measures = {**measures, "n_rows": F.lit(1)}
        self._written = []  # segments of this run, removed once folded
        self.schema = ", ".join([f"{k} {key_types[k]}" for k in self.keys] + [f"{m} bigint" for m in self.measures])

    def _last_fold(self) -> tuple:
        """Number and path of the latest fold; -1 and None if there is none."""
        folds = fs.numbered_segments(self.spark, f"{self.path}/folded")
        return max(folds.items(), default=(-1, None))

    def _segments(self) -> dict:
        """Paths that make up the view by the number of their last batch."""
        upto, fold = self._last_fold()
        later = {n: path for n, path in fs.numbered_segments(self.spark, self.path).items() if n > upto}
        return {upto: fold, **later} if fold else later

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes, once."""
        segment = f"{self.path}/batch={batch_id}"
        if batch_id <= self._last_fold()[0] or fs.completed(self.spark, segment):
            return
        sums = [F.sum(F.col("sign") * value).cast("bigint").alias(name) for name, value in self.measures.items()]
        changes.groupBy(*self.keys).agg(*sums).write.mode("overwrite").parquet(segment)
        self._written.append(segment)

    def fold(self) -> None:
        """Add up all batches so far and store the sums as one segment."""
        segments = self._segments()
        if len(segments) < 2:
            return
        fold = f"{self.path}/folded/upto={max(segments)}"
        self.current().write.mode("overwrite").parquet(fold)
        for segment in self._written:
            fs.delete(self.spark, segment)
        self._written = [fold]

    def current(self) -> DataFrame:
        """The groups with at least one kept reading."""
        segments = self._segments().values()
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        added = self.spark.read.schema(self.schema).parquet(*segments).groupBy(*self.keys)
        return added.agg(*[F.sum(name).alias(name) for name in self.measures]).where("n_rows != 0")


def _known(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), 1).otherwise(0)


def daily_volume_state(spark: SparkSession, path: str) -> IncrementalAggregate:
    """Per (reading_date, detector_id): vehicle total and how many readings
    had a known count (a total is NULL when none had)."""
    return IncrementalAggregate(
        spark, path, ["reading_date", "detector_id"],
        {"total_count": F.coalesce(F.col("lane_count"), F.lit(0)), "n_known": _known("lane_count")},
        {"reading_date": "date", "detector_id": "string"},
    )


def daily_volume_trend(state: DataFrame) -> DataFrame:
    """Daily mean over detectors with a known total, from the view's state;
    NULL for a day on which none is known."""
    known = F.when(F.col("n_known") > 0, F.col("total_count"))
    return state.groupBy("reading_date").agg(F.avg(known).cast("double").alias("avg_total_count"))


def failure_count_state(spark: SparkSession, path: str) -> IncrementalAggregate:
    """Per (device_id, reading_date): failure readings and all readings."""
    return IncrementalAggregate(
        spark, path, ["device_id", "reading_date"],
        {"n_failures": F.when(is_sensor_failure(), 1).otherwise(0)},
        {"device_id": "string", "reading_date": "date"},
    )


def failure_counts(state: DataFrame) -> DataFrame:
    """Device-days with at least one failure, from the view's state."""
    return state.where(F.col("n_failures") > 0).select(
        "device_id", "reading_date", "n_failures", F.col("n_rows").alias("n_readings")
    )
