"""The clean readings table kept up to date batch by batch.

The table is a set of Parquet segments that are written once and never changed:

- `changes/batch=N` holds what batch N changed: a row of sign +1 for each
  delivery that became the kept one of its reading, and one of sign -1 for the
  delivery it replaced.
- `folded/upto=N` holds the kept readings of some dates after batch N.

Reading the table takes each date from its latest fold and resolves only the
dates that have changed since.  A date that a single batch wrote needs neither: its
changes are its kept readings.  A one-row correction therefore writes two rows,
whatever the size of the table.  `fold` brings the changed dates up to date; run
it now and then, so that reading stays cheap.

A segment counts once its write is complete.  A batch run again after a stop
finds its changes, or computes them from the same table as before.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise.operators.clean import derive_by_date, latest_delivery
from lanewise.plans_support import small_splits
from lanewise.schema import CLEAN_READINGS_COLUMNS, RAW_READINGS_COLUMNS, RAW_READINGS_SCHEMA, READING_IDENTITY_SORTED
from lanewise import fs

PARTITION = "cst_date"

CLEAN_READINGS_SCHEMA = T.StructType(
    list(RAW_READINGS_SCHEMA.fields)
    + [
        T.StructField("start_clock", T.StringType()),
        T.StructField("end_clock", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("reading_hour", T.TimestampNTZType()),
        T.StructField("site_key", T.StringType()),
    ]
)
_CHANGES_SCHEMA = T.StructType([*CLEAN_READINGS_SCHEMA.fields, T.StructField("sign", T.IntegerType())])


def partition_name(date) -> str:
    """Name of the partition folder of a date; Spark's own name for NULL."""
    return f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if date is None else date}"


class CleanReadingsTable:
    """Clean readings stored at `path`, merged one batch at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written = []  # change segments of this run, removed once folded

    def _segments(self, kind: str) -> dict:
        """Complete segments of a kind by the number of their batch, in order."""
        return fs.numbered_segments(self.spark, f"{self.path}/{kind}")

    def _partitions(self) -> tuple:
        """Path of each partition's latest fold and of its later changes, by name."""
        folded, upto, changed = {}, {}, {}
        for batch, path in self._segments("folded").items():
            for name in fs.partition_names(self.spark, path):
                folded[name], upto[name] = f"{path}/{name}", batch
        for batch, path in self._segments("changes").items():
            for name in fs.partition_names(self.spark, path):
                if batch > upto.get(name, -1):
                    changed.setdefault(name, []).append(f"{path}/{name}")
        return folded, changed

    def _load(self, paths, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _current(self, names=None) -> DataFrame:
        """Kept readings of the named partitions, or of all."""
        folded, changed = self._partitions()
        if names is not None:
            folded, changed = ({n: p for n, p in part.items() if n in names} for part in (folded, changed))
        mixed = self._mixed(folded, changed)
        still = self._load([p for n, p in folded.items() if n not in mixed], CLEAN_READINGS_SCHEMA)
        if alone := [p for n, paths in changed.items() if n not in mixed for p in paths]:
            still = still.unionByName(self._gained(alone))
        if not mixed:
            return still
        before = self._load([p for n, p in folded.items() if n in mixed], CLEAN_READINGS_SCHEMA)
        gained = self._gained([p for n, paths in changed.items() if n in mixed for p in paths])
        return still.unionByName(latest_delivery(before.unionByName(gained)))

    def _gained(self, paths) -> DataFrame:
        return self._load(paths, _CHANGES_SCHEMA).where("sign = 1").drop("sign")

    @staticmethod
    def _mixed(folded: dict, changed: dict) -> set:
        """Names of partitions whose readings lie in more than one segment."""
        return {name for name, paths in changed.items() if name in folded or len(paths) > 1}

    def read(self) -> DataFrame:
        """The current clean readings, with the ingest columns."""
        return self._current().select(*CLEAN_READINGS_COLUMNS)

    def merge(self, batch_raw: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of raw deliveries; returns the batch's signed changes.

        Each reading's newest delivery of the batch is compared with the kept
        one.  A repeat of the kept delivery or an older one changes nothing.
        """
        segment = f"{self.path}/changes/batch={batch_id}"
        if not fs.completed(self.spark, segment):
            self._write_changes(batch_raw, segment)
            self._written.append(segment)
        changed = [f"{segment}/{name}" for name in fs.partition_names(self.spark, segment)]
        return self._load(changed, _CHANGES_SCHEMA)

    def _write_changes(self, batch_raw: DataFrame, segment: str) -> None:
        raw = batch_raw.select(*RAW_READINGS_COLUMNS)
        # One date per day the batch spans: a short list even for a late batch.
        dates = [row[0] for row in raw.select(F.to_date("cst_time")).distinct().collect()]
        stored = set().union(*self._partitions())
        known = [date for date in dates if partition_name(date) in stored]
        # Only readings of dates that the table has are compared with kept ones.
        day = F.to_date("cst_time")
        is_known = F.when(day.isNull(), None in known).otherwise(day.isin([date for date in known if date]))
        parts = []
        if len(known) < len(dates) or not dates:
            parts.append(latest_delivery(raw.where(~is_known) if known else raw).withColumn("sign", F.lit(1)))
        if known:
            parts.append(self._replacements(raw.where(is_known) if len(known) < len(dates) else raw, {partition_name(date) for date in known}))
        self._write_by_date(reduce(DataFrame.unionByName, parts), segment, ["sign"])

    def _replacements(self, raw: DataFrame, names: set) -> DataFrame:
        """Signed rows of the deliveries that are newer than the kept ones."""
        arrived, kept = latest_delivery(raw), self._current(names).select(*RAW_READINGS_COLUMNS)
        new, old = arrived.select(F.struct("*").alias("new")), kept.select(F.struct("*").alias("old"))
        same = F.lit(True)
        for name in READING_IDENTITY_SORTED:
            same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        order = ["received_time", "record_id"]
        newer = F.struct(*(f"new.{name}" for name in order)) > F.struct(*(f"old.{name}" for name in order))
        gained = new.join(old, same, "left").where(F.col("old").isNull() | newer)
        signed = F.array(
            F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")),
            F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")),
        )
        return gained.select(F.explode(signed).alias("change")).where("change.row is not null").select("change.row.*", "change.sign")

    def _write_by_date(self, rows: DataFrame, segment: str, keep=()) -> None:
        """Write clean readings from `rows`, which need only the raw columns."""
        dated = derive_by_date(rows.select(*RAW_READINGS_COLUMNS, *keep), PARTITION, keep)
        with small_splits(dated.sparkSession):
            dated.write.mode("overwrite").partitionBy(PARTITION).parquet(segment)

    def fold(self) -> None:
        """Write the current readings of all dates spread over several segments."""
        if mixed := self._mixed(*self._partitions()):
            self._write_by_date(self._current(mixed), f"{self.path}/folded/upto={max(self._segments('changes'))}")
        # Changes stay while they are the only place of a date's readings.
        needed = {path.rpartition("/")[0] for paths in self._partitions()[1].values() for path in paths}
        for segment in self._written:
            if segment not in needed:
                fs.delete(self.spark, segment)
        self._written = [segment for segment in self._written if segment in needed]

    def last_batch(self) -> int:
        """Number of the last merged batch, or -1."""
        return max([*self._segments("changes"), *self._segments("folded")], default=-1)
