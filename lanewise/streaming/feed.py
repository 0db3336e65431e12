"""Driving merges from a stream or from batches of a table."""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.schema import RAW_READINGS_SCHEMA
from lanewise import fs
from lanewise.plans_support import small_splits
from lanewise.streaming.table import CleanReadingsTable


def run_feed(spark: SparkSession, source: str, table_path: str, checkpoint: str, views=(),
             max_files_per_trigger: int = None, available_now: bool = True, batches_per_fold: int = 20):
    """Stream raw deliveries from `source` (a landing folder of Parquet files,
    or one file) into the clean table and keep `views` up to date.

    Structured Streaming records which files each micro-batch read in the
    checkpoint, so a restarted run resumes after the last committed batch;
    a batch cut short is re-run and its merge is idempotent.  No row is
    dropped as late: a correction days after its reading still replaces it.
    With available_now the query processes what has arrived and stops.
    The table and the views are folded every `batches_per_fold` batches, so a
    query that runs without end doesn't slow down as batches add up.
    """
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(fs.stream_source_path(spark, source))
    table = CleanReadingsTable(spark, table_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        changes = table.merge(batch, batch_id)
        for view in views:
            view.apply(changes, batch_id)
        # Only now has every view seen the changes that folding removes.
        if (batch_id + 1) % batches_per_fold == 0:
            for part in (table, *views):
                part.fold()

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with small_splits(spark):  # each batch is read by the session's settings of that moment
        query = writer.start()
        if available_now:
            query.awaitTermination()
    if available_now:
        table.fold()
    return query


def received_batches(raw: DataFrame, days: int, since=None) -> list:
    """Windows (first, last), both inclusive, that cut the deliveries from
    `since` on into batches of `days` days of received_time.

    The first window starts at `since`, or else at midnight of the oldest
    delivery, and the last one ends with the newest.  Neighbouring windows share
    an instant: merging a delivery twice changes nothing, and one that arrives
    with the same received_time as the last merged one is not missed.
    """
    oldest, newest = raw.agg(F.min("received_time"), F.max("received_time")).first()
    if newest is None or (since is not None and newest < since):
        return []
    first = since or _dt.datetime.combine(oldest.date(), _dt.time())
    windows = []
    while True:
        last = min(first + _dt.timedelta(days=days), newest)
        windows.append((first, last))
        if last >= newest:
            return windows
        first = last


def run_batches(spark: SparkSession, raw: DataFrame, table_path: str, days: int = 7, views=()) -> DataFrame:
    """Merge the deliveries of a raw table into the clean table in batches of
    `days` days of received_time, oldest first.

    A batch's window is written down before the batch is merged.  A run that
    follows a stopped one first finishes exactly the last window, then goes on
    from its end, so deliveries that arrived in the meantime are merged too.
    Returns the clean table.
    """
    table = CleanReadingsTable(spark, table_path)
    folder = f"{table.path}/windows"

    def merge(batch_id: int, first: _dt.datetime, last: _dt.datetime) -> None:
        inside = F.col("received_time").between(*(F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first, last)))
        changes = table.merge(raw.where(inside), batch_id)
        for view in views:
            view.apply(changes, batch_id)

    started = [int(name) for name in fs.child_names(spark, folder) if name.isdigit()]
    batch_id, since = max(started, default=-1), None
    if started:
        first, since = map(_dt.datetime.fromisoformat, fs.read_text(spark, f"{folder}/{batch_id}").split("|"))
        merge(batch_id, first, since)
    for first, last in received_batches(raw, days, since):
        batch_id += 1
        fs.write_text(spark, f"{folder}/{batch_id}", f"{first.isoformat()}|{last.isoformat()}")
        merge(batch_id, first, last)
    table.fold()
    return table.read()
