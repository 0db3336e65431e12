"""Incremental processing of the readings feed.

`CleanReadingsTable.merge` folds a batch of raw deliveries into the clean
readings table; `IncrementalAggregate` keeps grouped sums up to date from the
signed changes each merge reports; `feed` wires both to a Structured
Streaming source through `foreachBatch`.
"""

from lanewise.streaming.table import CleanReadingsTable
from lanewise.streaming.views import IncrementalAggregate, daily_volume_state, failure_count_state
from lanewise.streaming.feed import run_feed, run_batches

__all__ = [
    "CleanReadingsTable",
    "IncrementalAggregate",
    "daily_volume_state",
    "failure_count_state",
    "run_feed",
    "run_batches",
]
