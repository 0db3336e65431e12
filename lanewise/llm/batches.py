"""Arrow batches in portions that bound a Python worker's memory."""

from collections.abc import Iterator

import pyarrow as pa

ROWS = 1000


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
