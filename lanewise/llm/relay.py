"""Messages between very many tasks, passed on by relay tasks.

If each of n tasks writes a row to each of n others, rows grow with the square of
n.  Here a task writes one packet for every `width` neighbouring receivers.  A relay
task opens the packets of `width` neighbouring senders for the same receivers and
writes one packet to each of them.  With a width near the square root of n, this
makes about twice that root of rows a task, and a relay task holds about as much as
one sender wrote.

Messages are rows of `SCHEMA`, from and to a numbered part or a numbered block.
With a width of 1 they travel as they are.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE = "part int, block int, hashes binary, flags binary, texts binary"
SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("flags", pa.binary()), ("texts", pa.binary())])
SENDER = {"part": "block", "block": "part"}


def pack(messages: pa.Table, to: str, sender: int, width: int) -> pa.Table:
    """Packets for every `width` neighbouring receivers; `to` names the receivers' column."""
    if not messages.num_rows:
        return messages
    receivers = messages[to].to_numpy() // width
    order = np.argsort(receivers, kind="stable")
    batch, receivers = messages.take(order).combine_chunks().to_batches()[0], receivers[order]
    edges = np.flatnonzero(np.r_[True, receivers[1:] != receivers[:-1], True]).tolist()
    rows = [{to: receivers[a], SENDER[to]: sender, "texts": batch.slice(a, b - a).serialize().to_pybytes()} for a, b in pairwise(edges)]
    return pa.Table.from_pylist(rows, SCHEMA)


def unpack(packets: pa.Table) -> pa.Table:
    return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(packet), SCHEMA) for packet in packets["texts"].to_pylist()], SCHEMA)


class Relay:
    def __init__(self, width: int):
        self.width = width

    def send(self, messages: pa.Table, to: str, origin: pa.Table) -> pa.Table:
        """What a task writes; `origin`, the rows it works on, have its number."""
        if self.width == 1 or not messages.num_rows:
            return messages
        return pack(messages, to, origin[SENDER[to]][0].as_py() // self.width, self.width)

    def pass_on(self, packets: DataFrame, to: str) -> DataFrame:
        """Packets with one receiver each."""
        if self.width == 1:
            return packets
        return packets.groupBy("part", "block").applyInArrow(lambda t: pack(unpack(t), to, t[SENDER[to]][0].as_py(), 1), MESSAGE)

    def receive(self, packets: pa.Table) -> pa.Table:
        return packets if self.width == 1 else unpack(packets)
