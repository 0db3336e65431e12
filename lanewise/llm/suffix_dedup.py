"""Removal of byte strings that repeat across documents.

A window is a string of 50 bytes, and one that also starts in a document with a
smaller id is removed.  Windows are compared by sorting suffixes.  So that each
task sorts its share, every window belongs to the least hash of the 16-byte
strings inside it, its anchor: equal windows have equal anchors.  Neighbouring
windows mostly share their anchor and travel as one stretch of text.

1. Each block of documents lists its anchors, and anchors found in only one
   document drop out.  This leaves the text that may repeat.
2. Each block sends every distinct stretch around its other anchors to the task
   of the anchor, with the smallest id of a document holding it.
3. That task sorts the suffixes of all stretches and answers which windows start
   in a document with a smaller id.
4. Each block removes the bytes that these windows cover.

The texts are shuffled once; every step reads the same shuffled blocks.
"""

import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lanewise.llm.relay import MESSAGE, SCHEMA, Relay
from lanewise.llm.rolling import mix
from lanewise.llm.suffix_sort import sort_suffixes

WINDOW_BYTES = 50
ANCHOR_BYTES = 16
MAX_STRETCH = 64  # windows in a stretch; their answers fit an integer's bits
BLOCK_BYTES = 8_000_000
SPREAD_BLOCKS = 256  # blocks from which an anchor's windows are dealt out one by one
DIRECT_BLOCKS = 10_000  # blocks up to which they write to each task without a relay
ALL = np.uint64(2**64 - 1)


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 window of every stretch of a text, and its anchor."""
    n = len(data) - WINDOW_BYTES + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    least = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    reach, wanted = 1, WINDOW_BYTES - ANCHOR_BYTES + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    changes = np.flatnonzero(least[1:] != least[:-1])
    edges = np.empty(len(changes) + 2, np.int64)
    edges[0], edges[1:-1], edges[-1] = 0, changes + 1, n
    sizes = edges[1:] - edges[:-1]
    if sizes.max() > MAX_STRETCH:
        pieces = -(-sizes // MAX_STRETCH)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        edges = np.append(np.repeat(edges[:-1], pieces) + step * MAX_STRETCH, n)
    return edges[:-1], edges[1:], mix(least[edges[:-1]])


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The task of each 64-bit hash; ascending hashes have ascending tasks."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


class Block:
    """Documents of one block, in order of their ids; null ids come last."""

    def __init__(self, table: pa.Table):
        self.rows = table.take(pc.sort_indices(table["doc_id"]))
        self.ids = self.rows["doc_id"].combine_chunks().cast(pa.int64()).fill_null(2**63 - 1).to_numpy(zero_copy_only=False)

    def texts(self) -> Iterator[bytes]:
        for text in self.rows["text"].cast(pa.binary()):
            yield text.as_py() or b""

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and whether several documents have them."""
        each = [np.unique(stretches(text)[2]) for text in self.texts()]
        anchors, counts = np.unique(np.concatenate(each), return_counts=True)
        return anchors, counts > 1


class Repeats:
    """The distinct stretches of a block around anchors that other documents share."""

    def __init__(self, block: Block, shared: np.ndarray, spread: np.ndarray, parts: int):
        order = np.argsort(shared)
        shared, spread = shared[order], spread[order]
        self.number: dict[bytes, int] = {}
        owners: list[int] = []
        tasks: list[int] = []
        self.places: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # of each document
        for doc, text in zip(block.ids.tolist(), block.texts(), strict=True):
            first, stop, anchors = stretches(text)
            at = np.searchsorted(shared, anchors)
            known = at < len(shared)
            known[known] = shared[at[known]] == anchors[known]
            first, stop, anchors, apart = first[known], stop[known], anchors[known], spread[at[known]]
            if apart.any():
                sizes = np.where(apart, stop - first, 1)
                offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                anchors, apart = np.repeat(anchors, sizes), np.repeat(apart, sizes)
                stop, first = np.repeat(stop, sizes), np.repeat(first, sizes) + offset
                stop = np.where(apart, first + 1, stop)
            numbers = []
            task = part_of(anchors, parts).tolist()
            for a, b, t, alone in zip(first.tolist(), stop.tolist(), task, apart.tolist(), strict=True):
                stretch = text[a : b + WINDOW_BYTES - 1]
                number = self.number.setdefault(stretch, len(owners))
                if number == len(owners):
                    owners.append(doc)
                    tasks.append(zlib.crc32(stretch) * parts >> 32 if alone else t)
                numbers.append(number)
            self.places.append((first, stop, np.array(numbers, np.int64)))
        self.owners = np.array(owners, np.int64)
        tasks = np.array(tasks, np.int64)
        by_task = np.argsort(tasks, kind="stable")
        firsts = np.flatnonzero(np.r_[True, np.diff(tasks[by_task]) > 0][: len(tasks)])
        self.by_task = dict(zip(tasks[by_task[firsts]].tolist(), np.split(by_task, firsts[1:]), strict=True)) if len(tasks) else {}


def earlier_windows(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each stretch, as bits, the windows that start in a document before its owner."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(text, len(number)) for text in texts], np.int64)
    data = b"".join(number)
    first_owner = np.full(len(number), 2**63 - 1)
    np.minimum.at(first_owner, which, owners)
    lengths = np.fromiter(map(len, number), np.int64, len(number))
    windows = lengths - WINDOW_BYTES + 1
    begin = np.cumsum(windows) - windows
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(lengths) - lengths - begin, windows)
    order, classes = sort_suffixes(data, starts, WINDOW_BYTES)
    earliest = np.empty(len(starts), np.int64)
    owner = np.repeat(first_owner, windows)[order]
    earliest[order] = np.minimum.reduceat(owner, np.flatnonzero(np.r_[True, np.diff(classes) > 0]))[classes]

    sizes = windows[which]
    ends = np.cumsum(sizes)
    bit = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    before = earliest[np.repeat(begin[which], sizes) + bit] < np.repeat(owners, sizes)
    return np.add.reduceat(before.astype(np.uint64) << bit.astype(np.uint64), ends - sizes)


def covered(n_bytes: int, windows: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in one of the marked windows."""
    ahead = np.cumsum(np.r_[0, windows])
    place = np.arange(n_bytes)
    return ahead[np.minimum(place + 1, len(windows))] > ahead[np.clip(place - WINDOW_BYTES + 1, 0, len(windows))]


def _message(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(SCHEMA)
    return pa.table([pa.array(values, field.type) for field, values in zip(SCHEMA, columns, strict=True)], SCHEMA)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _list_anchors(table: pa.Table, parts: int) -> pa.Table:
    anchors, several = Block(table).anchors()
    block = table["block"][0].as_py()
    tasks = part_of(anchors, parts)
    firsts = np.flatnonzero(np.r_[True, np.diff(tasks) > 0][: len(tasks)])
    rows = zip(tasks[firsts].tolist(), np.split(anchors, firsts[1:]), np.split(several, firsts[1:]), strict=True) if len(tasks) else ()
    return _message([(part, block, a.tobytes(), s.tobytes(), None) for part, a, s in rows])


def _share_anchors(table: pa.Table, spread_blocks: int) -> pa.Table:
    """Per block its anchors that several documents have, flagged if very many blocks do."""
    anchors, several = _joined(table["hashes"], np.uint64), _joined(table["flags"], bool)
    sizes = [len(flags) for flags in table["flags"].to_pylist()]
    distinct, which, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    inside = np.zeros(len(distinct), bool)
    inside[which[several]] = True
    keep, spread = ((counts > 1) | inside)[which], (counts >= spread_blocks)[which]
    rows, start = [], 0
    for block, size in zip(table["block"].to_pylist(), sizes, strict=True):
        chosen = np.flatnonzero(keep[start : start + size]) + start
        if len(chosen):
            rows.append((-1, block, anchors[chosen].tobytes(), spread[chosen].tobytes(), None))
        start += size
    return _message(rows)


def _repeats(block: Block, answers: pa.Table, parts: int) -> Repeats:
    anchors = answers.filter(pc.equal(answers["part"], -1))
    return Repeats(block, _joined(anchors["hashes"], np.uint64), _joined(anchors["flags"], bool), parts)


def _send_stretches(docs: pa.Table, anchors: pa.Table, parts: int) -> pa.Table:
    if not (docs.num_rows and anchors.num_rows):
        return _message([])
    repeats = _repeats(Block(docs), anchors, parts)
    texts = list(repeats.number)
    block = docs["block"][0].as_py()
    rows = []
    for part, numbers in repeats.by_task.items():
        own = [texts[i] for i in numbers]
        rows.append((part, block, repeats.owners[numbers].tobytes(), bytes(len(text) - WINDOW_BYTES for text in own), zstandard.compress(b"".join(own), 1)))
    return _message(rows)


def _answer(table: pa.Table) -> pa.Table:
    """Earlier windows of the stretches that blocks sent to one part."""
    texts: list[bytes] = []
    for lengths, text in zip(table["flags"].to_pylist(), table["texts"].to_pylist(), strict=True):
        text, start = zstandard.decompress(text), 0
        for length in lengths:
            texts.append(text[start : start + length + WINDOW_BYTES])
            start += length + WINDOW_BYTES
    bits = earlier_windows(texts, _joined(table["hashes"], np.int64))
    rows, start = [], 0
    for part, block, lengths in zip(table["part"].to_pylist(), table["block"].to_pylist(), table["flags"].to_pylist(), strict=True):
        rows.append((part, block, bits[start : start + len(lengths)].tobytes(), None, None))
        start += len(lengths)
    return _message(rows)


RESULT = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove(docs: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    block = Block(docs)
    repeats = _repeats(block, answers, parts)
    bits = np.zeros(len(repeats.owners), np.uint64)
    for part, hashes in zip(answers["part"].to_pylist(), answers["hashes"].to_pylist(), strict=True):
        if part >= 0:
            bits[repeats.by_task[part]] = np.frombuffer(hashes, np.uint64)
    rows = []
    for doc, text, (first, stop, numbers) in zip(block.ids, block.texts(), repeats.places, strict=True):
        found = np.where(repeats.owners[numbers] < doc, ALL, bits[numbers]) if len(numbers) else numbers
        if not found.any():
            rows.append((len(text), 0, 0, text))
            continue
        sizes = stop - first
        bit = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        windows = np.zeros(len(text) - WINDOW_BYTES + 1, np.int64)
        windows[np.repeat(first, sizes) + bit] = (np.repeat(found, sizes) >> bit.astype(np.uint64)) & np.uint64(1)
        gone = covered(len(text), windows)
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
        rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    columns = zip(*rows, strict=True) if rows else [()] * len(RESULT)
    out = block.rows.drop_columns(["text", "block"])
    for field, values in zip(RESULT, columns, strict=True):
        out = out.append_column(field, pa.array(values, field.type))
    return out


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES, spread_blocks: int = SPREAD_BLOCKS, direct_blocks: int = DIRECT_BLOCKS) -> DataFrame:
    """Cut from each text the bytes in 50-byte strings that start in an earlier document.

    A document is earlier if its `doc_id`, an integer, is smaller.  Texts count as
    UTF-8 bytes, and strings are judged on the input, not on what is left of it.
    Returns `doc_id`, the columns named in `carry`, `n_bytes`, `n_removed`, `n_spans`
    (maximal removed runs) and `kept`, the other bytes; a cut may fall inside a
    character.  Other columns are ignored.  Null texts count as
    empty.  Repeats within a document stay, and so do repeats between rows with
    the same id.  A null id counts as larger than all others.

    `block_bytes` sets how much text a task holds.  Windows of an anchor that
    at least `spread_blocks` blocks share go to many tasks instead of one.  Beyond
    `direct_blocks` blocks, relay tasks gather what blocks send each other, so that
    the rows sent don't grow with the square of the input.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(total // block_bytes + 1, spark.sparkContext.defaultParallelism)
    blocks = docs.select("doc_id", *carry, "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("block")).repartition(parts, "block")

    relay = Relay(1 if parts <= direct_blocks else isqrt(parts))

    def list_anchors(docs: pa.Table) -> pa.Table:
        return relay.send(_list_anchors(docs, parts), "part", docs)

    def share_anchors(packets: pa.Table) -> pa.Table:
        anchors = relay.receive(packets)
        return relay.send(_share_anchors(anchors, spread_blocks), "block", anchors)

    def send_stretches(docs: pa.Table, packets: pa.Table) -> pa.Table:
        return relay.send(_send_stretches(docs, relay.receive(packets), parts), "part", docs)

    def answer(packets: pa.Table) -> pa.Table:
        stretches = relay.receive(packets)
        return relay.send(_answer(stretches), "block", stretches)

    def remove(docs: pa.Table, packets: pa.Table) -> pa.Table:
        return _remove(docs, relay.receive(packets), parts)

    anchors = relay.pass_on(blocks.groupBy("block").applyInArrow(list_anchors, MESSAGE), "part")
    shared = relay.pass_on(anchors.groupBy("part").applyInArrow(share_anchors, MESSAGE), "block")
    sent = relay.pass_on(blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_stretches, MESSAGE), "part")
    answers = relay.pass_on(sent.groupBy("part").applyInArrow(answer, MESSAGE), "block")
    result = StructType([*docs.select("doc_id", *carry).schema, *(StructField(f.name, BinaryType() if f.name == "kept" else LongType()) for f in RESULT)])
    return blocks.groupBy("block").cogroup(shared.unionAll(answers).groupBy("block")).applyInArrow(remove, result)
