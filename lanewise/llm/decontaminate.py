"""Benchmark passages inside documents, found by Wu-Manber search.

Every run of ten consecutive words of a benchmark item is a window to find; an item
with fewer words, but not none, is one window.
The search moves over a text word by word, looking at the two words that end at
its position.  A table says how far it may advance without missing a window:
far, if no window holds these words.  Where it may not advance, the hash of the whole
window selects the one to compare with the text.  All segments of a batch of
texts advance together, as numpy arrays.
"""

import functools
import string
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import portions
from lanewise.llm.rolling import Substrings
from lanewise.plans_support import materialize

WINDOW_WORDS = 10
BLOCK_WORDS = 2
SEGMENT_WORDS = 512
CHUNK_BYTES = 1_000_000
SLOTS_PER_WORD = 8
SPACE = ord(" ")

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_WORD_BYTES = {*string.ascii_letters.encode(), *string.digits.encode(), *range(128, 256)}
TO_WORDS = bytes(b if b in _WORD_BYTES else SPACE for b in range(256)).lower()


def normalized(text: str | None) -> bytes:
    """Lower-case words of a text, with one space between them."""
    return b" ".join((text or "").encode().translate(TO_WORDS).split())


class Words:
    """Word positions and hashes of several normalized texts, one after another."""

    def __init__(self, texts: list[bytes]):
        self.counts = np.array([text.count(b" ") + 1 if text else 0 for text in texts], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.data = b" ".join(text for text in texts if text)
        spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == SPACE)
        self.starts, self.ends = np.r_[0, spaces + 1], np.r_[spaces, len(self.data)]
        self.substrings = Substrings(self.data)

    def hashes(self, last: np.ndarray, words: int) -> np.ndarray:
        """Hash of the `words` words that end with each word of `last`."""
        return self.substrings.hashes(self.starts[last - words + 1], self.ends[last])


class WindowSearch:
    """Wu-Manber tables for the windows of `size` words in some texts.

    Windows are kept as hashes and as places in the joined texts.  `owners` names the
    text that each window is from; those of the k-th distinct window are
    `owners[groups[k] : groups[k + 1]]`.
    """

    def __init__(self, texts: list[bytes], size: int):
        self.size, self.block = size, min(BLOCK_WORDS, size)
        n_words = sum(text.count(b" ") + 1 for text in texts)
        bits = max(10, (n_words * SLOTS_PER_WORD).bit_length())
        self.table_shift = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, size - self.block + 1, np.int8)
        self.data = b" ".join(texts)
        found, offset, number = [], 0, 0
        for chunk in _chunks(texts):
            words = Words(chunk)
            place = np.arange(len(words.starts)) - np.repeat(words.first, words.counts)
            # Words further in than a window is long end one, so nothing may be skipped there.
            blocks = np.flatnonzero(place >= self.block - 1)
            slots = (words.hashes(blocks, self.block) >> self.table_shift).astype(np.int64)
            np.minimum.at(self.shifts, slots, np.maximum(size - 1 - place[blocks], 0).astype(np.int8))
            last = np.flatnonzero(place >= size - 1)
            owner = np.repeat(np.arange(number, number + len(chunk)), words.counts)[last]
            found.append((words.hashes(last, size), words.starts[last - size + 1] + offset, words.ends[last] + offset, owner))
            offset, number = offset + len(words.data) + 1, number + len(chunk)
        hashes, begins, ends, owners = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        self.owners = owners[order].astype(np.int32)
        self.hashes, first = np.unique(hashes[order], return_index=True)
        self.groups = np.r_[first, len(order)]
        self.begins, self.ends = begins[order[first]], ends[order[first]]

    def find(self, words: Words) -> Iterator[tuple[int, int]]:
        """The last word and the index of every occurrence of a window."""
        reach = np.maximum(words.counts - self.size + 1, 0)  # places a window can end at
        segments = -(-reach // SEGMENT_WORDS)
        owner = np.repeat(np.arange(len(reach)), segments)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)) * SEGMENT_WORDS
        at = words.first[owner] + self.size - 1 + offset
        stop = np.minimum(at + SEGMENT_WORDS, words.first[owner] + words.counts[owner])
        while len(at):
            blocks = words.hashes(at, self.block)
            shift = self.shifts[(blocks >> self.table_shift).astype(np.int64)]
            here = shift == 0
            if here.any():
                yield from self._confirm(words, at[here])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]

    def _confirm(self, words: Words, at: np.ndarray) -> Iterator[tuple[int, int]]:
        hashes = words.hashes(at, self.size)
        k = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        alike = self.hashes[k] == hashes
        at, k = at[alike], k[alike]
        for last, window, begin, end in zip(*(x.tolist() for x in (at, k, words.starts[at - self.size + 1], words.ends[at])), strict=True):
            if self.data[self.begins[window] : self.ends[window]] == words.data[begin:end]:
                yield last, window


class Benchmark:
    """Search for all windows of a set of (item id, text) pairs."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        by_size = defaultdict(list)
        for item, text in items:
            if words := normalized(text):
                by_size[min(WINDOW_WORDS, words.count(b" ") + 1)].append((item, words))
        self.searches = [(WindowSearch([words for _, words in some], size), [item for item, _ in some]) for size, some in by_size.items()]

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list[dict[str, int]], list[str]]]:
        """Word count, runs of hit words and ids of the items found, per text."""
        words = Words(texts)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        owners = words.first + words.counts
        for search, items in self.searches if words.data else []:
            for last, k in search.find(words):
                edges[last - search.size + 1] += 1
                edges[last + 1] -= 1
                owning = search.owners[search.groups[k] : search.groups[k + 1]]
                found[int(np.searchsorted(owners, last, "right"))].update(items[i] for i in owning.tolist() if items[i] is not None)
        hit = np.cumsum(edges) > 0
        for i, (first, count) in enumerate(zip(words.first.tolist(), words.counts.tolist(), strict=True)):
            spans = []
            if i in found:
                turns = np.flatnonzero(np.diff(np.r_[False, hit[first : first + count], False]))
                spans = [{"first": a, "last": b - 1} for a, b in turns.reshape(-1, 2).tolist()]
            yield count, spans, sorted(found.get(i, ()))


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class SharedItems:
    """Broadcast items with a name, by which a worker keeps the tables it built for them."""

    name: str
    items: Broadcast = field(compare=False)


@functools.lru_cache(maxsize=1)
def _tables(shared: SharedItems) -> Benchmark:
    return Benchmark(shared.items.value)


def _scan(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The columns of `docs` but `text`, and what its texts hold of `items`."""
    pairs = [(row[0], row[1]) for row in items.select(F.col("item_id").cast("string"), "text").collect()]
    shared = SharedItems(uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _tables(shared)
        spans = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))
        for batch in portions(batches):
            rows = [row for chunk in _chunks([normalized(text) for text in batch["text"].to_pylist()]) for row in benchmark.scan(chunk)]
            counts, runs, ids = zip(*rows, strict=True) if rows else ((), (), ())
            arrays = [pa.array(counts, pa.int64()), pa.array(runs, spans), pa.array(ids, pa.list_(pa.string()))]
            own = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch[name] for name in own), *arrays], names=[*own, "n_words", "spans", "item_ids"])

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.mapInArrow(run, f"{own}, n_words long, spans array<struct<first: long, last: long>>, item_ids array<string>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_broadcast_bytes: int = 16_000_000) -> DataFrame:
    """Words of each document that lie in a window of `benchmark`.

    Returns `doc_id`, `n_words`, `n_hit`, `spans` (runs of hit words, numbered
    from 0) and `item_ids` (as strings, sorted) of the items whose windows occur.
    A null or empty text has no words; an item without words is never found; a
    window of an item whose id is null counts as a hit without naming an item.
    An empty table gives an empty result, and an empty benchmark no hits.

    Each worker holds the benchmark, in up to 25 times the memory of its text.  One
    larger than `max_broadcast_bytes` is split into parts, which are searched one after
    another over a stored copy of the texts.  Results are the same for every size.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // max_broadcast_bytes + 1
    docs = docs.select("doc_id", "text")
    if parts == 1:
        found = _scan(docs, benchmark)
    else:
        # Rows are told apart by number, as ids may repeat.
        numbered = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
        scans = [materialize(_scan(numbered, benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part))) for part in range(parts)]
        found = functools.reduce(DataFrame.unionAll, scans).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
        joined = """aggregate(spans, cast(array() as array<struct<first: long, last: long>>), (done, s) ->
            if(size(done) > 0 and s.first <= done[size(done) - 1].last + 1,
               concat(slice(done, 1, size(done) - 1), array(named_struct('first', done[size(done) - 1].first, 'last', greatest(done[size(done) - 1].last, s.last)))),
               concat(done, array(s))))"""
        found = found.withColumn("spans", F.expr(joined))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids")
