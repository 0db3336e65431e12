"""Groups of near-duplicate documents by MinHash.

A document is the set of its runs of words.  Its signature holds, for each
of 40 hash functions, 16 bits of the least hash in the set; two signatures
differ at few positions if the sets are similar.  The search for close
signatures is a multi-index join: a signature is cut into chunks of four
positions, and if two signatures differ at 19 positions or fewer, some chunk
has at most one of them.  Each chunk is therefore looked up with each of its
positions left out in turn, which finds all such pairs.  Most pairs that differ
at a few more positions share a chunk too, and they are let through up to 23:
of sets with 80 % in common, fewer than one pair in ten million is missed.

Close signatures only propose groups.  Links are confirmed on the full sets.
Documents with equal sets are one node from the start.  Very large groups are cut
into pieces (see `join_groups`).  A task returns what it has joined, never all
pairs.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import portions
from lanewise.llm.components import connected_components
from lanewise.llm.rolling import Substrings, mix
from lanewise.plans_support import materialize

POSITIONS = 40
CHUNK = 4
MAX_DISTANCE = 23
SIGNATURES_PER_PIECE = 4096
TEXT_BYTES_PER_PIECE = 4_000_000
ROWS_PER_TASK = 4_000
HASHES = 2**40

_SEEDS = mix(np.arange(1, 2 * POSITIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, POSITIONS, 1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words, ASCII case ignored.

    A text with fewer words is one run, and one without words an empty set.
    """
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    runs = max(1, len(starts) - words + 1)
    return np.unique(Substrings(data).hashes(starts[:runs], ends[-runs:]))


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the least hash of a set under each hash function."""
    least = np.full(POSITIONS, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 8192):
        np.minimum(least, ((hashes[start : start + 8192] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.int32)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_shingles`, `set_digest` (null for an empty set) and `signature`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes, digests, signatures = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found))
            arrays = [batch["doc_id"], batch["n_bytes"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))]
            yield pa.record_batch(arrays, names=["doc_id", "n_bytes", "n_shingles", "set_digest", "signature"])

    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length("text").alias("n_bytes"), "text")
    return texts.mapInArrow(run, "doc_id long, n_bytes int, n_shingles long, set_digest binary, signature array<int>")


def chunk_keys() -> Column:
    """Keys that close signatures share: each chunk with each position left out."""
    positions = F.col("signature")
    keys = []
    for start in range(0, POSITIONS, CHUNK):
        for left_out in range(start, start + CHUNK):
            keys.append(F.xxhash64(F.lit(left_out), *(positions[i] for i in range(start, start + CHUNK) if i != left_out)))
    return F.array(*keys)


class Forest:
    """Union of many pairs at once; the root of a tree is its least member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        found = self.parent[members]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        return found

    def join(self, one: np.ndarray, other: np.ndarray) -> None:
        while len(one):
            one, other = self.roots(one), self.roots(other)
            apart = one != other
            one, other = one[apart], other[apart]
            np.minimum.at(self.parent, np.maximum(one, other), np.minimum(one, other))


def _links(ids: np.ndarray, forest: Forest) -> pa.Table:
    roots = forest.roots(np.arange(len(ids)))
    linked = roots != np.arange(len(ids))
    return pa.table({"doc_id": ids[linked], "root": ids[roots[linked]]})


def join_signatures(table: pa.Table) -> pa.Table:
    """Join documents of a cell whose signatures are close."""
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    ids, members = np.unique(table["doc_id"].to_numpy()[order], return_inverse=True)
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, POSITIONS)[order].astype(np.uint16)
    stops = np.searchsorted(cells, cells, "right")
    forest = Forest(len(ids))
    at, distance = np.arange(len(cells)), 1
    while len(at := at[at + distance < stops[at]]):
        apart = at[forest.roots(members[at]) != forest.roots(members[at + distance])]
        close = apart[(signatures[apart] != signatures[apart + distance]).sum(axis=1) <= MAX_DISTANCE]
        forest.join(members[close], members[close + distance])
        distance += 1
    return _links(ids, forest)


def join_similar(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Join documents of a cell whose full sets are similar enough."""
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    ids, members = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
    forest = Forest(len(ids))
    for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        sets = [shingles(table["text"][int(row)].as_py(), words) for row in rows]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        distinct, terms = np.unique(np.concatenate(sets), return_inverse=True)
        own = members[rows]
        for i in range(len(rows)):
            roots = forest.roots(own)
            if (roots == roots[i]).all():
                continue
            held = np.zeros(len(distinct), np.int64)
            held[terms[starts[i] : starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(held[terms], starts)
            linked = own[100 * common >= percent * (sizes + sizes[i] - common)]
            forest.join(np.full(len(linked), own[i]), linked)
    return _links(ids, forest)


def join_groups(members: DataFrame, contents: DataFrame, limit: int, tasks: int, join: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Components of the links that `join` finds between members of the same group.

    `members` has `group`, `doc_id` and `weight`, and `contents` what `join` compares
    for each `doc_id`.  A group that weighs more than `limit` is cut into pieces.
    Each piece is first compared within itself and with a small share of the whole
    group, which joins most of a group of copies into one tree.  Only members
    outside the largest tree are then compared with all pieces.  So all pairs are
    covered, while most members are sent once or twice, however large the group.
    """

    def components(cells: DataFrame) -> DataFrame:
        dealt = cells.join(contents, "doc_id").withColumn("task", F.pmod("cell", F.lit(tasks)))
        return connected_components(dealt.groupBy("task").applyInArrow(join, "doc_id long, root long"))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    def piece_of(total: Column) -> Column:
        return F.floor(total / limit).cast("int") + 1

    totals = materialize(members.groupBy("group").agg(F.count("*").alias("n"), F.sum("weight").alias("total")).where("n > 1"))
    sized = members.join(totals.select("group", "total", piece_of(F.col("total")).alias("pieces")), "group")
    sized = sized.withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces").cast("int"))
    shared = (F.col("pieces") > 1) & (F.pmod(F.xxhash64(F.lit("shared"), "doc_id"), F.lit(HASHES)) < HASHES * limit / 4 / F.col("total"))
    dealt = sized.select("group", "doc_id", F.explode(F.when(shared, numbers("pieces")).otherwise(F.array("piece"))).alias("piece"))
    found = components(dealt.select("doc_id", F.xxhash64("group", "piece").alias("cell")))

    large = totals.where(F.col("total") >= limit)
    if large.isEmpty():
        return found
    trees = found.withColumnRenamed("node", "doc_id")
    placed = sized.join(large.select("group"), "group", "left_semi").join(trees, "doc_id", "left")
    placed = materialize(placed.select("group", "doc_id", "weight", "pieces", "piece", F.coalesce("least", "doc_id").alias("tree")))
    weights = placed.groupBy("group", "tree").agg(F.sum("weight").alias("weight")).groupBy("group")
    largest = weights.agg(F.max_by("tree", F.struct("weight", "tree")).alias("largest"), (F.sum("weight") - F.max("weight")).alias("outside"))
    split = materialize(largest.where("outside > 0").select("group", "largest", piece_of(F.col("outside")).alias("parts")))
    placed = placed.join(split, "group").withColumn("part", F.when(F.col("tree") != F.col("largest"), F.pmod(F.xxhash64(F.lit("part"), "doc_id"), "parts").cast("int")))

    # A part of the members outside meets every piece; the pieces leave out members that
    # are in this part or have met it already.
    outside = placed.where("part is not null").select("group", "doc_id", F.explode(numbers("pieces")).alias("piece"), "part")
    later = F.filter(numbers("parts"), lambda part: part > F.coalesce("part", F.lit(-1)))
    inside = placed.select("group", "doc_id", "piece", F.explode(later).alias("part"))
    more = components(outside.unionAll(inside).select("doc_id", F.xxhash64("group", "piece", "part").alias("cell")))
    return connected_components(found.unionAll(more))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, signatures_per_piece: int = SIGNATURES_PER_PIECE, text_bytes_per_piece: int = TEXT_BYTES_PER_PIECE
) -> DataFrame:
    """The group of near duplicates each document belongs to.

    Documents are linked if their sets of runs of `words` words have at least
    `percent` of their union in common.  Returns `doc_id`, `n_shingles` (size of the
    set), `component_id` (smallest `doc_id` reachable over links) and `kept`, true for
    that document.  Documents without words, null texts too, are linked with none.

    `doc_id` is an integer.  Each row gets a result; rows with the same `doc_id` count
    as one document.
    """
    described = materialize(describe(docs, words))
    tasks = described.count() // ROWS_PER_TASK + docs.sparkSession.sparkContext.defaultParallelism
    sets = materialize(described.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("doc_id")))
    first = described.join(sets.select("doc_id"), "doc_id", "left_semi")

    keyed = first.select(F.explode(chunk_keys()).alias("group"), "doc_id", F.lit(1).alias("weight"))
    proposed = join_groups(keyed, first.select("doc_id", "signature"), signatures_per_piece, tasks, join_signatures)

    members = proposed.unionAll(proposed.select(F.col("least").alias("node"), "least").distinct()).toDF("doc_id", "group")
    members = members.join(described.select("doc_id", F.col("n_bytes").alias("weight")), "doc_id")
    # The members grow with the documents, so their join with the texts always shuffles both.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").hint("merge")
    linked = join_groups(members, texts, text_bytes_per_piece, tasks, lambda table: join_similar(table, words, percent)).toDF("first_id", "least")

    same = sets.withColumnRenamed("doc_id", "first_id").join(linked, "first_id", "left")
    component = F.coalesce("least", "first_id", "doc_id")
    return (
        described.join(same, "set_digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
