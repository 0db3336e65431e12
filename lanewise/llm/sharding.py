"""Contiguous shards of near equal size that keep equal texts together.

Texts are hashed into ordered buckets, which are never split.  The smallest
capacity for which the buckets fit the shards in order is found by binary
search; each trial fills shard after shard greedily.  The shards are then cut at
the places that the best trial used.
"""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.plans_support import materialize

BUCKET_BITS = 16
ROWS_PER_SLICE = 50_000


def greedy_cuts(ends: list[int], capacity: int, n_shards: int) -> list[int] | None:
    """Where each shard ends when filled up to `capacity` in order, or None.

    `ends` holds running totals of the group sizes.  The result has one end per
    shard, as a number of groups; None means that the groups don't fit.
    """
    cuts, filled = [], 0
    for _ in range(n_shards):
        cuts.append(bisect_right(ends, filled + capacity))
        filled = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts if cuts[-1] == len(ends) else None


def minimax_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """Ends of `n_shards` runs of `sizes` whose largest total is the least possible."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, n_shards):
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(ends, low, n_shards)


def assign_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """`shard` and `slot` of each row of `docs`, for shards of near equal bytes.

    Returns `doc_id`, `size` (UTF-8 bytes of `text` plus 1; 1 for null),
    `text_crc32` (null for null), `shard` from 0 and `slot`, gapless from 0 within
    a shard.  Equal texts share a shard, null ones too.  Repeated rows get slots
    of their own.  Some shards stay empty if there are fewer distinct texts than
    shards; an empty table gives an empty result.

    At most 65,536 bucket sizes reach the driver, however large the input is.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64("text"), 64 - BUCKET_BITS).alias("bucket"),
        )
    )
    buckets = rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("bucket").collect()
    cuts = minimax_cuts([row["size"] for row in buckets], n_shards)
    shard = F.lit(0)
    for cut in cuts[:-1]:
        if cut < len(buckets):
            shard = shard + (F.col("bucket") >= buckets[cut]["bucket"]).cast("int")

    # Slots count on from slice to slice.  A slice takes rows by the hash of their
    # id, so copies of one text spread over all slices of their shard.
    n_slices = sum(row["n"] for row in buckets) // ROWS_PER_SLICE + 1
    placed = rows.select("*", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)).alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )
