"""Merkle manifest of a table: one digest that vouches for every row.

The rows of each group are leaves of a tree, and the roots of the groups are the
leaves of one more tree.  A node is the SHA-256 of its up to 16 children's hex
digests.  Any row can then be checked against the root alone, given the digests
beside its way up, without reading the other rows.

Leaves are dealt into aligned blocks of 256.  A block keeps each of its levels as
one string of hex digests.  All digests have the same width, so a run of children
is a substring, and so are the siblings to the left and right of a node.  The tops
of the blocks are the leaves of the next round, until one is left.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.plans_support import materialize

CHILDREN = 16
LEAVES_PER_BLOCK = CHILDREN**2
DIGEST_CHARS = 64
RUN_CHARS = CHILDREN * DIGEST_CHARS
PATH = "array<struct<left: binary, right: binary>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 over values as text, each led by its length in bytes; `-` is null.

    The lengths keep values apart, so ("ab", "c") and ("a", "bc") differ.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame) -> DataFrame:
    """Add `place`, from 0 by `key` and `digest` within each `tree`, and the tree's `size`.

    Rows are sorted by ranges, so a tree of any size spreads over many tasks.
    """
    order = ["tree", "key", "digest"]
    laid = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id()))
    laid = laid.withColumn("part", F.shiftright("line", 33))  # such ids hold the partition above 33 bits of row number
    runs = laid.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return laid.join(runs, ["tree", "part"]).select("tree", (F.col("line") + F.col("shift")).alias("place"), "size", "digest", "row")


def parents(level: Column) -> Column:
    """The level above a string of digests: the digest of each run of 16."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / RUN_CHARS).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN_CHARS + 1, F.lit(RUN_CHARS)), 256)), "").cast("binary")


def siblings(level: Column, i: Column) -> Column:
    """What stands to the left and right of digest `i` in its run of 16."""
    start, own = F.floor(i / CHILDREN).cast("int") * RUN_CHARS, i * DIGEST_CHARS
    after = own + DIGEST_CHARS
    return F.struct(F.substring(level, start + 1, own - start).alias("left"), F.substring(level, after + 1, start + RUN_CHARS - after).alias("right"))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees over `nodes`, each with the way from its top to its tree's root.

    `level` and `upper` hold a block's digests and their parents, `above` the
    siblings met above the block and `root` the root of the tree.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / LEAVES_PER_BLOCK).alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level", F.array_join("members.digest", "").cast("binary"))
    blocks = blocks.withColumn("upper", F.when(F.col("size") > 1, parents(F.col("level"))).otherwise(F.col("level")))
    blocks = blocks.withColumn("top", F.when(F.col("size") > CHILDREN, parents(F.col("upper"))).otherwise(F.col("upper")).cast("string"))
    blocks = materialize(blocks)
    if (blocks.agg(F.max("size")).first()[0] or 0) <= LEAVES_PER_BLOCK:
        return blocks.select("*", F.array().cast(PATH).alias("above"), F.col("top").alias("root"))
    tops = blocks.where(F.col("size") > LEAVES_PER_BLOCK).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / LEAVES_PER_BLOCK).alias("size"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("row")
    )
    ways = with_paths(blocks_of(tops)).select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "root")
    joined = blocks.join(ways, ["tree", "block"], "left")
    return joined.withColumns({"above": F.coalesce("above", F.array().cast(PATH)), "root": F.coalesce("root", "top")})


def with_paths(blocks: DataFrame) -> DataFrame:
    """One row per node of the blocks, with its `path`: its siblings at each level up to the root."""

    def described(member: Column, i: Column) -> Column:
        low = F.when(F.col("size") > 1, F.array(siblings(F.col("level"), i))).otherwise(F.array().cast(PATH))
        high = F.when(F.col("size") > CHILDREN, F.array(siblings(F.col("upper"), F.floor(i / CHILDREN).cast("int")))).otherwise(F.array().cast(PATH))
        return F.struct(F.col("tree"), member["place"].alias("place"), member["digest"].alias("digest"), member["row"].alias("row"), F.concat(low, high, F.col("above")).alias("path"), F.col("root"))

    carried = [c for c in ("subroot",) if c in blocks.columns]
    return blocks.select(*carried, F.inline(F.transform("members", described)))


def prove(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """The columns of `rows`, and for each row its `subroot`, `root` and `path`.

    Within a group, leaves ascend by `key`, and groups by name, null first.  A group of
    one row has its leaf as `subroot`, and a single group its subroot as `root`.
    `path` lists, from the leaf to the root, the digests left and right of the row's
    own branch.  Rows with equal keys follow their digests, so repeated rows are
    leaves of their own.  `group` is read as text and `digest` must not be null; an
    empty table gives an empty result.  Columns of `rows` may have any names but
    those added.
    """
    # Null sorts first as the empty text, and all names behind it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")))
    blocks = blocks_of(numbered(leaves))
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct(F.col("tree").alias("of")).alias("row"))
    ways = with_paths(blocks_of(numbered(subroots))).select(F.col("row.of").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("beyond"), F.col("root").alias("whole"))
    blocks = blocks.join(ways, "tree").withColumns({"above": F.concat("above", "beyond"), "root": F.col("whole")})
    return with_paths(blocks).select("row.*", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda own, beside: F.sha2(F.concat(beside["left"], own.cast("binary"), beside["right"]), 256))


def proof(path: Column) -> Column:
    """All sibling digests of a path as one text, from the leaf up and left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda all_, beside: F.concat(all_, beside["left"], beside["right"]))
