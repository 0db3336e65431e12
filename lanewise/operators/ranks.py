"""Exact values at given ranks, without sorting a whole group in one task.

Values are counted per distinct value, dealt to tasks by ranges of values, and
the ranges' totals are added up.  Only the ranges that hold a wanted rank are
then ranked value by value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.plans_support import materialize


def count_values(values: DataFrame) -> DataFrame:
    """`n` rows of each (`group`, `value`), written once with the range of values
    (`part`) they fall into.  Ranges hold about equally many distinct values."""
    counts = values.groupBy("group", "value").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))


def values_at_ranks(counts: DataFrame, ranks: dict) -> DataFrame:
    """The values at some ranks of each group of `count_values`.

    `ranks` maps names to ranks, counted from 1, as columns over the group's
    `n_values`.  Returns `group`, `n_values` and one column per name.
    """
    parts = counts.groupBy("group", "part").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "group", "part", "held",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("group")).alias("n_values"),
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("bigint").alias("rank")) for name, rank in ranks.items()]))
    targets = parts.select("*", wanted.alias("wanted")).select("*", "wanted.*").drop("wanted")
    targets = targets.where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("held")))
    by_value = Window.partitionBy("group", "name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        counts.join(targets.drop("held"), ["group", "part"])
        .withColumn("upto", F.col("before") + F.sum("n").over(by_value))
        .where(F.col("upto") >= F.col("rank"))
    )

    def at(name: str) -> Column:
        return F.min(F.when(F.col("name") == name, F.col("value"))).alias(name)

    return reached.groupBy("group").agg(F.max("n_values").alias("n_values"), *[at(name) for name in ranks])
