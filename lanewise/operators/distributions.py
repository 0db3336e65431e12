"""Distributions of the readings' measures: quartile fences, outlier flags,
daily box-plot statistics and binned scatter views.

Exact quartiles come from `ranks`, which never sorts a column in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.ranks import count_values, values_at_ranks

OUTLIER_COLUMNS = ["lane_speed", "lane_count", "lane_occupancy"]
DAY_TOTAL_MEASURES = ["total_speed", "total_count", "total_occupancy"]
MEASURE_PAIRS = [
    ("speed_count", "total_speed", "total_count"),
    ("speed_occupancy", "total_speed", "total_occupancy"),
    ("count_occupancy", "total_count", "total_occupancy"),
]


def _long_values(df: DataFrame, cols) -> DataFrame:
    """(column_name, value) for every non-NULL value of the given columns."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def _columns_frame(df: DataFrame, cols) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "ord int, column_name string")


def _with_fences(stats: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        "column_name",
        "n_values",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def iqr_fences(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """Exact discrete quartiles and outlier fences per column.

    q1 is the smallest value v with at least 25% of the column's non-NULL
    values <= v, q3 likewise with 75%; NaN counts as missing.  A column with
    no values gets n_values 0 and NULL statistics.
    """
    values = _long_values(df, cols).select(F.struct("column_name").alias("group"), "value")
    # The least rank that holds p percent of n values, in whole numbers.
    ranks = {name: F.floor((F.col("n_values") * p + 99) / 100) for name, p in (("q1", 25), ("q3", 75))}
    stats = values_at_ranks(count_values(values), ranks).select("group.column_name", "n_values", "q1", "q3")
    out = _columns_frame(df, cols).join(stats, "column_name", "left").withColumn(
        "n_values", F.coalesce("n_values", F.lit(0)).cast("bigint")
    )
    return _with_fences(out.orderBy("ord"), k)


def approx_iqr_fences(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch, for inputs too large
    for exact ranks.  The returned quartiles are values of the column whose
    rank is within n / accuracy of the exact one; n_values is exact."""
    values = _long_values(df, cols)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
    )
    out = (
        _columns_frame(df, cols)
        .join(stats, "column_name", "left")
        .select(
            "ord",
            "column_name",
            F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("q3"),
        )
    )
    return _with_fences(out.orderBy("ord"), k)


def fence_values(fences: DataFrame) -> dict:
    """{column_name: (lower_fence, upper_fence)} of a fences table; a few
    numbers per column, so collecting them is bounded."""
    return {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in fences.collect()}


def flag_outliers(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5, fences=None) -> DataFrame:
    """Add total_outliers: how many of `cols` lie strictly outside their global
    fences.  NULL values, values on a fence and columns without fences score 0.

    The fences (a DataFrame like `iqr_fences`' or a dict of column ->
    (lower, upper)) are computed in one job and applied as constants, so the
    flagging is a plain projection of `df`.  Pass a materialized `df` to
    avoid computing it twice.
    """
    if fences is None:
        fences = iqr_fences(df, cols, k)
    if isinstance(fences, DataFrame):
        fences = fence_values(fences)
    score = F.lit(0)
    for c in cols:
        lo, hi = fences.get(c, (None, None))
        if lo is None or hi is None:
            continue
        v = F.col(c).cast("double")
        out = F.coalesce((v < F.lit(float(lo))) | (v > F.lit(float(hi))), F.lit(False))
        score = score + F.when(out, 1).otherwise(0)
    return df.withColumn("total_outliers", score.cast("int"))


def remove_outliers(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """Rows of `df` with no outlying value in `cols`, columns unchanged."""
    return flag_outliers(df, cols, k).where(F.col("total_outliers") == 0).drop("total_outliers")


def table_shape(named: dict) -> DataFrame:
    """Row and column count of each named DataFrame, one row per name."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in named.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def outlier_shape(r: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5, n_columns: int = None) -> DataFrame:
    """Rows and columns of the clean readings and of those left after outlier
    removal, counted in a single pass over the flagged readings.  `n_columns`
    is the table's number of columns, if `r` has only some of them."""
    flagged = flag_outliers(r, cols, k)
    n_cols = n_columns or len(r.columns)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("total_outliers") == 0).alias("without_outliers"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("clean").alias("dataset"), F.col("clean").alias("n_rows")),
                F.struct(F.lit("without_outliers").alias("dataset"), F.col("without_outliers").alias("n_rows")),
            )
        ).alias("s")
    ).select("s.dataset", F.col("s.n_rows").cast("bigint").alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"))


def daily_box_stats(totals: DataFrame, measures=DAY_TOTAL_MEASURES, k: float = 1.5) -> DataFrame:
    """Box-plot statistics per reading_date and measure of detector-day totals.

    Quartiles interpolate linearly at p * (n - 1) over the sorted values.
    Whiskers are the most extreme values within k * IQR of the box; fliers are
    the values beyond them.  All of it is read from the counts per distinct
    value, so no task holds a whole day.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = (
        totals.select("reading_date", F.explode(pairs).alias("p"))
        .where(F.col("p.value").isNotNull())
        .select(F.struct("reading_date", "p.measure").alias("group"), "p.value")
    )
    counts = count_values(values)
    place = {name: (F.col("n_values") - 1) * p for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    ranks = {f"{name}_{side}": to_int(at) + 1 for name, at in place.items() for side, to_int in (("low", F.floor), ("high", F.ceil))}

    def between(name: str) -> Column:
        share = place[name] - F.floor(place[name])
        return ((1 - share) * F.col(f"{name}_low") + share * F.col(f"{name}_high")).alias(name)

    boxes = values_at_ranks(counts, ranks).select("group", "n_values", *[between(name) for name in place])
    reach = k * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return (
        counts.join(boxes, "group")
        .groupBy("group", "n_values", "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("value") >= low, F.col("value"))).alias("whisker_low"),
            F.max(F.when(F.col("value") <= high, F.col("value"))).alias("whisker_high"),
            F.sum(F.when((F.col("value") < low) | (F.col("value") > high), F.col("n")).otherwise(0)).alias("n_fliers"),
        )
        .select("group.reading_date", "group.measure", "n_values", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")
    )


def measure_pairs(totals: DataFrame, pairs=MEASURE_PAIRS, bins: int = 20) -> DataFrame:
    """Point counts on a bins x bins grid for pairs of detector-day totals.

    Per pair, rows with both values known are binned between that pair's
    minimum and maximum; the maximum falls in the last bin and a constant
    axis puts every point in bin 0.  The per-pair ranges are one row per
    pair and are broadcast to the points.
    """
    points = (
        totals.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                        for name, x, y in pairs
                    ]
                )
            ).alias("p")
        )
        .select("p.pair", "p.x", "p.y")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    ranges = points.groupBy("pair").agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
    )

    def to_bin(v, lo, hi):
        raw = F.floor(F.lit(bins) * (F.col(v) - F.col(lo)) / (F.col(hi) - F.col(lo)))
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    # `ranges` has exactly one row per pair, a fixed handful.
    binned = points.join(F.broadcast(ranges), "pair").select(
        "pair",
        to_bin("x", "min_x", "max_x").alias("x_bin"),
        to_bin("y", "min_y", "max_y").alias("y_bin"),
    )
    return binned.groupBy("pair", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n_points"))
