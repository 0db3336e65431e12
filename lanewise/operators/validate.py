"""Field rules for clean readings and the side table of rows that break them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.schema import SENSOR_FAILURE

DIRECTIONS = ["N", "S", "E", "W"]
STATUSES = ["OK", SENSOR_FAILURE]


def _broken(cond):
    """A rule is broken where `cond` is true; a NULL condition is not."""
    return F.coalesce(cond, F.lit(False))


def _device_id_bad():
    parts = F.split(F.col("device_id"), "-", -1)
    empty_part = F.exists(parts, lambda p: p == "")
    return F.col("device_id").isNull() | (F.size(parts) != 3) | empty_part | F.col("device_id").contains(" ")


# Rule name and the condition under which a clean reading breaks it, in
# alphabetical order of the names.
RULES = [
    ("cst_time", lambda: F.col("cst_time").isNull()),
    ("counts", lambda: (F.col("lane_count") < 0) | (F.col("small_class_count") < 0)
     | (F.col("medium_class_count") < 0) | (F.col("large_class_count") < 0)),
    ("date", lambda: F.col("reading_date").isNull()),
    ("detector_id", lambda: F.col("detector_id").isNull()),
    ("device_id", _device_id_bad),
    ("end_time", lambda: F.col("end_clock").isNull()),
    ("lane_id", lambda: F.col("lane_id").isNull() | ~F.col("lane_id").between(1, 4)),
    ("link_direction", lambda: F.col("link_direction").isNull() | ~F.col("link_direction").isin(*DIRECTIONS)),
    ("occupancy", lambda: F.col("lane_occupancy").isNull() | ~F.col("lane_occupancy").between(0, 100)),
    ("start_time", lambda: F.col("start_clock").isNull()),
    ("status", lambda: F.col("status").isNull() | ~F.col("status").isin(*STATUSES)),
]


def rule_violations(r: DataFrame) -> DataFrame:
    """(record_id, reasons) for each clean reading breaking at least one rule;
    reasons is the sorted array of broken rule names."""
    reasons = F.filter(
        F.array(*[F.when(_broken(cond()), F.lit(name)) for name, cond in RULES]),
        lambda x: x.isNotNull(),
    )
    return r.select("record_id", F.array_sort(reasons).alias("reasons")).where(F.size("reasons") > 0)
