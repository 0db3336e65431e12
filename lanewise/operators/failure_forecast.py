"""Which devices will fail on a day, from what they did before it."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.time import weekday
from lanewise.operators.models import nothing_to_learn, without_predictions
from lanewise.operators.quality import is_sensor_failure

FAILED_READINGS = 12  # one hour of a lane
LOOKBACK_DAYS = (1, 3, 7, 28)


def device_days(r: DataFrame) -> DataFrame:
    """One case per device and day: `label` is 1 if it failed for a lane-hour at
    least.  The features describe only the calendar and earlier days."""
    days = r.where("reading_date is not null").groupBy("device_id", "reading_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_sensor_failure()).alias("failures")
    )
    failed = (F.col("failures") >= FAILED_READINGS).cast("int")
    days = days.withColumn("label", failed).withColumn("day", F.datediff("reading_date", F.lit("1970-01-01").cast("date")))
    device = Window.partitionBy("device_id").orderBy("day")
    before = device.rangeBetween(Window.unboundedPreceding, -1)
    features = {"weekday": weekday("reading_date"), "seen_days": F.count("day").over(before)}
    for window, name in [(device.rangeBetween(-n, -1), f"last_{n}") for n in LOOKBACK_DAYS] + [(before, "ever")]:
        features[f"share_{name}"] = F.try_divide(F.sum("failures").over(window), F.sum("n").over(window))
        features[f"failed_{name}"] = F.avg("label").over(window)
        features[f"readings_{name}"] = F.avg("n").over(window)
    features["since_failure"] = F.col("day") - F.max(F.when(failed == 1, F.col("day"))).over(before)
    # A device without such history gets -1, which trees tell from all real values.
    known = [F.coalesce(value.cast("double"), F.lit(-1.0)).alias(name) for name, value in features.items()]
    return days.select("device_id", "reading_date", "label", *known)


def forecast_failures(cases: DataFrame, first_test_day: dt.date) -> tuple:
    """(predictions, quality): the estimated probability of failure for each case
    from `first_test_day` on, by boosted trees fitted on the cases before it, and
    the area under the ROC curve over these test cases.  Without test cases there are
    no predictions and the quality is None."""
    features = [name for name in cases.columns if name not in ("device_id", "reading_date", "label")]
    steps = [VectorAssembler(inputCols=features, outputCol="features"), GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=42)]
    early = F.col("reading_date") < F.lit(first_test_day)
    if cases.where(~early).isEmpty() or nothing_to_learn(cases.where(early), cases.where(~early), f" before {first_test_day}"):
        return without_predictions(cases, "device_id", "reading_date"), None
    scored = Pipeline(stages=steps).fit(cases.where(early)).transform(cases.where(~early))
    quality = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
    probability = vector_to_array("probability")[1]
    return scored.select("device_id", "reading_date", "label", probability.alias("prediction")), quality
