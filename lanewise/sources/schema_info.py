"""Description of a table's columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def schema_overview(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in table order: position from 1, name as stored and
    the SQL type name in lower case (bigint, string, timestamp_ntz, ...)."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower())
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
