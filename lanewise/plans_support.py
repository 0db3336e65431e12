"""Helpers shared by operators and jobs: the shared folder they write to and
tables written there."""

import hashlib
import json
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise import __version__, fs

SCHEMA_FILE = "_schema"
OUTPUT_DIR_SETTING = "spark.lanewise.output.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (`spark.checkpoint.dir`, or the context's
    checkpoint directory).  Jobs never fall back to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return d.rstrip("/")


@contextmanager
def small_splits(spark: SparkSession):
    """Jobs run inside read tables in parts of at most 32 MB, unless the session has a
    setting of its own.

    Before readings are shuffled, each task sorts those it has read to drop repeated
    deliveries.  A reading takes some 15 bytes in a file and over 200 in memory, so
    parts of Spark's usual size don't fit and are spilled to disk.
    """
    if spark.conf.get(SPLIT_SETTING, None):
        yield
        return
    spark.conf.set(SPLIT_SETTING, "32m")
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and
    return a DataFrame reading it, cutting the lineage.

    Used where a job reads the same derived rows more than once, so they are
    computed once.  Parquet keeps the copy columnar, so later reads prune
    columns and push filters down; a lost executor's work is re-read from
    the written files, not recomputed.  Each call writes a new folder, which
    is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lanewise-materialized/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    with small_splits(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, folder: str, job: str) -> str:
    """Folder for the tables a job writes from a dataset folder.

    `spark.lanewise.output.dir` if set, else a subfolder of the shared
    checkpoint folder.  The path depends on the library version, the job
    and the input folder only, so a rerun overwrites (or, for incremental
    jobs, resumes) its own earlier output, and a new version never resumes
    state written in an older layout.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None) or f"{shared_dir(spark)}/lanewise"
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/v{__version__}/{tag}/{job}"


def write_table(df: DataFrame, path: str, partition_by: str = None) -> DataFrame:
    """Write `df` as a new version of the table at `path` and return it.

    Each run writes a folder of its own, so results of earlier runs stay
    readable and a stopped write leaves the previous version in place.  The
    schema is kept beside the rows, as a partitioned table without rows has no
    file to take it from.  Rows of a partitioned table should come gathered by the
    partition column, so that it gets few files.
    """
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    version = f"{path}/run={time.time_ns():020d}"
    with small_splits(df.sparkSession):
        writer.parquet(version)
    fs.write_text(df.sparkSession, f"{version}/{SCHEMA_FILE}", df.schema.json())
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that `write_table` wrote."""
    versions = fs.numbered_segments(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete table at {path}")
    newest = versions[max(versions)]
    if not fs.exists(spark, f"{newest}/{SCHEMA_FILE}"):
        return spark.read.parquet(newest)
    return spark.read.schema(StructType.fromJson(json.loads(fs.read_text(spark, f"{newest}/{SCHEMA_FILE}")))).parquet(newest)
