"""Small file-system queries through Hadoop's FileSystem API, so they work on
any storage Spark can write to."""

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small file holding `text`."""
    fs_, p = _fs_path(spark, path)
    out = fs_.create(p, True)
    try:
        out.writeUTF(text)
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text written by `write_text`."""
    fs_, p = _fs_path(spark, path)
    inp = fs_.open(p)
    try:
        return inp.readUTF()
    finally:
        inp.close()


def child_names(spark: SparkSession, path: str) -> list:
    """Names of the entries directly under `path` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def partition_names(spark: SparkSession, path: str) -> list:
    """Names of the partition folders (`column=value`) directly under `path`."""
    return sorted(n for n in child_names(spark, path) if "=" in n and n[0] not in "._")


def numbered_segments(spark: SparkSession, path: str) -> dict:
    """Paths of the complete folders `name=N` under `path` by N, in order."""
    found = {int(n.split("=")[1]): f"{path}/{n}" for n in partition_names(spark, path)}
    return {n: found[n] for n in sorted(found) if completed(spark, found[n])}


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written."""
    fs_, p = _fs_path(spark, path)
    fs_.delete(p, True)


def version(spark: SparkSession, path: str) -> str:
    """Length and modification time of a single file, which change when it is
    replaced; empty for a folder, whose files the stream tells apart itself."""
    fs_, p = _fs_path(spark, path)
    if not (fs_.exists(p) and fs_.getFileStatus(p).isFile()):
        return ""
    status = fs_.getFileStatus(p)
    return f"{status.getLen()}-{status.getModificationTime()}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The file source lists a folder (or a glob).  A landing folder is used
    as is; a single file is watched through a glob that matches only it,
    made by turning its last character into a one-character class.
    """
    fs_, p = _fs_path(spark, path)
    if fs_.exists(p) and fs_.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
