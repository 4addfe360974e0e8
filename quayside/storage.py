"""Utilities for shared scratch storage and for materializing intermediate results that survive executor loss."""

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.errors import LoadError


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A session without that setting gets a new folder in its warehouse, which goes when the application ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    root = checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    file_system, path = _get_filesystem_and_path(
        spark, f"{root}/quayside-{context.applicationId}"
    )
    if not checkpoint_dir:
        if file_system.getScheme() == "file" and not context.master.startswith("local"):
            raise LoadError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        if not file_system.exists(path) and file_system.mkdirs(path):
            file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `rows` to the shared scratch directory as Parquet and read them back, truncating the lineage.

    Spark gets accurate size statistics for the result, so it only broadcasts it in a join if it is small. The
    `partition_by` columns come last in the result, and filters on them benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, label), observation.get


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark's readers treat it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file to any file system that Spark can access."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def fill_empty_first_file(spark: SparkSession, output_dir: str, content: bytes) -> None:
    """Write `content` to the first part file of a newly written Spark output directory if that file is empty.

    Only the first task of a write creates a file when it has no rows.
    """
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob_path(output_dir)}/part-00000-*"
    )
    for status in file_system.globStatus(pattern):
        if status.getLen() == 0:
            write_file(spark, status.getPath().toString(), content)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
