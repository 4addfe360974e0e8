"""Detect source tables that will fail to load, using only their column metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.warehouse import read_source
from quayside.operators.column_catalog import (
    detect_schema_changes,
    resolve_target_names,
    resolve_target_types,
)


def catalog_map_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source column's target type and report whether its table can be loaded."""
    return resolve_target_types(read_source(spark, data_dir, "source_columns"))


def catalog_fold_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each Oracle column's target name and flag invalid or colliding names."""
    return resolve_target_names(
        read_source(spark, data_dir, "source_columns").filter(
            F.col("source_kind") == "oracle"
        )
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema changes that would break an append or misalign a positional one."""
    return detect_schema_changes(read_source(spark, data_dir, "source_columns"))
