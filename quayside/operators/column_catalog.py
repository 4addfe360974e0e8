"""Apply the mapper rules to a catalog of column metadata to detect problems before loading.

`columns_df` has table_id, described_at, source_kind, column_no, source_name, source_type, num_precision and
num_scale. A *table version* is the set of rows with the same table_id and described_at.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import normalize_name_expr
from quayside.operators import mappers
from quayside.operators.changes import join_previous_snapshot
from quayside.operators.joins import join_group_stats

TABLE_VERSION_KEY = ["table_id", "described_at"]


def resolve_target_types(columns_df: DataFrame) -> DataFrame:
    """Return each column's target type, precision, scale and mapping problem, and whether its table is loadable."""
    source_kind = F.col("source_kind")
    precision = F.col("num_precision")
    scale = F.col("num_scale")
    is_oracle = source_kind == "oracle"
    target_type = (
        F.when(
            is_oracle,
            F.coalesce(
                _lookup_target_type(mappers.ORACLE_TYPES), F.lit(mappers.TEXT_TYPE)
            ),
        )
        .when(source_kind == "mssql", _lookup_target_type(mappers.MSSQL_TYPES))
        .when(source_kind == "export", mappers.TEXT_TYPE)
    )
    lacks_precision = precision.isNull() | (precision == 0)
    lacks_scale = scale.isNull() | (scale < 0)
    precision = F.when(
        is_oracle & lacks_precision, mappers.DEFAULT_PRECISION
    ).otherwise(precision)
    scale = F.when(is_oracle & lacks_scale, mappers.DEFAULT_SCALE).otherwise(scale)
    is_valid_decimal = (
        precision.between(1, mappers.MAX_PRECISION) & scale.between(0, precision)
    ).eqNullSafe(True)
    problem = F.when(target_type.isNull(), "unmapped").when(
        (target_type == "number") & ~is_valid_decimal, "bad_shape"
    )
    mapped_df = columns_df.select(
        *TABLE_VERSION_KEY,
        "column_no",
        target_type.alias("target_type"),
        precision.alias("target_precision"),
        scale.alias("target_scale"),
        problem.alias("problem"),
    )
    unloadable_df = (
        mapped_df.filter(F.col("problem").isNotNull())
        .groupBy(*TABLE_VERSION_KEY)
        .count()
    )
    return (
        join_group_stats(mapped_df, unloadable_df, TABLE_VERSION_KEY)
        .withColumn("table_ok", F.isnull("count"))
        .drop("count")
    )


def resolve_target_names(columns_df: DataFrame) -> DataFrame:
    """Normalize each column name and flag names that are invalid or collide within a table version."""
    target_name = F.col("target_name")
    normalized_df = columns_df.select(
        *TABLE_VERSION_KEY, "column_no", "source_name"
    ).withColumn("target_name", normalize_name_expr(F.col("source_name")))
    duplicates_df = (
        normalized_df.groupBy(*TABLE_VERSION_KEY, target_name)
        .count()
        .filter(F.col("count") > 1)
    )
    problem = F.when(target_name.isNull(), "invalid").when(
        F.col("count").isNotNull(), "clash"
    )
    return (
        join_group_stats(
            normalized_df, duplicates_df, [*TABLE_VERSION_KEY, "target_name"]
        )
        .withColumn("problem", problem)
        .drop("count")
    )


def detect_schema_changes(columns_df: DataFrame) -> DataFrame:
    """Return the columns that were added, dropped, retyped or moved since the previous table version."""
    definitions_df = columns_df.select(
        *TABLE_VERSION_KEY,
        "source_name",
        "column_no",
        F.struct("source_type", "num_precision", "num_scale").alias("shape"),
        F.bitwise_not("column_no").alias("earliness"),
    )
    pairs_df = join_previous_snapshot(
        definitions_df,
        columns_df,
        ["table_id"],
        ["described_at"],
        "source_name",
        "earliness",
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old["shape"] != new["shape"], "retyped")
        .when(old["column_no"] != new["column_no"], "moved")
    )
    return pairs_df.filter(~F.col("is_first") & change_kind.isNotNull()).select(
        *TABLE_VERSION_KEY,
        "source_name",
        change_kind.alias("change_kind"),
        old["column_no"].alias("old_no"),
        new["column_no"].alias("new_no"),
        old["shape"]["source_type"].alias("old_type"),
        new["shape"]["source_type"].alias("new_type"),
    )


def _lookup_target_type(type_map: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(type_map)), F.lit(list(type_map.values()))),
        "source_type",
    )
