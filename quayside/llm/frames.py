"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.storage import materialize


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key() -> Column:
    """Return the join key for per-document findings. The text hash distinguishes texts with duplicate or null ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame, findings_col: str) -> DataFrame:
    """Left-join the array column `findings_col` onto `docs`. `findings` must have at most one row per `document` key.

    A document without findings gets an empty array.
    """
    key_col = unique_column_name(docs, "document")
    # Compute the key before the join so that `text` is pruned from the shuffle when the caller does not select it.
    keyed_df = docs.drop(findings_col).withColumn(key_col, document_key())
    joined_df = keyed_df.join(
        findings.select(F.col("document").alias(key_col), findings_col), key_col, "left"
    )
    return joined_df.withColumn(findings_col, F.coalesce(findings_col, F.array())).drop(
        key_col
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value` over all preceding rows in `order_by` order.

    Range partitions are summed in parallel; only the per-partition totals are shuffled to a single task.
    """
    partition_col = unique_column_name(df, "range")
    offset_col = unique_column_name(df, "offset")
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )
    preceding_partitions = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = partitioned_df.groupBy(partition_col).agg(
        coalesce_zero(F.sum(F.sum(value)).over(preceding_partitions)).alias(offset_col)
    )
    preceding_rows = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col(offset_col) + coalesce_zero(F.sum(value).over(preceding_rows))
    return (
        partitioned_df.join(F.broadcast(offsets_df), partition_col)
        .withColumn(output_col, prefix_sum)
        .drop(partition_col, offset_col)
    )
