"""A table reloaded by partition overwrite, for example one accounting period of one ledger at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import all_of, named
from quayside.operators.conform import fit_to_schema, validate_column_names
from quayside.operators.marks import MarkRule, extract_per_mark
from quayside.sinks import catalog, staging
from quayside.storage import materialize

SLICE_COLUMN = "_load__slice"


@dataclass(frozen=True)
class HashPartitionedTable:
    """A table with one partition per combination of `keys`, intended for thousands of partitions, not millions.

    The partition value is a hash of the keys, because directory names cannot distinguish null from an empty string
    and some file systems are case-insensitive.
    """

    spark: SparkSession
    name: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return catalog.read_table(self.spark, self.name).drop(SLICE_COLUMN)

    def replace_all(self, df: DataFrame) -> None:
        """Create or fully overwrite the table with `df`."""
        staging.replace_table(self._clustered(df), self.name, partition_by=SLICE_COLUMN)

    def replace_slices(self, df: DataFrame, partition_keys_df: DataFrame) -> None:
        """Overwrite the partitions in `partition_keys_df` with the matching rows of `df`, leaving others untouched.

        Requested partitions with no matching rows are dropped, and those with a null key are ignored. The extract is
        fully materialized before the table is modified, and the operation is idempotent.
        """
        staging.recover(self.spark, self.name)
        if catalog.describe_owned_table(self.spark, self.name) is None:
            self.replace_all(df.limit(0))
        table_schema = self.read().schema
        validate_column_names(df, table_schema, self.name)
        keys_df = fit_to_schema(
            partition_keys_df, self.read().select(*map(named, self.keys)).schema
        ).distinct()
        keys_df = keys_df.filter(all_of(named(key).isNotNull() for key in self.keys))
        extract_df = materialize(
            extract_per_mark(
                fit_to_schema(df, table_schema), keys_df, MarkRule(self.keys)
            ),
            "slices",
        )
        unmatched_keys_df = keys_df.join(
            extract_df.select(*keys_df.columns).distinct(), list(self.keys), "left_anti"
        )
        partitions_to_drop = [
            row[0] for row in unmatched_keys_df.select(self._slice_name()).collect()
        ]
        self._clustered(extract_df).write.insertInto(self.name, overwrite=True)
        catalog.drop_partitions(self.spark, self.name, SLICE_COLUMN, partitions_to_drop)

    def _slice_name(self) -> Column:
        return F.md5(F.to_json(F.struct(*map(named, self.keys))))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and cluster by it. Unlike a repartition, a rebalance splits skewed partitions."""
        return df.withColumn(SLICE_COLUMN, self._slice_name()).hint(
            "rebalance", SLICE_COLUMN
        )
