"""Table-backed streaming state, partitioned so that each micro-batch reads only the relevant buckets."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import constant, named
from quayside.operators.joins import get_new_records
from quayside.operators.small_tables import collect_aggregates
from quayside.sinks import catalog
from quayside.sinks.target import Target

RUN, BUCKET = "_load__run", "_load__bucket"


def hash_buckets(column: str, n_buckets: int = 16) -> Column:
    """Return a hash bucket expression, suitable for keys with no useful ordering."""
    return F.pmod(F.xxhash64(named(column)), F.lit(n_buckets))


def range_buckets(numeric_key: Column, width: int, n_buckets: int = 256) -> Column:
    """Return a bucket expression over ranges of `width` consecutive keys, so that recent keys span few buckets."""
    return F.pmod(F.call_function("div", numeric_key, F.lit(width)), F.lit(n_buckets))


@dataclass(frozen=True)
class StateTable:
    """An append-only state table stored at `target.name`, partitioned by run and by a `bucket` derived from `key`.

    Duplicates and join matches can arrive arbitrarily late, so no watermark could bound a state store. A table can
    keep growing without rewriting its files. A retried run overwrites its own partitions and does not treat them as
    prior state.
    """

    target: Target
    key: str
    bucket: Column

    def add(self, df: DataFrame, run_id: str) -> None:
        bucketed_df = df.withColumns(
            {RUN: F.lit(_run_partition_name(run_id)), BUCKET: self._bucket_name()}
        )
        if catalog.describe_owned_table(self.target.spark, self.target.name) is None:
            catalog.create_table(
                self.target.spark,
                self.target.name,
                bucketed_df.schema,
                partition_by=[RUN, BUCKET],
            )
        clustered_df = bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(
            RUN, BUCKET, named(self.key)
        )
        clustered_df.write.insertInto(self.target.name, overwrite=True)

    def near(self, df: DataFrame, *, before_run: str | None = None) -> DataFrame | None:
        """Return the state rows that could match a key in `df`, pruned by bucket and min/max key range."""
        state_df = self.target.history()
        key = named(self.key)
        if state_df is None:
            return None
        buckets, min_key, max_key = collect_aggregates(
            df, F.collect_set(self._bucket_name()), F.min(key), F.max(key)
        )
        pruned_df = state_df.filter(
            F.col(BUCKET).isin(buckets)
            & (key.isNull() | key.between(constant(min_key), constant(max_key)))
        )
        return (
            pruned_df
            if before_run is None
            else pruned_df.filter(F.col(RUN) != _run_partition_name(before_run))
        ).drop(RUN, BUCKET)

    def first_deliveries(
        self,
        batch_df: DataFrame,
        run_id: str,
        dedup_keys: Sequence[str],
        *,
        whole: bool = False
    ) -> DataFrame:
        """Deduplicate the batch on `dedup_keys`, within itself and against earlier batches.

        The new keys are saved to the state table, or the full rows if `whole` is set. A retry returns the same rows.
        """
        new_df = get_new_records(
            batch_df, self.near(batch_df, before_run=run_id), dedup_keys
        )
        self.add(new_df if whole else new_df.select(*map(named, dedup_keys)), run_id)
        if whole:
            return (
                self.target.history()
                .filter(F.col(RUN) == _run_partition_name(run_id))
                .drop(RUN, BUCKET)
            )
        return new_df

    def _bucket_name(self) -> Column:
        return F.coalesce(self.bucket.cast("string"), F.lit("none"))


def _run_partition_name(run_id: str) -> str:
    return "r" + hashlib.sha256(run_id.encode()).hexdigest()[:16]
