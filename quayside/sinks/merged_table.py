"""A merge-on-read table with one row per key, updated by batch upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame

from quayside.functions.columns import quoted
from quayside.sinks import catalog, staging
from quayside.sinks.target import Target
from quayside.storage import get_size_bytes

_MAX_PENDING_RATIO = 0.25


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are merged. The rule can be reapplied to partially merged data.

    Columns in `reduce` are aggregated with sum, min or max. All other columns are taken from the latest row,
    ordered by `latest_by`.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    reduce: Mapping[str, Literal["sum", "min", "max"]] = field(default_factory=dict)

    def query(self, relation: str, columns: Sequence[str]) -> str:
        """Build the SQL query that merges the rows of `relation` by key."""
        latest_columns = [
            name
            for name in columns
            if name not in self.keys and name not in self.reduce
        ]
        latest_row = f"max_by(struct({_format_column_list(latest_columns)}), struct({_format_column_list(self.latest_by)}))"

        def build_merge_expr(name: str) -> str:
            if name in self.reduce:
                return f"{self.reduce[name]}({quoted(name)})"
            return (
                f"{latest_row}.{quoted(name)}"
                if name in latest_columns
                else quoted(name)
            )

        select_list = ", ".join(
            f"{build_merge_expr(name)} AS {quoted(name)}" for name in columns
        )
        return f"SELECT {select_list} FROM {relation} GROUP BY {_format_column_list(self.keys)}"

    def apply(self, df: DataFrame) -> DataFrame:
        escaped_query = (
            self.query("\0", df.columns).replace("{", "{{").replace("}", "}}")
        )
        return df.sparkSession.sql(escaped_query.replace("\0", "{rows}"), rows=df)


@dataclass(frozen=True)
class MergedTable:
    """Upserts each batch into the target atomically and idempotently.

    Parquet files are immutable, so batches are appended to a companion parts table, and the target is a view that
    merges the parts on read. Readers of the view always see one row per key. Once the later parts reach a quarter of
    the size of the first, all parts are compacted into one. This keeps write amplification low regardless of the
    number of batches.
    """

    target: Target
    rule: MergeRule

    @property
    def parts(self) -> Target:
        return self.target.beside("parts")

    def read(self) -> DataFrame | None:
        """Return one row per key, or None if no batch has been merged yet."""
        return self.target.history()

    def has_merged(self, run_id: str) -> bool:
        return self.parts.has_published(run_id) or staging.has_published(
            self.target.spark, self.parts.name, run_id
        )

    def merge(self, batch_df: DataFrame, run_id: str) -> bool:
        """Upsert a batch. Return False if this run was already merged."""
        spark = self.target.spark
        is_new_run = not self.has_merged(run_id)
        view_exists = catalog.describe_owned_table(spark, self.target.name) is not None
        if is_new_run and self._is_rewrite_due():
            self.parts.rewrite_history(
                self.rule.apply(batch_df.unionByName(self.parts.history())), run_id
            )
        elif is_new_run:
            self.parts.append(self.rule.apply(batch_df), run_id)
        if not view_exists:
            catalog.create_view(
                spark,
                self.target.name,
                self.rule.query(self.parts.name, batch_df.columns),
            )
        return is_new_run

    def _is_rewrite_due(self) -> bool:
        spark = self.target.spark
        parts_info = catalog.describe_owned_table(spark, self.parts.name)
        if parts_info is None or len(batch_numbers := self.parts.batch_numbers()) < 2:
            return False
        compacted_bytes = get_size_bytes(
            spark, self.parts.batch_location(batch_numbers[0])
        )
        return (
            get_size_bytes(spark, parts_info.location) - compacted_bytes
            >= _MAX_PENDING_RATIO * compacted_bytes
        )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
