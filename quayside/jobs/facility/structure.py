"""Schema inference and change detection for raw facility records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from quayside.functions import json_values as J
from quayside.functions.columns import coalesce_zero
from quayside.functions.text import parse_with_pattern, parse_strict
from quayside.jobs.facility.inputs import (
    FETCH_ORDER,
    VIEW_KEY,
    read_envelopes,
    record_id,
)
from quayside.jobs.warehouse import JULY, before, read_source, make_target
from quayside.operators.records import profile_fields, detect_record_changes
from quayside.operators.small_tables import union_balanced, from_records, map_pages
from quayside.plans.concurrency import map_concurrently
from quayside.plans.load import run_load
from quayside.plans.typed_records import (
    append_typed,
    observed_types,
    table_name,
    get_typed_columns,
)
from quayside.sinks.catalog import create_scratch_database
from quayside.sinks.tables import TableSink
from quayside.sinks.target import Target
from quayside.sources.view_envelopes import (
    explode_records,
    good_responses,
    get_responses_without_records,
)
from quayside.storage import materialize

VIEWS_PER_PAGE = 100
MONEY_TYPE = DecimalType(18, 2)
LEASE_KEYS = (
    "Id",
    "CostCentre",
    "Landlord",
    "AnnualRent",
    "ValidFrom",
    "Active",
    "Charges",
)
INFERRED_COLUMNS_SCHEMA = """
    view_name string, table_name string, column_no int, column_name string, json_key string, data_type string,
    n_values bigint, n_rows bigint"""


def facility_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each view's JSON keys: their types, record counts, and first-seen and last-seen timestamps."""
    profile_df = profile_fields(
        explode_records(read_envelopes(spark, data_dir)), "view_name", "fetched_at"
    )
    return profile_df.withColumnRenamed("group_records", "view_records").select(
        "view_name",
        "field_name",
        "json_type",
        "n_records",
        "view_records",
        "first_seen",
        "last_seen",
    )


def facility_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed for views that lack one by diffing consecutive successful fetches."""
    records = materialize(explode_records(read_envelopes(spark, data_dir)), "records")
    fetch_columns = [*VIEW_KEY, *FETCH_ORDER]
    empty_responses = good_responses(
        get_responses_without_records(
            read_source(spark, data_dir, "view_responses"), records, "response_id"
        )
    )
    fetches = materialize(
        records.select(fetch_columns)
        .distinct()
        .union(empty_responses.select(fetch_columns)),
        "good-responses",
    )
    return detect_record_changes(
        records, fetches, VIEW_KEY, FETCH_ORDER, record_id()
    ).drop("fetched_at")


def facility_leases_typed(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish leases as a typed table, flattening landlord and charges. Values of the wrong type or format become null."""
    leases = explode_records(read_envelopes(spark, data_dir, "leases")).withColumn(
        "lease", J.members(F.col("raw"), *LEASE_KEYS)
    )
    lease = F.col("lease")
    charges = J.elements(F.col("lease.Charges"))
    rent_from_string = parse_with_pattern(
        J.as_string(lease["AnnualRent"]), r"-?\d+(?:\.\d+)?", MONEY_TYPE
    )

    def add_charge_amount(subtotal: Column, charge: Column) -> Column:
        return (
            subtotal
            + coalesce_zero(J.as_decimal(J.get_member(charge, "Amount"), MONEY_TYPE))
        ).cast("decimal(38,2)")

    typed_df = leases.filter(lease.isNotNull()).select(
        "response_id",
        "record_no",
        J.as_integer(lease["Id"]).alias("lease_id"),
        J.as_string(lease["CostCentre"]).alias("cost_centre"),
        J.as_string(J.get_member(lease["Landlord"], "Name")).alias("landlord"),
        F.coalesce(
            rent_from_string, J.as_decimal(lease["AnnualRent"], MONEY_TYPE)
        ).alias("annual_rent"),
        parse_strict(J.as_string(lease["ValidFrom"]), DateType()).alias("valid_from"),
        J.as_boolean(lease["Active"]).alias("is_active"),
        coalesce_zero(F.array_size(charges)).alias("n_charges"),
        coalesce_zero(
            F.aggregate(charges, F.lit(0).cast("decimal(38,2)"), add_charge_amount)
        ).alias("charges"),
    )
    target = make_target(spark, database, "leases")
    run_load(typed_df, TableSink(target, "snapshot"))
    return target.latest()


def facility_auto_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build one typed table per view in two loads: fetches before July, then the remaining fetches.

    The second load evolves the schema if it introduces new keys or types. Returns one row per inferred column of
    the stored tables, with its JSON key, data type and non-null count.
    """
    database = database or create_scratch_database(spark)
    view_hash = F.col("_view")
    is_early = F.col("_is_early")
    # Partition by a hash of the view name, since not every view name is a valid directory name.
    partition_columns = {
        "_view": F.xxhash64("view_name"),
        "_is_early": before("fetched_at", JULY),
    }
    records = materialize(
        explode_records(read_envelopes(spark, data_dir)).withColumns(partition_columns),
        "records",
        *partition_columns,
    )
    types_df = materialize(
        observed_types(records, "view_name", *partition_columns), "observed-types"
    )

    def load_view(view: dict) -> DataFrame:
        target = make_target(spark, database, table_name("view_", view["view_name"]))
        for period_filter in (is_early, ~is_early):
            partition_filter = (view_hash == view["_view"]) & period_filter
            append_typed(
                records.filter(partition_filter).drop(*partition_columns),
                target,
                types_df.filter(partition_filter),
            )
        return _describe_table(target, view["view_name"])

    def load_views(views: list[dict]) -> DataFrame:
        return union_balanced(
            [
                from_records(spark, [], INFERRED_COLUMNS_SCHEMA),
                *map_concurrently(spark, load_view, views),
            ]
        )

    return map_pages(
        records.select("view_name", view_hash).distinct(), load_views, VIEWS_PER_PAGE
    )


def _describe_table(target: Target, view_name: str) -> DataFrame:
    history_df = target.history()
    unqualified_name = target.name.rpartition(".")[2]
    column_stats = [
        F.struct(
            *map(
                F.lit,
                (
                    view_name,
                    unqualified_name,
                    column_no,
                    column.name,
                    column.key,
                    column.data_type.simpleString(),
                ),
            ),
            F.count(column.name).alias("n_values"),
            F.count("*").alias("n_rows"),
        )
        for column_no, column in enumerate(get_typed_columns(history_df), start=1)
    ]
    if not column_stats:
        return from_records(target.spark, [], INFERRED_COLUMNS_SCHEMA)
    return history_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
