"""Test schema inference and evolution for tables loaded from raw JSON records."""

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.plans.typed_records import append_typed, table_name
from tests.support.tables import frame, count_row_tuples, values


def records(spark, *json_strings):
    return frame(spark, "text string", json_strings).select(
        F.parse_json("text").alias("raw")
    )


def test_infers_narrowest_type_and_unique_column_name_per_key(spark, target):
    json_str = '{"Id": 1, "ValidFrom": "2024-02-29", "Note": "a", "note": true, "Målt av": [1], "raw": 1e3, "x": null}'
    append_typed(records(spark, json_str, "7"), target)
    assert target.history().dtypes == [
        ("raw", "variant"),
        ("id", "bigint"),
        ("malt_av", "variant"),
        ("note", "string"),
        ("valid_from", "date"),
        ("note_2", "boolean"),
        ("raw_2", "double"),
    ]
    assert values(target.history().select("valid_from")) == [None, date(2024, 2, 29)]


def test_schema_widening_preserves_existing_values(spark, target):
    append_typed(records(spark, '{"area": 12, "floor": 1}'), target)
    append_typed(
        records(spark, '{"area": 0.125, "floor": "U1", "added": true}'), target
    )
    typed_df = target.history().drop("raw")
    assert typed_df.dtypes == [
        ("area", "decimal(22,3)"),
        ("floor", "string"),
        ("added", "boolean"),
    ]
    assert set(count_row_tuples(typed_df)) == {
        (Decimal(12), "1", None),
        (Decimal("0.125"), "U1", True),
    }


def test_compatible_values_and_new_keys_do_not_rewrite_existing_files(spark, target):
    append_typed(records(spark, '{"a": "x", "b": 1}'), target)
    original_files = set(target.history().inputFiles())
    for json_str in ('{"a": 2}', '{"It\'s\\\\new": true}', '{"It\'s\\\\new": false}'):
        append_typed(records(spark, json_str), target)
    assert original_files < set(target.history().inputFiles())
    assert target.history().columns == ["raw", "a", "b", "it_s_new"]
    assert values(target.history().select("it_s_new")) == [None, None, False, True]


def test_wide_record_gets_one_column_per_key(spark, target):
    append_typed(records(spark, json.dumps({f"k{i}": i for i in range(600)})), target)
    assert len(target.history().columns) == 601 and values(
        target.history().select("k599")
    ) == [599]


def test_distinct_labels_map_to_distinct_table_names():
    labels = ["rooms", "Rooms", "rooms ", "rooms__transient", "", "ø"]
    assert table_name("view_", "rooms") == "view_rooms"
    assert len({table_name("view_", label) for label in labels}) == len(labels)
