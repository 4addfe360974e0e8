"""Tests for fetching exports and views over HTTP, using fake sessions."""

import json
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from quayside import TableSink, run_load, text_mapper
from quayside.errors import AuthenticationError, ServiceError
from quayside.sources import http_services
from quayside.sources.export_files import read_exports
from quayside.sources.export_service import export_as_table, fetch_exports
from quayside.sources.http_services import HttpExportService, HttpViewService
from quayside.sources.view_envelopes import open_envelopes
from quayside.sources.view_service import fetch_views, view_as_table
from tests.support.fake_http import PASSWORD, USER, FakeExportSession, FakeViewSession
from tests.support.tables import frame, count_row_tuples, values


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests.log"


@pytest.fixture
def exports(spark, log):
    def fetch(content, password=PASSWORD, deadline=timedelta(minutes=1)):
        session_factory = partial(FakeExportSession, log, content)
        service = HttpExportService(
            "https://plans.invalid/api",
            "https://plans.invalid/login",
            "Token",
            USER,
            password,
            2,
            session_factory,
        )
        schema = (
            "workspace_id string, model_id string, export_id string, file_id string"
        )
        requests_df = frame(
            spark, schema, [("w", "m", export_id, export_id) for export_id in content]
        )
        return fetch_exports(
            service, requests_df, deadline=deadline, poll_every=timedelta(0)
        )

    return fetch


@pytest.fixture
def views(spark, log):
    def fetch(content, view_names, password=PASSWORD):
        session_factory = partial(FakeViewSession, log, content)
        service = HttpViewService(
            "https://views.invalid",
            USER,
            password,
            connections=2,
            open_session=session_factory,
        )
        return fetch_views(service, frame(spark, "view_name string", view_names))

    return fetch


def test_parsed_records_are_independent_of_chunk_boundaries(spark):
    data = '\N{ZERO WIDTH NO-BREAK SPACE}"a",b\r\n\n"æ\r\n""",\n🙂,","\r\n\r\nx,""'.encode()
    split_offsets = list(combinations_with_replacement(range(len(data) + 1), 2))
    tasks_df = frame(
        spark,
        "task_id int, task_state string, header_names array<string>, data_types array<string>, chunk_ids array<string>",
        [
            (task_id, "COMPLETE", ["a", "b"], [], ["10", "9", "2"])
            for task_id in range(len(split_offsets))
        ],
    )
    chunks = [
        (task_id, chunk_id, chunk)
        for task_id, (first, second) in enumerate(split_offsets)
        for chunk_id, chunk in (
            ("2", data[second:]),
            ("10", data[:first]),
            ("9", data[first:second]),
        )
    ]
    records_df = read_exports(
        tasks_df, frame(spark, "task_id int, chunk_id string, content binary", chunks)
    ).records()
    record_counts = Counter(
        (row.record_no, *row.fields) for row in records_df.collect()
    )
    assert record_counts == dict.fromkeys(
        [(1, 'æ\r\n"', ""), (2, "🙂", ","), (3, "x", "")], len(split_offsets)
    )


def test_export_is_started_once_polled_and_loaded_with_metadata_schema(
    exports, log, target
):
    export = {
        "names": ["A b", "C"],
        "states": ["IN_PROGRESS", "COMPLETE"],
        "chunks": {"1": b"x,y\n1,", "0": b"\n2,3"},
    }
    df = export_as_table(exports({"e": export}))
    assert df.schema["C"].metadata["source_type"]["name"] == "NUMBER"
    for _ in range(2):
        run_load(df, TableSink(target), mapper=text_mapper)
    assert target.history().columns == ["A b", "C"] and count_row_tuples(
        target.history()
    ) == {("1", ""): 2, ("2", "3"): 2}
    request_counts = Counter(
        line.partition("/models/m/")[2] for line in log.read_text().splitlines()
    )
    assert [
        request_counts[path]
        for path in ("exports/e/tasks", "exports/e/tasks/task", "files/e/chunks/0")
    ] == [1, 2, 1]


def test_failed_export_does_not_block_other_exports(exports):
    content = {
        "unlisted": {
            "names": ["a"],
            "chunks": {"0": b"header\nfirst\n"},
            "is_listed": False,
        },
        "empty": {"names": ["a"], "chunks": {"0": b""}},
        "hanging": {"names": ["a"], "states": ["IN_PROGRESS"], "chunks": {}},
        "undescribed": {"names": [], "chunks": {"0": b"a\n1"}},
        "partial": {"names": ["a"], "chunks": {"0": b"a\n1\n", "1": 404}},
    }
    result = exports(content, deadline=timedelta(milliseconds=300))
    outcomes = dict(result.verdicts.select("export_id", "outcome").collect())
    assert [outcomes[name] for name in content] == [
        "ok",
        "ok",
        "not_complete",
        "no_metadata",
        "missing_chunk",
    ]
    assert values(result.records().select("fields")) == [["first"]]


def test_export_as_table_raises_on_incomplete_export(exports):
    with pytest.raises(ServiceError, match="not_complete"):
        export_as_table(
            exports({"e": {"names": ["a"], "states": ["CANCELLED"], "chunks": {}}})
        )


def test_server_error_on_chunk_download_raises(exports):
    with pytest.raises(Exception, match="status 500"):
        exports({"e": {"names": ["a"], "chunks": {"0": 500}}})


def test_failed_login_raises_with_service_error_message(exports, views):
    with pytest.raises(AuthenticationError, match="Unknown user"):
        exports({}, password="wrong")
    with pytest.raises(AuthenticationError, match="Wrong password"):
        views({}, [], password="wrong")


def test_view_as_table_returns_one_raw_record_per_array_element(views):
    body = {
        "Success": True,
        "DataTable": json.dumps({"table": [{"a": "x"}, {"b": "ø"}]}),
    }
    df = view_as_table(views({"rooms": body}, ["rooms"]))
    assert df.dtypes == [("raw", "variant"), ("raw_exact", "string")]
    assert values(df.select(F.to_json("raw"))) == ['{"a":"x"}', '{"b":"ø"}']


def test_data_table_exceeding_variant_size_limit_is_fully_parsed(spark):
    table_json = '{"table":[|{"Text":"' + "x" * 1000 + '"},|1]}'
    prefix, record, suffix = json.dumps(
        {"Success": True, "DataTable": table_json}
    ).split("|")
    body = F.concat(
        F.lit(prefix),
        F.repeat(F.lit(record), F.col("id").cast("int") + 140_000),
        F.lit(suffix),
    )
    envelopes_df = open_envelopes(spark.range(1).select(body.alias("body")))
    assert count_row_tuples(envelopes_df.select("outcome", "n_records")) == {
        ("ok", 140_001): 1
    }


def test_data_table_must_be_string_with_exactly_one_json_document(spark):
    # Synthetic payloads, intentionally malformed.
    payloads = [
        {"table": [1]},
        '{"table":[{"Id":1}]}],"x":[1',
        '{"table":[1]},{"table":[2]}',
        '{"table":[1]}]}',
    ]
    bodies = [
        json.dumps({"Success": True, "DataTable": payload}) for payload in payloads
    ]
    assert count_row_tuples(
        open_envelopes(frame(spark, "body string", bodies)).select("outcome")
    ) == {("bad_table",): 4}


def test_fetches_all_exports_across_multiple_pages(exports, monkeypatch):
    monkeypatch.setattr(http_services, "EXPORTS_PER_PAGE", 2)
    result = exports(
        {
            name: {"names": ["a"], "chunks": {"0": f"a\n{name}".encode()}}
            for name in "xyz"
        }
    )
    assert values(result.records().select("fields")) == [["x"], ["y"], ["z"]]


def test_each_view_is_requested_once_and_validated_independently(views, log):
    content = {
        "closed": {"Success": False, "Message": "No access"},
        "empty": {"Success": True, "DataTable": '{"table":[]}'},
    }
    envelopes_df = views(content, [*content, "unreachable"])
    outcomes = dict(envelopes_df.select("view_name", "outcome").collect())
    assert outcomes == {"closed": "refused", "empty": "ok", "unreachable": "bad_body"}
    with pytest.raises(ServiceError, match="No access"):
        view_as_table(envelopes_df.filter("view_name <> 'unreachable'"))
    assert Counter(line.split()[0] for line in log.read_text().splitlines()) == {
        "POST": 1,
        "GET": 3,
    }
