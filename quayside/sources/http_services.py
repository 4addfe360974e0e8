"""HTTP clients for the export and view services.

Calls that change or poll the service's state run on the driver, where Spark never re-executes them.
Payloads are downloaded on the executors and materialized once in shared storage. URLs and credentials
come from configuration. Executors need this package and `requests` installed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count
from urllib.parse import quote, urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import AuthenticationError, ServiceError
from quayside.operators.small_tables import from_records, map_pages
from quayside.sources.export_files import COMPLETE
from quayside.storage import materialize

TIMEOUT_SECONDS = 300
EXPORTS_PER_PAGE = 1000

# Default endpoints and output format for the view service.
TOKEN_PATH = "/restapi/token"
VIEW_PATH = "/api/v1/datawarehouseview"
TABLE_FORMAT = "4"


def retrying_session():
    """Create an HTTP session that retries GET requests when the service is busy. POST requests are never retried."""
    from requests import Session
    from requests.adapters import HTTPAdapter, Retry

    session = Session()
    retry = Retry(
        total=5,
        backoff_factor=1,
        status_forcelist=(429, 502, 503, 504),
        raise_on_status=False,
    )
    session.mount("https://", HTTPAdapter(max_retries=retry))
    return session


@dataclass(frozen=True)
class HttpExportService:
    """An `ExportService` whose exports are identified by workspace_id, model_id, export_id and file_id.

    `token_scheme` is the authentication scheme that precedes the token in the Authorization header.
    """

    api_url: str
    login_url: str
    token_scheme: str
    username: str
    password: str = field(repr=False)
    connections: int = 8
    open_session: Callable = retrying_session

    def log_in(self) -> None:
        with self.open_session() as session:
            self._authorize(session)

    def describe(self, exports: DataFrame) -> DataFrame:
        def fetch_metadata(session, export: dict) -> tuple:
            payload = self._call(
                session, "GET", export, "exports", export["export_id"]
            ).json()
            metadata = payload.get("exportMetadata") or {}
            return metadata.get("headerNames"), metadata.get("dataTypes")

        return self._ask(
            exports,
            fetch_metadata,
            "header_names array<string>, data_types array<string>",
        )

    def start(self, exports: DataFrame) -> DataFrame:
        task_ids = count(1)

        def start_task(session, export: dict) -> tuple:
            task = self._call(
                session, "POST", export, "exports", export["export_id"], "tasks"
            ).json()["task"]
            return next(task_ids), task["taskId"], datetime.now()

        return self._ask(
            exports,
            start_task,
            "task_id bigint, task_key string, requested_at timestamp_ntz",
        )

    def poll(self, tasks: DataFrame) -> DataFrame:
        def fetch_state(session, task: dict) -> tuple:
            response = self._call(
                session,
                "GET",
                task,
                "exports",
                task["export_id"],
                "tasks",
                task["task_key"],
            )
            return (response.json()["task"]["taskState"],)

        return self._ask(tasks, fetch_state, "task_state string")

    def list_chunks(self, tasks: DataFrame) -> DataFrame:
        def fetch_chunk_ids(session, task: dict) -> tuple:
            if task["task_state"] != COMPLETE:
                return (None,)
            listing = self._call(
                session, "GET", task, "files", task["file_id"], "chunks", ""
            ).json()
            return ([str(chunk["id"]) for chunk in listing.get("chunks") or []],)

        return self._ask(tasks, fetch_chunk_ids, "chunk_ids array<string>")

    def download(self, tasks: DataFrame, expected_chunks: DataFrame) -> DataFrame:
        def fetch_content(session, chunk: dict) -> tuple:
            path = ("files", chunk["file_id"], "chunks", chunk["chunk_id"])
            response = self._call(session, "GET", chunk, *path, may_be_absent=True)
            return (response.content if response.ok else None,)

        files = tasks.select("task_id", "workspace_id", "model_id", "file_id")
        requests = expected_chunks.select("task_id", "chunk_id").join(files, "task_id")
        chunks = _download(
            requests,
            fetch_content,
            "content binary",
            self.connections,
            self.open_session,
        )
        return chunks.where(F.col("content").isNotNull()).select(
            "task_id", "chunk_id", "content"
        )

    def _ask(
        self, requests: DataFrame, request_fn: Callable[..., tuple], columns: str
    ) -> DataFrame:
        """Eagerly call `request_fn` for each row on the driver, page by page, and append the results as `columns`."""
        schema = _extend_schema(requests, columns)

        def process_page(page: list[dict]) -> DataFrame:
            with self.open_session() as session:
                rows = [
                    (*request.values(), *request_fn(session, request))
                    for request in page
                ]
            return from_records(
                requests.sparkSession,
                [dict(zip(schema.names, row)) for row in rows],
                schema,
            )

        return map_pages(requests, process_page, EXPORTS_PER_PAGE)

    def _authorize(self, session) -> None:
        response = session.request(
            "POST",
            self.login_url,
            auth=(self.username.encode(), self.password.encode()),
            timeout=TIMEOUT_SECONDS,
        )
        if not response.ok:
            raise AuthenticationError(
                f"The export service refused the login: {response.text}"
            )
        session.headers["Authorization"] = (
            f"{self.token_scheme} {response.json()['tokenInfo']['tokenValue']}"
        )

    def _call(
        self,
        session,
        method: str,
        export: dict,
        *path: object,
        may_be_absent: bool = False,
    ):
        parts = (
            "workspaces",
            export["workspace_id"],
            "models",
            export["model_id"],
            *path,
        )
        url = "/".join(
            [self.api_url.rstrip("/"), *(quote(str(part), safe="") for part in parts)]
        )

        def send():
            return session.request(
                method, url, json={"localeName": "en_US"}, timeout=TIMEOUT_SECONDS
            )

        response = send() if "Authorization" in session.headers else None
        if response is None or response.status_code == 401:
            self._authorize(session)
            response = send()
        if not response.ok and not (may_be_absent and response.status_code == 404):
            raise ServiceError(
                f"{method} {url} failed with status {response.status_code}: {response.text}"
            )
        return response


@dataclass(frozen=True)
class HttpViewService:
    """A `ViewService` whose views are identified by view_name."""

    base_url: str
    username: str
    password: str = field(repr=False)
    token_path: str = TOKEN_PATH
    view_path: str = VIEW_PATH
    table_format: str = TABLE_FORMAT
    connections: int = 8
    open_session: Callable = retrying_session

    def get_token(self) -> str:
        form = {
            "grant_type": "password",
            "username": self.username,
            "password": self.password,
        }
        url = urljoin(self.base_url, self.token_path)
        with self.open_session() as session:
            response = session.request("POST", url, data=form, timeout=TIMEOUT_SECONDS)
        if response.status_code == 200:
            return response.json()["access_token"]
        try:
            reason = response.json()["error_description"]
        except (ValueError, KeyError, TypeError):
            reason = response.text
        raise AuthenticationError(reason)

    def fetch(self, views: DataFrame, token: str) -> DataFrame:
        url = urljoin(self.base_url, self.view_path)
        headers = {"Authorization": f"Bearer {token}"}

        def fetch_view(session, view: dict) -> tuple:
            query = {
                "viewname": view["view_name"],
                "datatableoutput": self.table_format,
            }
            try:
                body = session.request(
                    "GET", url, params=query, headers=headers, timeout=TIMEOUT_SECONDS
                ).text
            except OSError:
                # A null body gives this view the outcome bad_body, and the remaining views are still fetched.
                body = None
            return datetime.now(), body

        columns = "fetched_at timestamp_ntz, body string"
        return _download(
            views, fetch_view, columns, self.connections, self.open_session
        )


def _download(
    requests: DataFrame,
    request_fn: Callable[..., tuple],
    columns: str,
    connections: int,
    open_session: Callable,
) -> DataFrame:
    """Make one read-only request per row on the executors, with each task holding one payload in memory at a time."""
    schema = _extend_schema(requests, columns)
    arrow_schema = to_arrow_schema(schema)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with open_session() as session:
            for batch in batches:
                for request in batch.to_pylist():
                    row = (*request.values(), *request_fn(session, request))
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(arrow_schema.names, row))], arrow_schema
                    )

    return materialize(
        requests.repartition(connections).mapInArrow(download_partition, schema),
        "downloads",
    )


def _extend_schema(requests: DataFrame, columns: str) -> StructType:
    return StructType([*requests.schema, *StructType.fromDDL(columns)]).toNullable()
