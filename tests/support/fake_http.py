"""Fake HTTP sessions for each service. They make no network calls, and all credentials are dummy values."""

import json
from dataclasses import dataclass, field
from pathlib import Path

USER = "tester"
PASSWORD = "made-up-password"
TOKEN = "made-up-token"


@dataclass
class FakeResponse:
    body: object
    status_code: int = 200

    @property
    def ok(self):
        return self.status_code < 400

    @property
    def content(self):
        return (
            self.body
            if isinstance(self.body, bytes)
            else json.dumps(self.body).encode()
        )

    @property
    def text(self):
        return self.content.decode()

    def json(self):
        return json.loads(self.content)


@dataclass
class FakeSession:
    """Base session that appends each request to the `log` file, so tasks in other processes share the same log."""

    log: Path
    content: dict
    headers: dict = field(default_factory=dict)

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        return None

    def request(self, method, url, timeout, **kwargs):
        with self.log.open("a") as log_file:
            log_file.write(f"{method} {url}\n")
        return self.answer(method, url, **kwargs)


class FakeExportSession(FakeSession):
    """Fake export API. `content` maps each export ID to its column names, successive poll states and chunks."""

    def answer(self, method, url, auth=None, json=None):
        if url.endswith("/login"):
            is_authenticated = auth == (USER.encode(), PASSWORD.encode())
            return (
                FakeResponse({"tokenInfo": {"tokenValue": TOKEN}}, 201)
                if is_authenticated
                else FakeResponse(b"Unknown user", 401)
            )
        assert self.headers["Authorization"] == f"Token {TOKEN}"
        resource, export_id, *subpath = url.split("/workspaces/w/models/m/")[1].split(
            "/"
        )
        export = self.content[export_id]
        match resource, method, subpath:
            case "exports", "GET", []:
                metadata = {
                    "headerNames": export["names"],
                    "dataTypes": ["NUMBER"] * len(export["names"]),
                }
                return FakeResponse(
                    {"exportMetadata": metadata} if export["names"] else {}
                )
            case "exports", "POST", ["tasks"]:
                return FakeResponse({"task": {"taskId": "task"}})
            case "exports", "GET", ["tasks", "task"]:
                states = export.get("states", ["COMPLETE"])
                n_polls = self.log.read_text().count(f"GET {url}\n")
                return FakeResponse({"task": {"taskState": states[:n_polls][-1]}})
            case "files", "GET", ["chunks", ""]:
                chunk_listing = [{"id": chunk_id} for chunk_id in export["chunks"]]
                return FakeResponse(
                    {"chunks": chunk_listing} if export.get("is_listed", True) else {}
                )
            case "files", "GET", ["chunks", chunk_id]:
                chunk = export["chunks"][chunk_id]
                return (
                    FakeResponse(chunk)
                    if isinstance(chunk, bytes)
                    else FakeResponse(b"No chunk", chunk)
                )
        raise AssertionError(f"Unexpected request {method} {url}")


class FakeViewSession(FakeSession):
    """Fake view API. `content` maps view names to response bodies; any other view raises `ConnectionError`."""

    def answer(self, method, url, data=None, params=None, headers=None):
        if method == "POST":
            is_authenticated = data == {
                "grant_type": "password",
                "username": USER,
                "password": PASSWORD,
            }
            return (
                FakeResponse({"access_token": TOKEN})
                if is_authenticated
                else FakeResponse({"error_description": "Wrong password"}, 400)
            )
        assert headers == {"Authorization": f"Bearer {TOKEN}"}
        if params["viewname"] not in self.content:
            raise ConnectionError
        return FakeResponse(self.content[params["viewname"]])
