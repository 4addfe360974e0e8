"""Fetch views from a facility service by authenticating once and sending one request per view."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import ServiceError
from quayside.operators.marks import MarkRule, extract_per_mark
from quayside.sources.view_envelopes import (
    explode_records,
    get_failed_responses,
    open_envelopes,
)


class ViewService(Protocol):
    """Client interface for a facility view service."""

    def get_token(self) -> str:
        """Return an access token. Raise `AuthenticationError` with the service's message if login fails."""

    def fetch(self, views: DataFrame, token: str) -> DataFrame:
        """Return the responses for each view_name.

        The result has at least view_name, fetched_at and body. The body is null if no response was received.
        """


@dataclass(frozen=True)
class RecordedViewService:
    """A `ViewService` that replays all recorded responses for the requested views."""

    responses: DataFrame

    def get_token(self) -> str:
        return ""

    def fetch(self, views: DataFrame, token: str) -> DataFrame:
        return extract_per_mark(self.responses, views, MarkRule(keys=views.columns))


def fetch_views(service: ViewService, views: DataFrame) -> DataFrame:
    """Fetch the views and parse their response envelopes. See `open_envelopes` for the output schema."""
    return open_envelopes(service.fetch(views, service.get_token()))


def view_as_table(envelopes: DataFrame) -> DataFrame:
    """Convert fetched views to a load source with columns `raw` (VARIANT) and `raw_exact`; see `explode_records`.

    Raises `ServiceError` with the service's message if any response failed, so that a rejected request is never
    published as an empty snapshot.
    """
    if (
        failure := get_failed_responses(envelopes)
        .select("view_name", F.coalesce("message", "outcome"))
        .first()
    ):
        raise ServiceError(f"The view {failure[0]!r} cannot be loaded: {failure[1]}")
    return explode_records(envelopes).select("raw", "raw_exact")
