"""Call the marketplace API from executor tasks and record the responses in a journal."""

import importlib
import json
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from itertools import batched, chain
from typing import Any, NamedTuple

import pyarrow as pa

from shipmatch.sources.arrow_rows import iter_row_tuples
from shipmatch.sources.files import Files
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The marketplace API's media type, and the age at which an access token is refreshed.
MEDIA_TYPE = "application/vnd.retailer.v8+json"
TOKEN_TTL_SECONDS = 220
READ_TIMEOUT_SECONDS = 300
CALLS_PER_JOURNAL_FILE = 100
# A call rejected with HTTP 401 (expired token) is retried once, using the next id.
IDS_PER_CALL = 2
# Initial and maximum backoff between calls after HTTP 429 (Too Many Requests).
FIRST_PAUSE_SECONDS, LONGEST_PAUSE_SECONDS = 1, 60


def http_session(shop_key: str) -> Any:
    """Create an HTTP session. ``requests`` is imported lazily, so only nodes that make calls need it installed."""
    return importlib.import_module("requests").Session()


@dataclass(frozen=True)
class Marketplace:
    """Marketplace API configuration. ``session`` creates a ``requests.Session``-like object for a shop key."""

    api_url: str
    token_url: str
    session: Callable[[str], Any] = http_session
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


@dataclass(frozen=True)
class CallKind:
    """Settings for one type of API call: log table, id, subject and timestamp column names, and connect timeout."""

    log: str
    id_column: str
    subject_column: str
    time_column: str
    connect_seconds: float


class Call(NamedTuple):
    """The per-request fields of a planned API call. All other fields are shared across its lane."""

    call_id: int
    subject: str
    method: str
    path: str | None
    body: str | None
    not_before: float


class CallResult(NamedTuple):
    """The result of an API call. All fields are None on a connection error; ``not_sent`` is why a call was skipped."""

    http_status: int | None = None
    body: str | None = None
    not_sent: str | None = None


class ShopConnection:
    """An API connection using one shop's credentials. Failed calls are returned as results rather than raised."""

    def __init__(
        self,
        marketplace: Marketplace,
        shop_key: str,
        credentials: tuple[str, str],
        connect_seconds: float,
    ):
        self.marketplace = marketplace
        self._credentials = credentials
        self._timeout = (connect_seconds, READ_TIMEOUT_SECONDS)
        self._session = marketplace.session(shop_key)
        self._token, self._renew_at = None, float("-inf")
        self._pause, self._resume_at = 0.0, float("-inf")

    def close(self) -> None:
        self._session.close()

    def wait(self, not_before: float) -> None:
        """Sleep until ``not_before`` has passed and any rate-limit backoff has elapsed."""
        wait_seconds = max(not_before, self._resume_at) - self.marketplace.clock()
        if wait_seconds > 0:
            self.marketplace.sleep(wait_seconds)

    def call(self, method: str, path: str | None, body: str | None) -> CallResult:
        """Send one authenticated request. ``path`` must already be URL-encoded."""
        if None in self._credentials:
            return CallResult(not_sent="no_credentials")
        if path is None:
            return CallResult(not_sent="unusable_id")
        if self.marketplace.clock() >= self._renew_at:
            self._sign_in()
        if not self._token:
            return CallResult(not_sent="no_token")
        headers = {
            "Accept": MEDIA_TYPE,
            "Content-Type": MEDIA_TYPE,
            "Authorization": f"Bearer {self._token}",
        }
        result = self._request(
            method,
            self.marketplace.api_url + path,
            headers=headers,
            data=body and body.encode(),
        )
        if result.http_status == HTTPStatus.UNAUTHORIZED:
            self._renew_at = float("-inf")
        return result

    def _sign_in(self) -> None:
        """Fetch an access token. A 401 or 403 is cached for the token TTL; other failures are not cached."""
        result = self._request(
            "POST", self.marketplace.token_url, auth=self._credentials
        )
        try:
            self._token = json.loads(result.body)["access_token"]
        except (TypeError, ValueError, KeyError):
            self._token = None
        if self._token or result.http_status in (
            HTTPStatus.UNAUTHORIZED,
            HTTPStatus.FORBIDDEN,
        ):
            self._renew_at = self.marketplace.clock() + TOKEN_TTL_SECONDS

    def _request(self, method: str, url: str, **kwargs) -> CallResult:
        try:
            response = self._session.request(
                method, url, timeout=self._timeout, **kwargs
            )
        except OSError:
            return CallResult()
        self._set_pace(response.status_code, response.headers.get("Retry-After", ""))
        return CallResult(response.status_code, response.text)

    def _set_pace(self, status: int, retry_after: str) -> None:
        """Double the backoff on HTTP 429 and halve it on any other response, honoring ``Retry-After``."""
        if status == HTTPStatus.TOO_MANY_REQUESTS:
            self._pause = min(
                max(2 * self._pause, FIRST_PAUSE_SECONDS), LONGEST_PAUSE_SECONDS
            )
        else:
            self._pause /= 2
        retry_after_seconds = int(retry_after) if retry_after.isdecimal() else 0
        self._resume_at = self.marketplace.clock() + max(
            self._pause, retry_after_seconds
        )


def work_off_lane(
    marketplace: Marketplace,
    kind: CallKind,
    journal_uri: str,
    plan: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send the planned calls in a task's lane sequentially over one connection, then yield the lane id."""
    batches = filter(len, plan)
    if first_batch := next(batches, None):
        lane = first_batch.slice(0, 1).to_pylist()[0]
        rows = chain.from_iterable(
            iter_row_tuples(batch.select(Call._fields))
            for batch in chain([first_batch], batches)
        )
        journal = Files(journal_uri)
        credentials = (lane["client_id"], lane["client_secret"])
        with closing(
            ShopConnection(
                marketplace, lane["shop_key"], credentials, kind.connect_seconds
            )
        ) as connection:
            for calls in batched(map(Call._make, rows), CALLS_PER_JOURNAL_FILE):
                _send_pending_calls(journal, lane, calls, connection, kind)
        yield pa.record_batch({"lane": [lane["lane"]]})


def _send_pending_calls(
    journal: Files,
    lane: dict,
    calls: tuple[Call, ...],
    connection: ShopConnection,
    kind: CallKind,
) -> None:
    """Send the calls not yet recorded in their journal file, and save the file even if sending is interrupted."""
    file_name = f"{calls[0].call_id}.json"
    existing_lines = (
        journal.read(file_name).splitlines() if journal.find(file_name) else []
    )
    entries_by_id = {
        entry[kind.id_column]: entry for entry in map(json.loads, existing_lines)
    }
    try:
        for call in calls:
            for call_id in range(call.call_id, call.call_id + IDS_PER_CALL):
                if call_id not in entries_by_id:
                    entries_by_id[call_id] = _build_log_entry(
                        connection, kind, lane, call, call_id
                    )
                if not entries_by_id[call_id]["retried"]:
                    break
    finally:
        if len(entries_by_id) > len(existing_lines):
            journal.write(
                file_name, "\n".join(map(json.dumps, entries_by_id.values())).encode()
            )


def _build_log_entry(
    connection: ShopConnection, kind: CallKind, lane: dict, call: Call, call_id: int
) -> dict:
    connection.wait(call.not_before)
    started_at = connection.marketplace.clock()
    http_status, body, not_sent = connection.call(call.method, call.path, call.body)
    return {
        kind.id_column: call_id,
        "run_id": lane["run_id"],
        "shop_key": lane["shop_key"],
        kind.subject_column: call.subject,
        kind.time_column: datetime.fromtimestamp(started_at, UTC)
        .isoformat("T", "microseconds")
        .removesuffix("+00:00"),
        "elapsed_ms": int(1000 * (connection.marketplace.clock() - started_at)),
        "http_status": http_status,
        "body": body,
        "not_sent": not_sent,
        "retried": http_status == HTTPStatus.UNAUTHORIZED and call_id == call.call_id,
    }
