"""Look up organisations in the company register: one request per key, made from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.operators.ordering import with_row_number
from orgatlas.parallel import get_shuffle_partitions
from orgatlas.scratch import stage
from orgatlas.sources.store import Store

RESPONSES_TABLE = "register_answers"
RESPONSE_SCHEMA = "identifier bigint, url string, status int, body string"

KEYS_PER_BATCH = 100_000

Answer = tuple[int | None, str | None]


def request_url(template: str) -> Column:
    """Build the request URL by replacing `{identifier}` with each row's `identifier`."""
    return F.replace(
        F.lit(template), F.lit("{identifier}"), F.col("identifier").cast("string")
    )


class Transport:
    """Base transport for register requests. Subclass to add authentication or another protocol."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns that `get` needs besides `identifier` and `url`."""
        return requests

    def get(self, request: dict) -> Answer:
        """Return the status and body for one request. Raises `OSError` if the connection fails."""
        raise NotImplementedError


@dataclass(frozen=True)
class HttpTransport(Transport):
    """Plain HTTP GET with a timeout."""

    timeout_seconds: float = 10.0

    def get(self, request: dict) -> Answer:
        try:
            response = urllib.request.urlopen(
                request["url"], timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read()
            charset = response.headers.get_content_charset("utf-8")
        try:
            return response.status, body.decode(charset, errors="replace")
        except LookupError:
            return response.status, body.decode(errors="replace")


class RecordedTransport(Transport):
    """Replays recorded responses for offline runs.

    `recorded` takes a DataFrame of keys and returns at most one (identifier, status, body) row per
    key. A missing key returns 404, and a null status simulates a connection failure. Responses are
    joined to the requests, so the recording can be of any size.
    """

    def __init__(self, recorded: Callable[[DataFrame], DataFrame]):
        self._recorded = recorded

    def __getstate__(self) -> dict:
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        responses = self._recorded(requests.select("identifier"))
        recorded = responses.select(
            "identifier", F.struct("status", "body").alias("recorded")
        )
        return requests.join(recorded, "identifier", "left")

    def get(self, request: dict) -> Answer:
        recorded = request["recorded"]
        if recorded is None:
            return 404, None
        if recorded["status"] is None:
            raise ConnectionError(request["url"])
        return recorded["status"], recorded["body"]


@dataclass(frozen=True)
class RegisterClient:
    """Client for the register, with configurable concurrency and rate limiting.

    `url_template` contains an `{identifier}` placeholder. `connections` is the number of tasks
    that make requests and defaults to the shuffle partition count. Each task sleeps `pause_seconds`
    after every request. Restarting an interrupted run repeats at most `keys_per_wave` requests.
    """

    url_template: str
    transport: Transport = HttpTransport()
    connections: int | None = None
    pause_seconds: float = 0.0
    keys_per_wave: int = KEYS_PER_BATCH

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch one response per key. Each action resends the requests: write the result once."""
        urls = keys.select("identifier", request_url(self.url_template).alias("url"))
        connections = self.connections or get_shuffle_partitions(keys.sparkSession)
        requests = self.transport.prepare(urls).repartition(
            connections, F.xxhash64("identifier")
        )
        return requests.mapInArrow(self._answer, RESPONSE_SCHEMA)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [self._request(request) for request in batch.to_pylist()]
            statuses = pa.array([status for status, _ in responses], pa.int32())
            bodies = pa.array([body for _, body in responses], batch["url"].type)
            keys = batch.select(["identifier", "url"])
            yield keys.append_column("status", statuses).append_column("body", bodies)

    def _request(self, request: dict) -> Answer:
        """Send one request. A connection error returns a null status instead of failing the job."""
        try:
            return self.transport.get(request)
        except (OSError, HTTPException):
            return None, None
        finally:
            if self.pause_seconds:
                time.sleep(self.pause_seconds)


def land_answers(store: Store, client: RegisterClient, keys: DataFrame) -> DataFrame:
    """Return the responses for the distinct `keys`, fetching only those not already stored.

    Keys are fetched in batches that are committed separately, so restarting an interrupted run
    repeats at most one batch. Reading the result does not trigger any requests.
    """
    snapshot = store.snapshot()
    pending = keys.select("identifier")
    if RESPONSES_TABLE in snapshot:
        pending = pending.join(
            snapshot.read(RESPONSES_TABLE), "identifier", "left_anti"
        )
    # Stage the keys in `request_no` order so that each batch reads only its own range.
    pending = stage(with_row_number(pending, "request_no", start=0))
    for offset in range(0, max(pending.count(), 1), client.keys_per_wave):
        batch = pending.where(
            F.col("request_no").between(offset, offset + client.keys_per_wave - 1)
        )
        with store.update() as update:
            update.append(RESPONSES_TABLE, client.fetch(batch))
    responses = store.read(RESPONSES_TABLE)
    return (
        responses.join(keys, "identifier", "left_semi")
        if RESPONSES_TABLE in snapshot
        else responses
    )
