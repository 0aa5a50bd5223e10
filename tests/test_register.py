"""Tests for the register client. All responses are mocked; no test opens a connection."""

import io
import urllib.error
import urllib.request
import urllib.response
import uuid
from collections import Counter
from email.message import Message
from math import inf
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from orgatlas.pipelines.refresh import refresh
from orgatlas.schemas import FLAG
from orgatlas.sources.register import (
    RESPONSES_TABLE,
    HttpTransport,
    RegisterClient,
    Transport,
    land_answers,
)
from orgatlas.sources.store import Store
from tests.support import assert_rows_equal, get_max_partition_fraction

URL = "https://register.example/{identifier}.csv"


def create_tracing_client(folder: Path, stop_after: float = inf) -> RegisterClient:
    """Create a client that fetches 8 keys per batch and logs each request as a file in `folder`."""

    class TracingTransport(Transport):
        def get(self, request):
            key = request["identifier"]
            if len(list(folder.iterdir())) >= stop_after:
                raise RuntimeError("the job is stopped")
            (folder / f"{key}.{uuid.uuid4().hex}").touch()
            if key == 3:
                raise TimeoutError
            return 200, request["url"].upper()

    folder.mkdir()
    return RegisterClient(
        URL, TracingTransport(), connections=3, pause_seconds=0.001, keys_per_wave=8
    )


def count_requests(folder: Path) -> Counter:
    return Counter(int(path.stem) for path in folder.iterdir())


def build_expected_responses(count: int) -> list[tuple]:
    urls = {key: URL.format(identifier=key) for key in range(count)}
    responses = {key: (200, url.upper()) for key, url in urls.items()} | {
        3: (None, None)
    }
    return [(key, url, *responses[key]) for key, url in urls.items()]


def test_requests_each_key_once_and_records_connection_failures(spark, tmp_path):
    keys = spark.range(20).toDF("identifier")
    responses = land_answers(
        Store(spark), create_tracing_client(tmp_path / "trace"), keys
    )
    assert_rows_equal(responses, build_expected_responses(20))
    assert responses.count() == 20
    assert count_requests(tmp_path / "trace") == Counter(range(20))


def test_interrupted_run_resumes_with_uncommitted_keys(spark, tmp_path):
    store = Store(spark)
    keys = spark.range(30).toDF("identifier")
    with pytest.raises(PySparkException, match="the job is stopped"):
        land_answers(
            store, create_tracing_client(tmp_path / "first", stop_after=19), keys
        )
    committed_keys = {row.identifier for row in store.read(RESPONSES_TABLE).collect()}
    assert (
        len(committed_keys) == 16
        and 0 < len(count_requests(tmp_path / "first").keys() - committed_keys) <= 8
    )

    responses = land_answers(store, create_tracing_client(tmp_path / "second"), keys)
    assert_rows_equal(responses, build_expected_responses(30))
    assert count_requests(tmp_path / "second") == Counter(
        set(range(30)) - committed_keys
    )


def test_default_client_distributes_requests_across_partitions(spark):
    class NoContentTransport(Transport):
        def get(self, request):
            return 204, None

    keys = spark.range(400, numPartitions=1).toDF("identifier")
    assert (
        get_max_partition_fraction(
            RegisterClient(URL, NoContentTransport()).fetch(keys)
        )
        < 0.25
    )


@pytest.mark.parametrize("sample_size", [None, 50])
def test_refresh_requests_each_key_once(spark, tmp_path, sample_size):
    participants = spark.range(50).selectExpr(
        "id AS identifier", "'N' AS name", f"'Nei' AS {FLAG}"
    )
    client = create_tracing_client(tmp_path / "trace")
    run = refresh(Store(spark), participants, client.fetch, sample_size=sample_size)
    assert count_requests(tmp_path / "trace") == Counter(range(50))
    assert (run.n_ok, run.n_failed) == (49, 1)


def test_http_transport_handles_status_codes_and_charsets(monkeypatch):
    def fake_urlopen(url, timeout):
        assert timeout == 2
        headers = Message()
        if url.endswith("gone"):
            raise urllib.error.HTTPError(
                url, 410, "Gone", headers, io.BytesIO("opphørt".encode())
            )
        headers["Content-Type"] = "text/csv; charset=iso-8859-1"
        return urllib.response.addinfourl(
            io.BytesIO("FØRDE".encode("latin-1")), headers, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(timeout_seconds=2)
    assert transport.get({"url": "https://register.example/here"}) == (200, "FØRDE")
    assert transport.get({"url": "https://register.example/gone"}) == (410, "opphørt")
