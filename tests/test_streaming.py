"""Tests that streaming results match batch results under out-of-order data, crashes and compaction."""

import random
from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from orgatlas.jobs.sql import load_statements
from orgatlas.jobs.steps import join_directory
from orgatlas.operators.columns import conform_to_schema
from orgatlas.schemas import DIRECTORY_SCHEMA, FLAG, INPUT_SCHEMAS
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table
from orgatlas.streaming import lookups, participants, searches
from orgatlas.streaming.replay import FeedLandingZone, LandingZone
from orgatlas.streaming.tables import EventLog
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    in_background,
    measured_work,
    run_sql,
    write_inputs,
)

NUM_BATCHES = 4
ARRIVAL_COLUMNS = {
    "feed_files": "landed_at",
    "participant_changes": "landed_at",
    "register_responses": "response_id",
    "search_requests": "request_id",
}
FILES, CHANGES, RESPONSES, REQUESTS = ARRIVAL_COLUMNS


def stored(spark, folder):
    return read_table(spark, folder, "stored_participants")


# Maps each stream to its pipeline class, initial table readers, and streaming source tables.
STREAMS = {
    "stream_feed_ingest": (participants.FeedIngest, [], [FILES]),
    "stream_participant_changes": (
        participants.ParticipantChanges,
        [stored],
        [CHANGES],
    ),
    "stream_directory_enrichment": (lookups.DirectoryEnrichment, [stored], [RESPONSES]),
    "stream_lookup_health": (lookups.LookupHealth, [], [RESPONSES]),
    "stream_change_lookup_match": (lookups.ChangeLookupMatch, [], [CHANGES, RESPONSES]),
    "stream_lookup_failure_alerts": (lookups.FailureAlerts, [], [RESPONSES]),
    "stream_search_sessions": (searches.SearchSessions, [], [REQUESTS]),
    "stream_identifier_answers": (
        searches.IdentifierSearches,
        [join_directory],
        [REQUESTS],
    ),
}


def inject_crash_once_after(pipeline, method_name: str) -> None:
    def call_then_crash(*args):
        delattr(pipeline, method_name)
        getattr(pipeline, method_name)(*args)
        raise InterruptedError("made-up crash")

    setattr(pipeline, method_name, call_then_crash)


def run_roughly(spark, tables: dict, folder: str, name: str):
    """Stream rows in random order, injecting one crash before a batch commit and one just after."""
    pipeline_cls, readers, source_tables = STREAMS[name]
    store = Store(spark)
    landing_zones = {
        table: (FeedLandingZone if table == FILES else LandingZone)(
            read_table(spark, folder, table), ARRIVAL_COLUMNS[table]
        )
        for table in source_tables
    }
    for batch_id in range(NUM_BATCHES):
        for table, landing_zone in landing_zones.items():
            rows = random.Random(0).sample(tables[table], len(tables[table]))[
                batch_id::NUM_BATCHES
            ]
            landing_zone.write(
                spark.createDataFrame(rows, INPUT_SCHEMAS[table]).coalesce(2), batch_id
            )
            landing_zone.release(batch_id)
        pipeline = pipeline_cls(store, *(read(spark, folder) for read in readers))
        streams = [landing_zone.stream() for landing_zone in landing_zones.values()]
        stream = pipeline_cls.events(*streams) if len(streams) > 1 else streams[0]
        if method_name := {1: "apply", 2: "commit_batch"}.get(batch_id):
            inject_crash_once_after(pipeline, method_name)
            with suppress(StreamingQueryException):
                pipeline.catch_up(stream)
            assert method_name not in vars(pipeline)
        pipeline.catch_up(stream)
    assert store.snapshot().version == NUM_BATCHES
    return pipeline.result().toArrow()


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=4)


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("streamed"), tables)


@pytest.fixture(scope="module")
def results(spark, tables, folder):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("orgatlas.streaming.tables.COMPACT_EVERY", 2)
        with in_background(
            partial(run_roughly, spark, tables, folder), STREAMS
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_out_of_order_data_and_crashes(
    results, folder, name
):
    assert_tables_equal(
        results[name].result(timeout=600), run_sql(load_statements()[name], folder)
    )


def test_running_stream_processes_new_files(spark, folder):
    pipeline = participants.ParticipantChanges(Store(spark), stored(spark, folder))
    landing_zone = LandingZone(read_table(spark, folder, CHANGES), "landed_at")
    query = pipeline.start(landing_zone.stream(), processingTime="100 milliseconds")
    try:
        for batch_id, batch in enumerate(landing_zone.parts(2)):
            landing_zone.write(batch, batch_id)
            landing_zone.release(batch_id)
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(load_statements()["stream_participant_changes"], folder)
    assert_tables_equal(pipeline.result().toArrow(), expected)
    quarantined = participants.QUARANTINE_TABLE.read(pipeline.store.snapshot())
    assert_tables_equal(
        quarantined.toArrow(), landing_zone.table.where("identifier IS NULL").toArrow()
    )


def generate_daily_events(spark, table: str, day: int, n_events: int = 3_000):
    """Generate one day of synthetic events, by default six for each of 500 identifiers.

    Lookups always fail for a third of the identifiers and succeed once a day for the rest.
    """
    events = spark.range(3_000 * day, 3_000 * day + n_events, numPartitions=2)
    timestamp_expr = f"timestamp_seconds({86_400 * day} + id % 3000)"
    identifier_expr = "100000000 + id % 500"
    if table == REQUESTS:
        columns = [
            "id AS request_id",
            f"{timestamp_expr} AS received_at",
            f"{identifier_expr} AS identifier",
        ]
    else:
        status_expr = (
            "if(id % 500 % 3 > 0 AND id % 3000 DIV 500 = 3, 200, 503) AS status"
        )
        columns = [
            "id AS response_id",
            f"{timestamp_expr} AS fetched_at",
            f"{identifier_expr} AS identifier",
            status_expr,
        ]
    return conform_to_schema(
        events.selectExpr(*columns), StructType.fromDDL(INPUT_SCHEMAS[table]), {}
    )


@pytest.mark.parametrize("kind", [lookups.LookupHealth, lookups.FailureAlerts])
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("orgatlas.streaming.tables.COMPACT_EVERY", 8)
    pipeline, rows_read = kind(Store(spark)), []
    for day in range(7):
        with measured_work(spark, tmp_path / str(day)) as metrics:
            pipeline.commit_batch(
                pipeline.prepare(generate_daily_events(spark, RESPONSES, day)), day
            )
        rows_read.append(metrics["rows_read"])
    # Spark occasionally rescans the current batch's day, regardless of history size.
    assert (
        0 < min(rows_read[-3:]) <= rows_read[1]
        and max(rows_read) <= rows_read[1] + 6_000
    )
    if kind is lookups.FailureAlerts:
        assert pipeline.store.read(kind.open_runs).count() == 500
        assert pipeline.result().where("n_failures = 42").count() == 167


@pytest.mark.parametrize("broadcast_rows", [10**6, 1])
def test_only_identifiers_with_failures_are_sorted(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("orgatlas.operators.joins.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows, raising=False)
    original_failure_runs = lookups.failure_runs
    sorted_identifiers = []

    def spy_failure_runs(timeline):
        sorted_identifiers.append({row.identifier for row in timeline.collect()})
        return original_failure_runs(timeline)

    monkeypatch.setattr(lookups, "failure_runs", spy_failure_runs)
    # Synthetic lookups as (identifier, second, status). Each is delivered twice.
    successes = [(identifier, 0, 200) for identifier in range(100, 200)]
    failures = [
        (identifier, second, None)
        for identifier in (1, 2, 3, None)
        for second in (10, 20, 30)
    ]
    batches = [
        [*successes, *failures, (2, 40, 200), (4, 40, 404)],
        [
            *successes,
            (1, 50, 200),
            (2, 25, 200),
            (4, 10, 429),
            (4, 20, 500),
            (4, 30, 503),
        ],
        successes,
        [],
    ]
    pipeline = lookups.FailureAlerts(Store(spark))
    for batch_id, rows in enumerate(batches):
        batch = spark.createDataFrame(
            [(1_000 * batch_id + index, *row) for index, row in enumerate(rows)] * 2,
            "response_id long, identifier long, second int, status int",
        ).selectExpr("*", "timestamp_seconds(second) AS fetched_at")
        pipeline.commit_batch(pipeline.prepare(batch), batch_id)
    alerts = pipeline.result().selectExpr(
        "identifier", "n_failures", "unix_seconds(closed_at)"
    )
    assert_rows_equal(alerts, [(1, 3, 50), (3, 3, None), (4, 3, 40)])
    assert sorted_identifiers == [{1, 2, 3}, {1, 2, 4}, set()]


def test_events_above_max_logged_key_are_shuffled_once(scattered, tmp_path):
    event_log = EventLog("events", ["id"], "at")
    store = Store(scattered)
    shuffle_bytes_per_row = []
    even_ids = scattered.range(500).selectExpr("2 * id AS id")
    late_ids = scattered.createDataFrame([(998,), (7,), (7,), (None,)], "id long")
    batches = [even_ids, scattered.range(1_000, 6_000).union(late_ids)]
    for batch_id, ids in enumerate(batches):
        events = ids.selectExpr(
            "id", "timestamp_seconds(0) AS at", "sha2(string(id), 512) AS text"
        )
        with measured_work(
            scattered, tmp_path / str(batch_id)
        ) as metrics, store.update() as txn:
            new_events = event_log.record(txn, events)
        shuffle_bytes_per_row.append(metrics["bytes_shuffled"] / ids.count())
    assert_rows_equal(
        new_events.rows.select("id"),
        [(id_,) for id_ in (7, None, *range(1_000, 6_000))],
    )
    assert shuffle_bytes_per_row[1] < 1.3 * shuffle_bytes_per_row[0]


@pytest.mark.parametrize(
    ("kind", "table"),
    [(lookups.DirectoryEnrichment, RESPONSES), (searches.IdentifierSearches, REQUESTS)],
)
def test_small_batch_avoids_full_scan_of_static_table(
    spark, tmp_path, monkeypatch, kind, table
):
    monkeypatch.setattr("orgatlas.streaming.static.ROWS_PER_SHELF", 1_000)
    static_df = spark.range(100_000_000, 100_030_000).toDF("identifier")
    static_df = conform_to_schema(
        static_df,
        StructType.fromDDL(f"{DIRECTORY_SCHEMA}, {FLAG} string"),
        {FLAG: "Nei"},
    )
    pipeline = kind(Store(spark), static_df)
    for day in range(2):
        batch = generate_daily_events(spark, table, day, n_events=2)
        with measured_work(spark, tmp_path / str(day)) as metrics:
            pipeline.commit_batch(pipeline.prepare(batch), day)
    assert 0 < metrics["rows_read"] < 2_500
