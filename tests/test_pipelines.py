"""Test the outputs that jobs persist to the store, including after interruptions and reruns."""

from datetime import date, datetime, timezone

import pytest

from orgatlas.jobs import ingest, maintenance, quality, report, search
from orgatlas.pipelines import archive, refresh
from orgatlas.pipelines.backfill import MONTHLY_REPORTS_TABLE
from orgatlas.pipelines.maintenance import ADDRESS_QUARANTINE_TABLE
from orgatlas.plans import participants
from orgatlas.plans.addresses import ADDRESS_HEADERS
from orgatlas.plans.directory import draw_until_quota
from orgatlas.schemas import FLAG, INPUT_SCHEMAS
from orgatlas.sources.store import WriteVerificationError, Store
from tests.support import assert_rows_equal, csv_rows, collect_sorted_rows, write_inputs

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


def response(requested_id: int, *records: str, status: int | None = 200) -> tuple:
    return (
        requested_id,
        requested_id,
        NOW,
        status,
        10,
        "\n".join([";".join(ADDRESS_HEADERS), *records]),
    )


def address(identifier: int, postcode: str = "0250") -> str:
    return f"{identifier};Kaia {identifier};{postcode};OSLO;NO;Norge"


def feed_file(file_id: int, *records: str) -> tuple:
    return file_id, NOW, "\n".join(["identifier;name;EHF_CREDITNOTE_2_0", *records])


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> str:
    """Write a synthetic feed with one truncated file, and register responses with one merger."""
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        {
            "feed_files": [
                feed_file(
                    2,
                    "1;Late;Ja",
                    "2;B;Nei",
                    "3;C;Nei",
                    "4;D;Nei",
                    "5;E;Nei",
                    "6;F;Nei",
                ),
                feed_file(1, "1;A;Nei", "2;B;Ja", "x;X;Nei", ";Nameless;Nei"),
                feed_file(0, '7;"G'),
            ],
            "register_responses": [
                response(1, address(1), address(1)),
                response(3, address(2)),
                response(4, address(4), status=404),
                response(6, address(6, "SW1A")),
            ],
        },
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_address_report_is_idempotent(spark, small, store):
    for _ in range(2):
        result_df = report.address_report(spark, small, store.root)
        snapshot = store.snapshot()
        assert_rows_equal(
            result_df.select("identifier", "name"), [(1, "A"), (1, "A"), (2, "B")]
        )
        assert_rows_equal(
            snapshot.read(refresh.PARTICIPANTS_TABLE).select("identifier", "sanitized"),
            [(1, "yes"), (2, "yes"), (3, "no"), (4, "no"), (5, "no"), (6, "no")],
        )
        assert snapshot.read(refresh.ADDRESSES_TABLE).count() == 3
        assert_rows_equal(
            snapshot.read(refresh.FAILED_LOOKUPS_TABLE).select("identifier", "reason"),
            [(4, "bad_status"), (5, "never_looked_up")],
        )
        assert_rows_equal(
            snapshot.read(refresh.FEED_QUARANTINE_TABLE).select(
                "file_id", "record_no", "problem"
            ),
            [
                (0, 0, "unreadable"),
                (1, 3, "bad_identifier"),
                (1, 4, "missing_identifier"),
            ],
        )
        exported_rows = csv_rows(snapshot.export_folder(refresh.REPORT_EXPORT))
        assert exported_rows == [
            tuple(map(str, row)) for row in collect_sorted_rows(result_df)
        ]
        assert exported_rows[2] == ("2", "B", "Kaia 2", "250", "OSLO", "NO", "Norge")


def test_guarded_refresh_rejects_only_corrupt_downloads(spark, small, tmp_path):
    assert_rows_equal(
        report.guarded_live_refresh(spark, small),
        [("strict", False, 1, 0, 0, 0, 0, 0), ("forced", True, 1, 3, 2, 6, 3, 3)],
    )
    valid_inputs = {
        "feed_files": [feed_file(1, "1;A;Nei")],
        "register_responses": [response(1, address(1))],
    }
    assert_rows_equal(
        report.guarded_live_refresh(spark, write_inputs(tmp_path, valid_inputs)),
        [(mode, True, 0, 1, 0, 1, 1, 1) for mode in ("strict", "forced")],
    )


def test_backfill_overwrites_only_the_requested_month(spark, folders, store):
    def get_partition_paths() -> set[str]:
        return set(store.snapshot().folders(MONTHLY_REPORTS_TABLE))

    february = [date(2025, 2, 1)]
    all_rows = collect_sorted_rows(
        report.report_backfill(spark, folders["sample"], store.root)
    )
    initial_paths = get_partition_paths()
    assert_rows_equal(
        report.report_backfill(spark, folders["sample"], store.root, february), all_rows
    )
    assert (
        len(initial_paths)
        == len(get_partition_paths())
        == len(initial_paths & get_partition_paths()) + 1
        > 2
    )
    assert store.superseded() == []
    remaining_df = report.report_backfill(spark, folders["empty"], store.root, february)
    assert_rows_equal(remaining_df, [row for row in all_rows if row[0] not in february])


def test_archive_deduplicates_bodies_and_is_idempotent(spark, folders, store):
    restored_df = maintenance.response_log_archive(
        spark, folders["awkward"], store.root
    )
    assert collect_sorted_rows(
        archive.archive_responses(store, restored_df)
    ) == collect_sorted_rows(restored_df)
    bodies_df = restored_df.select("body").dropna().distinct()
    assert collect_sorted_rows(
        store.read(archive.BODIES_TABLE).select("body")
    ) == collect_sorted_rows(bodies_df)
    day = restored_df.first().day
    assert_rows_equal(
        store.snapshot().read(archive.LOOKUPS_TABLE, [day]).select("day").distinct(),
        [(day,)],
    )


def test_archive_is_not_committed_if_verification_fails(
    spark, small, store, monkeypatch
):
    original_restore = archive.restore
    monkeypatch.setattr(
        archive,
        "restore",
        lambda snapshot: original_restore(snapshot).replace(404, 200),
    )
    with pytest.raises(WriteVerificationError):
        maintenance.response_log_archive(spark, small, store.root)
    assert store.snapshot().version == 0


def test_report_seeds_candidates_when_none_exist(spark, tmp_path):
    tables = {
        "feed_files": [
            feed_file(1, ";Nameless;Nei", *(f"{n};N;nei" for n in range(150)))
        ],
        "register_responses": [response(n, address(n)) for n in range(150)],
    }
    assert report.address_report(spark, write_inputs(tmp_path, tables)).count() == 100


def test_seeding_is_idempotent(spark):
    capable_df = spark.range(150).selectExpr("id AS identifier", f"'Ja' AS {FLAG}")
    seeded_df = participants.seed_flag_if_none(capable_df)
    reseeded_df = participants.seed_flag_if_none(seeded_df.drop("seeded"))
    assert seeded_df.where(f"seeded AND {FLAG} = 'Nei'").count() == 100
    assert collect_sorted_rows(reseeded_df) == [
        (*row[:2], False) for row in collect_sorted_rows(seeded_df)
    ]


def test_sampling_meets_quota_when_addresses_are_sparse(spark):
    keys_df = spark.range(3_000).toDF("identifier")
    rows = [response(n, address(n)) for n in range(0, 3_000, 500)]
    responses_df = spark.createDataFrame(rows, INPUT_SCHEMAS["register_responses"])
    sample = sorted(draw_until_quota(keys_df, responses_df, quota=4).collect())
    assert [row.draw_no for row in sample] == list(range(1, len(sample) + 1))
    assert (
        sample[-1].found and sample[-1].n_found == sum(row.found for row in sample) == 4
    )


def test_participant_load_quarantines_invalid_records(spark, small, store):
    results = [
        collect_sorted_rows(ingest.participant_load(spark, small, store.root))
        for _ in range(2)
    ]
    assert (
        results[0]
        == results[1]
        == collect_sorted_rows(store.read(refresh.PARTICIPANTS_TABLE))
    )
    assert_rows_equal(
        store.read(refresh.FEED_QUARANTINE_TABLE).select(
            "file_id", "record_no", "problem"
        ),
        [(0, 0, "unreadable"), (1, 3, "bad_identifier")],
    )
    quality.feed_file_validation(spark, small, store.root)
    assert_rows_equal(
        store.read("file_quarantine").select("content"), [feed_file(0, '7;"G')[2:]]
    )


def test_address_load_overwrites_table_and_quarantines_invalid_postcodes(
    spark, small, store
):
    assert ingest.address_load(spark, small, store.root).count() == 3
    quarantine_df = store.read(ADDRESS_QUARANTINE_TABLE)
    assert_rows_equal(
        quarantine_df.select("postnummer", "reason"), [("SW1A", "bad_postcode")]
    )
    assert ingest.address_load(spark, small, store.root).count() == 3
    assert store.read(refresh.ADDRESSES_TABLE).count() == 3
    quality.address_quarantine(spark, small, store.root)
    assert "SW1A" in store.read("discarded_records").first().raw_body


def test_rejected_searches_are_reported(spark, folders, store):
    search.directory_search(spark, folders["sample"], store.root)
    assert "abc" in [
        row.postnummer for row in store.read("rejected_searches").collect()
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.mark_sanitized, refresh.PARTICIPANTS_TABLE),
        (maintenance.participant_upsert, refresh.PARTICIPANTS_TABLE),
        (maintenance.address_upsert, refresh.ADDRESSES_TABLE),
        (maintenance.incremental_enrichment, refresh.ADDRESSES_TABLE),
    ],
)
def test_maintenance_jobs_are_idempotent(spark, folders, store, job, table):
    job(spark, folders["awkward"], store.root)
    first_run_df = store.read(table)
    job(spark, folders["awkward"], store.root)
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(first_run_df)
    assert "outcome" not in first_run_df.columns


def test_restart_between_append_and_marking_adds_no_duplicates(
    spark, folders, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(participants, "mark_sanitized", raise_interrupted)
        maintenance.incremental_enrichment(spark, folders["sample"], store.root)
    restarted_df = maintenance.incremental_enrichment(
        spark, folders["sample"], store.root
    )
    uninterrupted_df = maintenance.incremental_enrichment(spark, folders["sample"])
    assert collect_sorted_rows(restarted_df) == collect_sorted_rows(uninterrupted_df)
    assert restarted_df.where("appended").count() > 0
