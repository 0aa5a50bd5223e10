"""Validate exported files using Python's standard library CSV, JSON and XML parsers."""

import csv
import json
from collections import Counter
from hashlib import md5
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from orgatlas.jobs import exports as jobs
from orgatlas.jobs.ingest import feed_dedup_sorted
from orgatlas.jobs.relations import name_word_index
from orgatlas.jobs.search import search_response_export
from orgatlas.jobs.sql import prepend_views
from orgatlas.pipelines import publishing
from orgatlas.schemas import DIRECTORY_COLUMNS
from orgatlas.sources import exports
from orgatlas.sources.store import WriteVerificationError, Store
from tests.support import csv_rows, list_part_files, run_sql

EXPORT_ORDER_BY = "ORDER BY identifier, adresse, postnummer, poststed, landkode, land"


@pytest.fixture
def exported(scattered, folders, tmp_path):
    """Provide a helper that runs a job on the edge-case tables and returns an export's folder."""

    def run_job(job, export_name: str) -> Path:
        job(scattered, folders["awkward"], str(tmp_path))
        return Path(
            Store(scattered, str(tmp_path)).snapshot().export_folder(export_name)
        )

    return run_job


@pytest.fixture
def select(folders):
    """Provide a helper that runs SQL on the edge-case tables and returns tuples of strings."""

    def run_query(query: str, null_value: str = "") -> list[tuple]:
        rows = run_sql(prepend_views(query), folders["awkward"]).to_pylist()
        return [
            tuple(null_value if v is None else str(v) for v in row.values())
            for row in rows
        ]

    return run_query


def html_rows(folder: Path) -> list[tuple]:
    markup = b"".join(path.read_bytes() for path in list_part_files(folder)).replace(
        b"\r", b"&#13;"
    )
    table = ElementTree.fromstring(markup)
    assert [cell.text for cell in table.findall("thead/tr/th")] == [
        None,
        *DIRECTORY_COLUMNS,
    ]
    rows = table.findall("tbody/tr")
    assert [int(row.find("th").text) for row in rows] == list(range(len(rows)))
    return [tuple(cell.text or "" for cell in row.findall("td")) for row in rows]


def json_rows(folder: Path) -> list[tuple]:
    lines = [
        line
        for path in list_part_files(folder)
        for line in path.read_bytes().split(b"\n")
    ]
    records = [json.loads(line) for line in lines if line]
    assert all(tuple(record) == DIRECTORY_COLUMNS for record in records)
    return [tuple(map(str, record.values())) for record in records]


def test_csv_export_is_sorted_and_overwritten_on_rerun(exported, select, monkeypatch):
    monkeypatch.setattr(exports, "MAX_RECORDS_PER_FILE", 3)
    for _ in range(2):
        folder = exported(jobs.directory_export_csv, "directory_csv")
        assert csv_rows(folder) == select(f"SELECT * FROM directory {EXPORT_ORDER_BY}")
    assert len(list_part_files(folder)) > 5


def test_csv_is_not_published_if_verification_fails(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        exports.encoders.CSV_OPTIONS, "ignoreTrailingWhiteSpace", "true"
    )
    with pytest.raises(WriteVerificationError):
        jobs.directory_export_csv(spark, folders["awkward"], str(tmp_path))
    assert "directory_csv" not in Store(spark, str(tmp_path)).snapshot()


def test_json_export_matches_directory(exported, select):
    folder = exported(jobs.directory_export_json, "directory_json")
    assert sorted(json_rows(folder)) == sorted(
        select("SELECT * FROM directory", null_value="None")
    )


def test_html_fragments_form_one_table(exported, select):
    folder = exported(jobs.directory_export_html, "directory_html")
    assert html_rows(folder) == select(
        f"SELECT * FROM directory {EXPORT_ORDER_BY}", null_value="None"
    )


def test_search_export_is_partitioned_by_format_and_search_id(exported, select):
    root = exported(search_response_export, publishing.SEARCH_RESULTS_EXPORT)
    search_dirs = {
        path.name.removeprefix("search_id="): path
        for path in root.glob("*/search_id=*")
    }
    accepted = select(
        "SELECT id FROM active_filters WHERE source = 'saved' AND NOT rejected"
    )
    assert sorted(search_dirs) == sorted(search_id for (search_id,) in accepted)

    readers = {
        "format=csv": csv_rows,
        "format=json": json_rows,
        "format=html": html_rows,
    }
    base_query = "SELECT * EXCLUDE (source) FROM search_matches WHERE source = 'saved'"
    query = f"{base_query} {EXPORT_ORDER_BY}"
    for partition, reader in readers.items():
        matches = select(query, null_value="" if reader is csv_rows else "None")
        results = {
            key: reader(folder)
            for key, folder in search_dirs.items()
            if folder.parent.name == partition
        }
        assert results == {
            key: [row[1:] for row in matches if row[0] == key] for key in results
        }
        assert any(results.values()) and not all(results.values())


def test_applying_delta_yields_refreshed_directory(
    spark, exported, select, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "COPIES_PER_BLOCK", 2)
    added_dir = exported(jobs.directory_delta_export, publishing.ADDED_EXPORT)
    withdrawn_dir = Path(
        Store(spark, str(tmp_path))
        .snapshot()
        .export_folder(publishing.WITHDRAWN_EXPORT)
    )
    row_counts = Counter(select("SELECT * FROM directory") + csv_rows(added_dir))
    row_counts.subtract(csv_rows(withdrawn_dir))
    assert row_counts == Counter(select("SELECT * FROM refreshed_directory"))


def test_labels_are_partitioned_by_country_and_sorted(exported):
    root = exported(jobs.mailing_batches, publishing.LABELS_EXPORT)
    for partition, code in {
        "NO": "NO",
        "SE": "SE",
        f"no-{md5(b'no').hexdigest()}": "no",
    }.items():
        positions = []
        for path in list_part_files(root / f"country={partition}"):
            with path.open(newline="", encoding="utf-8") as file:
                positions += [
                    (row["landkode"], int(row["place"])) for row in csv.DictReader(file)
                ]
        assert positions and positions == [
            (code, index + 1) for index in range(len(positions))
        ]


def test_country_partition_names_do_not_collide(spark, tmp_path):
    codes = [
        "NO",
        "no",
        "No",
        "NO ",
        "SWE",
        "DNK",
        "",
        "../x",
        "Å",
        "Ø",
        "X" * 500,
        "X" * 501,
    ]
    labels_df = spark.createDataFrame(
        [(code, 1, 1) for code in codes], ["landkode", "batch_no", "place"]
    )
    store = Store(spark, str(tmp_path))
    publishing.publish_labels(store, labels_df)
    root = Path(store.snapshot().export_folder(publishing.LABELS_EXPORT))
    assert len({folder.name.lower() for folder in root.glob("country=*")}) == len(codes)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (feed_dedup_sorted, "participant_list", "position"),
        (name_word_index, "name_words", "word"),
    ],
)
def test_tables_are_sorted_across_part_files(exported, job, table, column):
    part_files = list_part_files(exported(job, table))
    values = [
        value
        for path in part_files
        for value in pq.read_table(path)[column].to_pylist()
    ]
    assert len(part_files) > 1 and values == sorted(values)
