import re
from functools import partial
from pathlib import Path

import pytest

from orgatlas import cli
from orgatlas.catalog import get_all_jobs
from orgatlas.pipelines.refresh import (
    ADDRESSES_TABLE,
    FEED_QUARANTINE_TABLE,
    PARTICIPANTS_TABLE,
)
from orgatlas.plans.addresses import ADDRESS_HEADERS
from orgatlas.sources.register import RegisterClient, Transport
from orgatlas.sources.store import Store
from tests.support import assert_rows_equal, csv_rows

FEED_CSV = (
    b'"identifier";"name";"EHF_CREDITNOTE_2_0"\n1;A AS;Nei\n2;B AS;Ja\n3;C DA;Nei\n'
)


def test_lists_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(get_all_jobs())


def test_run_saves_job_result(spark, folders, tmp_path):
    command = ["run", "capability_flag_counts", "--data", folders["sample"]]
    assert cli.main([*command, "--save", str(tmp_path / "counts")]) == 0
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3
    assert cli.main([*command, "--store", str(tmp_path / "store")]) == 2


@pytest.fixture
def refresh(spark, tmp_path, monkeypatch):
    """Return a function that runs `refresh` on one file. The fake register returns 404 for ID 3."""
    header = ";".join(ADDRESS_HEADERS)
    locations = {4: "9000;WINDHOEK;NA;Namibia", 5: "SW1A;LONDON;GB;Storbritannia"}

    class FakeRegisterTransport(Transport):
        def get(self, request):
            identifier = request["identifier"]
            body = f"{header}\n{identifier};Kaia 1;{locations.get(identifier, '0250;OSLO;NO;Norge')}"
            return (404, None) if identifier == 3 else (200, body)

    def run_refresh(content: bytes, *options: str) -> int:
        (tmp_path / "download.csv").write_bytes(content)
        return cli.main(
            [
                "refresh",
                *(
                    "--feed",
                    str(tmp_path / "download.csv"),
                    "--store",
                    str(tmp_path / "store"),
                ),
                *("--url", "https://register.example/{identifier}.csv", *options),
            ]
        )

    monkeypatch.setattr(
        cli,
        "RegisterClient",
        partial(RegisterClient, transport=FakeRegisterTransport()),
    )
    return run_refresh


def test_refresh_and_search_end_to_end(refresh, tmp_path, capsys):
    assert refresh(FEED_CSV) == 0
    stdout = capsys.readouterr().out
    assert "1 lookups succeeded, 1 failed" in stdout
    assert "1 addresses stored and read back" in stdout and "1 rows exported" in stdout

    search_command = ["search", "--store", str(tmp_path / "store"), "--name", "% as"]
    assert (
        cli.main(
            [*search_command, "--encoding", "CSV", "--save", str(tmp_path / "answer")]
        )
        == 0
    )
    assert csv_rows(tmp_path / "answer") == [
        ("1", "A AS", "Kaia 1", "250", "OSLO", "NO", "Norge")
    ]
    assert cli.main([*search_command, "--postnummer", "abc"]) == 2
    assert cli.main([*search_command, "--encoding", "csv"]) == 2


def test_malformed_feed_preserves_existing_tables_unless_forced(
    spark, refresh, tmp_path, capsys
):
    store = Store(spark, str(tmp_path / "store"))
    malformed_csv = FEED_CSV + b'9;PIZZA 12" AS;Nei\n'
    assert refresh(FEED_CSV) == 0
    assert refresh(malformed_csv) == 1
    assert "download.csv (unreadable)" in capsys.readouterr().err
    assert refresh(b"<html>\nTry again later\n</html>") == 1
    quarantined_files_df = store.read(FEED_QUARANTINE_TABLE).where("record_no = 0")
    assert_rows_equal(
        quarantined_files_df.select("file", "problem"),
        [("download.csv", "lacks_column")],
    )
    assert refresh(b"") == 2
    assert (
        store.read(PARTICIPANTS_TABLE).count(),
        store.read(ADDRESSES_TABLE).count(),
    ) == (3, 1)
    assert (
        refresh(malformed_csv, "--force") == 0
        and store.read(PARTICIPANTS_TABLE).isEmpty()
    )


def test_csv_dialect_and_cleaning_options(spark, refresh, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    latin1_csv = "identifier|name|EHF_CREDITNOTE_2_0\n4|FØRDE|Nei\n5|-|Nei\n".encode(
        "latin-1"
    )
    dialect_options = ("--encoding", "latin-1", "--separator", "|")
    assert refresh(latin1_csv, "--separator", "|") == 1
    assert (
        refresh(latin1_csv, "--encoding", "utf-16")
        == refresh(latin1_csv, "--encoding", "runes")
        == 2
    )
    assert refresh(latin1_csv, *dialect_options, "--missing", "", "-") == 0
    assert_rows_equal(
        store.read(PARTICIPANTS_TABLE).select("name"), [("FØRDE",), (None,)]
    )
    assert_rows_equal(store.read(ADDRESSES_TABLE).select("landkode"), [("NA",)])
    with pytest.raises(Exception, match="not a number: SW1A"):
        refresh(latin1_csv, *dialect_options, "--strict")
