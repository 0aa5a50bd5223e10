"""Tests for WARC I/O using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from io import BytesIO
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orgatlas.llm.warc import catalogue_pages, read_archives, write_archives
from orgatlas.llm.warc_records import encode_record, scan_archive
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2025-01-01",
    }
    return encode_record(
        fields,
        generate_text(record_id, 60).encode() if block is None else block,
        compress,
    )


def read_archive_records(archive: bytes, limit: int = 1 << 20) -> list:
    return list(scan_archive(BytesIO(archive), limit))


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def listed(spark, folder):
    pages_df = catalogue_pages(read_archives(spark, str(folder)), f"{folder}-gaps")
    return pages_df.drop("url"), spark.read.parquet(f"{folder}-gaps")


def build_expected_entry(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "revisit" if refers_to else "response"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@example([True, False, True, False, False, False], 257, 700, b"WARC/1.0\r")
@given(
    st.lists(st.booleans(), min_size=6, max_size=6),
    st.integers(0, 2600),
    st.integers(0, 700),
    st.binary(max_size=30)
    | st.sampled_from([b"\x1f\x8b\x08", b"WARC/1.0\r\n", bytes(20_000)]),
)
def test_recovers_intact_records_and_reports_remaining_bytes_as_gaps(
    compress_flags, offset, n_deleted, inserted_bytes
):
    records = [record(i, compress) for i, compress in enumerate(compress_flags)]
    archive = b"".join(records)
    corrupted = archive[:offset] + inserted_bytes + archive[offset + n_deleted :]
    segments = read_archive_records(corrupted)
    end_offsets = list(accumulate(segment.length for segment in segments))
    assert [segment.offset for segment in segments] == [
        0,
        *end_offsets[:-1],
    ] and end_offsets[-1] == len(corrupted)
    recovered_blocks = {segment.record.block for segment in segments if segment.record}
    original_blocks = [generate_text(i, 60).encode() for i in range(6)]
    assert {
        block for block, raw in zip(original_blocks, records) if raw in corrupted
    } <= recovered_blocks


@pytest.mark.parametrize(
    ("broken", "problem"),
    [
        (record(1, False)[:-9] + b"?" + record(1, False)[-8:], "block digest mismatch"),
        (record(1, False)[:-30], "block does not end at its length"),
        (record(1, False)[:25], "malformed header"),
        (record(1, False).replace(b"WARC-Date", b"Other"), "required field missing"),
        (record(1, True)[:-8] + bytes(8), "corrupt gzip member"),
        (record(1, True, bytes(2 << 20)), "record too large"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_validation_error(broken, problem):
    first, gap, last = read_archive_records(record(0, True) + broken + record(2, False))
    assert (gap.offset, gap.length, gap.problem) == (first.length, len(broken), problem)
    assert last.record.fields["warc-record-id"] == "<urn:x:2>"


def test_reads_third_party_warc_variants():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    legacy_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Date: 2009\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % digest
    )
    nested = record(3, False) + record(4, True)
    segments = read_archive_records(
        gzip.compress(legacy_record * 2) + record(2, False, nested)
    )
    assert [segment.record.payload for segment in segments] == [b"abc", b"abc", nested]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisit_records_and_edge_cases(scattered, tmp_path, compress):
    duplicate_html = "ø" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 400_000)
    embedded_warc = "\r\n\r\n" + record(0, False).decode()
    rows = [
        (i, "http://a.example/", duplicate_html)
        for i in (7, 3, 3, 9, None, *range(100, 200))
    ]
    rows += [
        (10, None, short_html),
        (11, "", short_html),
        (12, "bad\r\nurl ø", None),
        (13, "u" * 90_000, ""),
    ]
    rows += [(14, "u", long_html), (15, "u", embedded_warc), (None, None, "alone" * 30)]
    folder = tmp_path / "my archives %20"
    files_df = write_archives(
        create_pages_df(scattered, rows),
        str(folder),
        file_bytes=3000,
        compress=compress,
    )
    assert sum(row.n_records for row in files_df.collect()) == len(rows)
    assert files_df.count() == len(list(folder.iterdir())) > 8
    pages_df, gaps_df = listed(scattered, folder)
    assert_rows_equal(
        pages_df,
        [
            build_expected_entry(
                i, html, 3 if html == duplicate_html and i != 3 else None
            )
            for i, _, html in rows
        ],
    )
    assert gaps_df.count() == 0


def test_skips_only_the_corrupt_record_in_a_file(spark, tmp_path):
    rows = [(i, "u", generate_text(i, 50)) for i in range(1, 6)] + [
        (6, "u", generate_text(1, 50))
    ]
    write_archives(create_pages_df(spark, rows).coalesce(1), str(tmp_path / "warc"))
    (path,) = (tmp_path / "warc").iterdir()
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 6
    first_length = read_archive_records(path.read_bytes())[0].length
    path.write_bytes(path.read_bytes()[:100] + bytes(5) + path.read_bytes()[105:])
    (tmp_path / "warc" / "lost-task.warc.gz.open").write_bytes(b"never finished")
    pages_df, gaps_df = listed(spark, tmp_path / "warc")
    orphan_revisit = (6, None, None, "revisit", None)
    assert_rows_equal(
        pages_df,
        [*(build_expected_entry(i, html) for i, _, html in rows[1:5]), orphan_revisit],
    )
    assert [gap[1:] for gap in collect_sorted_rows(gaps_df)] == [
        (0, first_length, "corrupt gzip member")
    ]


def test_handles_empty_input_and_rejects_existing_output_directory(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "warc"))
    assert [df.count() for df in listed(spark, tmp_path / "warc")] == [0, 0]
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), str(tmp_path / "warc"))


@pytest.mark.parametrize("split_bytes", [97, 1_500])
def test_split_reads_match_sequential_scan(spark, tmp_path, split_bytes):
    nested = record(50, False, b"".join(record(i, i % 2 == 0) for i in range(40, 46)))
    records = [record(i, i % 3 == 0) for i in range(12)]
    archive = b"".join(
        [
            b"junk",
            *records[:4],
            nested,
            records[4][:-60],
            bytes(900),
            *records[5:],
            b"WARC",
        ]
    )
    (tmp_path / "large.warc").write_bytes(archive)
    segments_df = read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    expected = [
        (segment.offset, segment.length, segment.problem)
        for segment in read_archive_records(archive)
    ]
    assert_rows_equal(segments_df.select("offset", "length", "problem"), expected)
    assert len(expected) == 15 and segments_df.rdd.getNumPartitions() > 4
