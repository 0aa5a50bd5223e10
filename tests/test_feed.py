"""Test that landed files parse identically regardless of size, in batch and streaming reads.

The files are synthetic, and many are intentionally corrupted.
"""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import Dialect
from orgatlas.operators.documents import parse_documents
from orgatlas.plans.participants import deduplicate_valid_records, validate_feed_records
from orgatlas.sources.feed import land_files, read_files, stream_lines
from orgatlas.sources.pieces import CHUNK_BYTES
from orgatlas.sources.store import Store
from orgatlas.streaming.participants import FeedIngest
from orgatlas.streaming.replay import FeedLandingZone, replay
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    measured_work,
    collect_sorted_rows,
)
from tests.test_documents import BOM, build_expected_records, generate_short_documents

HEADER = "identifier;name;EHF_CREDITNOTE_2_0\n"


def create_small_split_session(spark, split_bytes: int, lines_per_batch: int = 10_000):
    """Create a session that splits even small files and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.files.maxPartitionNum", 12)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["whole", "cut"])
def session(request, spark):
    return (
        spark
        if request.param == "whole"
        else create_small_split_session(spark, split_bytes=17)
    )


@pytest.mark.parametrize(
    ("split_bytes", "piece_bytes"), [(10**8, CHUNK_BYTES), (250, 1)]
)
def test_landed_files_match_source_records(spark, tmp_path, split_bytes, piece_bytes):
    rows = [
        (file_id, content)
        for file_id, _, content in generate_edge_case_tables(seed=2)["feed_files"]
    ]
    rows += [(500, "identifier\r\n1\r"), (501, BOM + "identifier\r\n1\r"), (-502, "")]
    files_df = spark.createDataFrame(rows, "file_id bigint, content string")
    land_files(files_df, folder := str(tmp_path / "landing zone"))
    landed_df = read_files(
        create_small_split_session(spark, split_bytes, 3),
        folder,
        piece_bytes=piece_bytes,
    )
    assert_rows_equal(
        validate_feed_records(landed_df).drop("file"),
        collect_sorted_rows(validate_feed_records(files_df).drop("file")),
    )


def test_land_files_writes_exactly_one_file_per_row(spark, tmp_path):
    rows = [(1, b"a"), (1, b"b"), (2, None), (-3, b"\xff"), (None, b"c")]
    files_df = spark.createDataFrame(rows, "file_id long, content binary")
    folder = tmp_path / "a %20"
    for _ in range(2):
        land_files(files_df, str(folder))
    assert all(path.is_file() for path in folder.iterdir())
    expected = [(content or b"") + b"\r\n" for _, content in rows] * 2
    assert sorted(path.read_bytes() for path in folder.iterdir()) == sorted(expected)
    assert_rows_equal(
        read_files(spark, str(folder)).select("file_id"), [row[:1] for row in rows] * 2
    )


def test_land_files_supports_hadoop_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.feed.link./in", tmp_path.as_uri()
    )
    files_df = spark.createDataFrame(
        [(7, f"{HEADER}1;A;Ja")], "file_id long, content string"
    )
    land_files(files_df, folder := "viewfs://feed/in/landing")
    records_df = validate_feed_records(read_files(spark, folder))
    assert_rows_equal(
        records_df.select("file_id", "file", "name"), [(7, "file_id=7", "A")]
    )


@pytest.mark.parametrize("lines_per_piece", [1, 70])
def test_chunked_parsing_matches_whole_file_parsing(spark, tmp_path, lines_per_piece):
    rng = random.Random(3)
    records = ['1;"x\n\ny"', "2;b", '"3";"""q"";\r\n"', "", '4;"\n"\r', "\r"]
    long_text = "a;b\n" + "\n".join(rng.choices(records, k=3_000))
    texts = [
        long_text,
        BOM + long_text,
        long_text + '\n5;"',
        long_text.replace("2;b", '2;b"', 2),
    ]
    texts += ['\n\n"x\n\ny";a\n1;2\n3;4', BOM + BOM + "a;b\n1;2", BOM + "a\r\n1\r"]
    texts += [
        text for text in rng.sample(generate_short_documents(4), 150) if text != BOM
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode() or b"\n")

    chunks_df = read_files(
        create_small_split_session(spark, 4096, lines_per_piece),
        str(tmp_path),
        piece_bytes=1,
    )
    parsed_df = parse_documents(chunks_df, "content", ["a", "b"], diagnose=True)
    actual_df = parsed_df.where("record_no > 0 OR NOT readable").selectExpr(
        "file_id", "records_before + record_no", *parsed_df.columns[-4:]
    )
    expected = [
        row
        for file in enumerate(texts)
        for row in build_expected_records(*file, ["a", "b"])
    ]
    assert_rows_equal(actual_df, [row for row in expected if row[1] > 0 or not row[4]])
    assert chunks_df.agg(F.max(F.length("content"))).first()[0] < 2_000


def test_file_naming_ordering_and_compression_are_handled_consistently(
    session, tmp_path
):
    """Adjacent files in this order share an identifier; deduplication must keep the earlier row."""
    names = [
        "a/z.csv",
        "feed a.csv",
        "feed+b%20.csv",
        "part-00000.csv",
        "part-00001.csv",
        "participants[1].csv",
        "2.csv",
        "9.csv.gz",
        "10.csv",
    ]
    folder = tmp_path / "down load [1]"
    (folder / "a").mkdir(parents=True)
    for index, name in enumerate(names):
        content = f'{HEADER}{index};"{name}";Ja\n{index + 1};"{name}";Ja\n'.encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = list(enumerate([names[0], *names]))

    records_df = validate_feed_records(read_files(session, str(folder)))
    assert records_df.where("name != file").isEmpty()
    assert_rows_equal(
        deduplicate_valid_records(records_df).select("identifier", "name"), expected
    )
    assert (
        validate_feed_records(read_files(session, str(folder / names[5]))).first().file
        == names[5]
    )
    pipeline = FeedIngest(Store(session))
    pipeline.catch_up(stream_lines(session, str(folder)))
    assert_rows_equal(pipeline.result().select("identifier", "name"), expected)


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16LE", "UTF-16BE"])
def test_files_are_decoded_without_replacement_characters(session, tmp_path, encoding):
    text = f'{HEADER}1;"FØRDE\nBLÅBÆR";Nei\n2;Ås;Ja'.replace(";", "\t")
    (tmp_path / "1.csv").write_bytes((BOM + text).encode(encoding, "ignore"))

    def read_with_dialect(dialect: Dialect):
        records_df = validate_feed_records(
            read_files(session, str(tmp_path), dialect), dialect
        )
        return records_df.select("identifier", "name", "problem")

    assert_rows_equal(
        read_with_dialect(Dialect(encoding, "\t")),
        [(1, "FØRDE\nBLÅBÆR", None), (2, "Ås", None)],
    )
    assert_rows_equal(
        read_with_dialect(Dialect("UTF-8", "\t")), [(None, None, "undecodable")]
    )


def create_small_files_df(spark, n_files: int):
    content = F.concat(F.lit(HEADER), "id", F.lit(";A;Ja")).alias("content")
    return spark.range(n_files).select(F.col("id").alias("file_id"), content)


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    land_files(create_small_files_df(spark, 150 * cores), str(tmp_path))
    documents_df = read_files(spark, str(tmp_path))
    assert documents_df.rdd.getNumPartitions() <= 2 * cores
    assert (
        validate_feed_records(documents_df).where("identifier = file_id").count()
        == 150 * cores
    )


def test_streaming_small_files_uses_far_fewer_tasks_than_files(spark, tmp_path):
    n_files = 200 * spark.sparkContext.defaultParallelism
    with measured_work(spark, tmp_path / "log") as metrics:
        result_df = replay(
            FeedIngest(Store(spark)),
            FeedLandingZone(create_small_files_df(spark, n_files), "file_id"),
        )
    assert metrics["tasks"] < n_files / 3
    assert result_df.where("identifier = file_id AND n_records = 1").count() == n_files


def test_large_file_is_split_across_tasks_and_shuffled_at_most_once(spark, tmp_path):
    rng = random.Random(4)
    n_records = 70_000
    path = tmp_path / "participants[1].csv"
    with path.open("w") as file:
        file.write(HEADER)
        for identifier in range(1, n_records + 1):
            file.write(f'{identifier};"{rng.randbytes(490).hex()}\nAS";Nei\n')
    assert path.stat().st_size > 64 << 20

    with measured_work(spark, tmp_path / "log") as metrics:
        records_df = validate_feed_records(
            read_files(create_small_split_session(spark, 4 << 20), str(path))
        )
        valid_df = records_df.where("identifier = record_no AND length(name) = 983")
        assert valid_df.count() == n_records
    assert metrics["bytes_shuffled"] < 1.05 * path.stat().st_size
    assert get_max_partition_fraction(valid_df.select("identifier")) < 0.5
