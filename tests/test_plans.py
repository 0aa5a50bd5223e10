"""Tests for physical plan properties that determine whether the jobs scale to large datasets."""

import re

import pytest

from orgatlas.jobs import outreach, report, steps
from orgatlas.operators import sampling
from orgatlas.operators.joins import bloom_filter_by_keys
from orgatlas.plans import addresses, directory, lookups, quality
from orgatlas.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    measured_work,
    get_physical_plan,
    collect_sorted_rows,
)


def get_scanned_columns(df) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def test_lookup_rejects_prunes_unused_columns(spark, folders):
    scanned_columns = get_scanned_columns(
        report.lookup_rejects(spark, folders["sample"])
    )
    assert "status" in scanned_columns and not scanned_columns & {
        "body",
        "provider",
        "elapsed_ms",
    }


def test_address_parsing_avoids_shuffles_and_python_udfs(spark, folders):
    responses = read_table(spark, folders["sample"], "register_responses")
    plan = get_physical_plan(addresses.extract_addresses(responses))
    assert "EqualTo(status,200)" in plan and not re.search(
        "Exchange|Python|Arrow", plan
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_responses_are_filtered_by_key_before_shuffle(
    scattered, folders, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    responses = read_table(scattered, folders["sample"], "register_responses")
    keys = steps.filter_flag(scattered, folders["sample"])
    result = lookups.answers_for(responses, keys)
    assert get_physical_plan(result).index("partial_max_by") < get_physical_plan(
        result
    ).index("BroadcastHashJoin")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        lookups.get_latest_responses(responses).join(keys, "identifier", "semi")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_by_keys(
        spark.range(400_000), spark.range(0, 400_000, 4), "id"
    )
    assert (
        filtered_df.where("id % 4 = 0").count() == 100_000
        and filtered_df.count() < 100_500
    )


def test_column_profile_avoids_shuffling_all_bodies_or_timestamps(scattered, tmp_path):
    # Synthetic responses with large extra fields and pseudorandom timestamps; 20 are duplicated.
    responses = (
        scattered.range(20_020)
        .selectExpr("id % 20000 AS id")
        .selectExpr(
            "id AS response_id",
            "timestamp_micros(pmod(xxhash64(id), 1000000000000000)) AS fetched_at",
            "200 AS status",
            "concat('number\\n', id, ';', sha2(string(id), 512)) AS body",
        )
    )
    with measured_work(scattered, tmp_path / "work") as metrics:
        profile = quality.profile_columns(responses).collect()
    assert [(row.n_documents, row.n_distinct) for row in profile] == [(20_000, 20_000)]
    assert metrics["bytes_shuffled"] < 25 * 20_000


def test_column_profile_handles_malformed_and_duplicate_responses(scattered):
    # Synthetic responses as (id, second, status, body); response 5 is intentionally truncated.
    rows = [
        (1, 10, 200, "a;b;a\nx;NA;y\nxyz"),
        (1, 10, 200, "a;b;a\nx;NA;y\nxyz"),
        (2, 20, 200, "a\nx"),
        (2, 90, 200, "later\nx"),
        (2, 5, 500, "failed\nx"),
        (None, 30, 200, "b"),
        (None, 40, 200, "later\nx"),
        (3, None, 200, "c\n z"),
        (4, 50, 200, None),
        (5, 60, 200, 'a\n"cut'),
        (6, 70, 200, ""),
    ]
    responses = scattered.createDataFrame(
        rows, "response_id long, second int, status int, body string"
    ).selectExpr("*", "timestamp_seconds(second) AS fetched_at")
    profile = quality.profile_columns(responses)
    epoch_columns = {
        name: profile[name].cast("bigint") for name in ("first_seen", "last_seen")
    }
    assert_rows_equal(
        profile.withColumns(epoch_columns),
        [
            ("a", 2, 10, 20, 3, 0, 2, 3),
            ("b", 2, 10, 30, 2, 2, 0, None),
        ],
    )
    assert quality.profile_columns(responses.where("status = 404")).isEmpty()


def test_large_sample_selects_same_rows_across_multiple_partitions(
    scattered, monkeypatch
):
    baseline_sample = sampling.draw(scattered.range(1_000), "id", 900)
    monkeypatch.setattr(sampling, "MAX_GATHERED_DRAW", 10)
    distributed_sample = sampling.draw(scattered.range(1_000), "id", 900)
    assert (
        collect_sorted_rows(distributed_sample) == collect_sorted_rows(baseline_sample)
        and get_max_partition_fraction(distributed_sample) < 0.5
    )


def test_top_employers_are_limited_before_shuffle(scattered, folders):
    plan = get_physical_plan(
        outreach.top_employers_per_county(scattered, folders["sample"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_directory_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    participants = session.range(100).selectExpr(
        "id AS identifier", "string(id) AS name"
    )
    skewed_addresses = session.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 100, 0) AS identifier", "md5(string(id)) AS adresse"
    )
    assert (
        get_max_partition_fraction(
            directory.join_participant_names(participants, skewed_addresses)
        )
        < 0.3
    )


def test_sort_by_key_puts_null_identifiers_last(scattered, folders):
    keys = [
        row.identifier
        for row in steps.sort_by_key(scattered, folders["awkward"]).collect()
    ]
    assert keys[-1] is None and keys == sorted(
        keys, key=lambda key: (key is None, key or 0)
    )
