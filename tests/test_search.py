import re

import pytest
from pyspark.sql import functions as F

from orgatlas.jobs.steps import join_directory, search_identifier, search_postnummer
from orgatlas.operators import pattern_join
from orgatlas.plans.search import (
    FILTERS,
    RejectedSearchError,
    count_matches,
    parse_search_filters,
    run_searches,
    search,
    aggregate_by_scope,
)
from orgatlas.schemas import DIRECTORY_SCHEMA
from orgatlas.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    measured_work,
    get_physical_plan,
    collect_sorted_rows,
)

ROWS = [
    (100000001, "FJORD BYGG AS", "Kaia 1", 250, "OSLO", "NO", "Norge"),
    (100000002, "name", "a\\b", 6800, "FØRDE", "NO", "Norge"),
    (100000003, None, 'Bygg "A"\nTorget 2', 250, "LUND", "SE", "Sverige"),
]


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame(ROWS, DIRECTORY_SCHEMA)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, [1, 2, 3]),
        ({"name": "", "postnummer": None}, [1, 2, 3]),
        ({"postnummer": "0250"}, [1, 3]),
        ({"postnummer": "00250", "identifier": "10000000"}, [1, 2, 3]),
        ({"identifier": "100000002"}, [2]),
        ({"name": "%"}, [1, 2]),
        ({"name": "name"}, [2]),
        # A simulated SQL injection attempt is treated as a pattern and matches nothing.
        ({"name": '" OR "a"="a'}, []),
        ({"adresse": "A\\B"}, [2]),
        ({"adresse": '%"_torget%'}, [3]),
        ({"poststed": "førde"}, []),
        ({"postnummer": "250", "land": "n%", "landkode": "no"}, [1]),
    ],
)
def test_search_returns_matching_rows(directory, arguments, expected):
    matches = search(directory, **arguments).collect()
    assert sorted(row.identifier % 10 for row in matches) == expected


@pytest.mark.parametrize(
    "arguments", [{"postnummer": "1=1"}, {"identifier": "-10000001"}]
)
def test_invalid_numeric_filter_is_rejected(directory, arguments):
    with pytest.raises(RejectedSearchError):
        search(directory, **arguments)


def test_unknown_filter_raises_type_error(directory):
    with pytest.raises(TypeError):
        search(directory, town="oslo")


def test_identifier_filter_is_pushed_down_to_both_scans(spark, folders):
    plan = get_physical_plan(
        search(join_directory(spark, folders["sample"]), identifier="314159268")
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("EqualTo(identifier" in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "column", "n_scans"),
    [(search_identifier, "identifier", 2), (search_postnummer, "postnummer", 1)],
)
def test_saved_search_numeric_filters_are_pushed_down(
    spark, folders, job, column, n_scans
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    matches = job(session, folders["sample"])
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(matches)
    )
    values = {row[column] for row in matches.collect()}
    has_all_filters = [
        all(f"EqualTo({column},{value})" in scan for value in values)
        for scan in pushed_filters
    ]
    assert values and sum(has_all_filters) == n_scans


def test_wildcard_only_matches_are_counted_by_string_length(spark):
    directory_df = spark.range(5_000).selectExpr(
        "id AS identifier",
        "nullif(string(id), '7') AS name",
        "md5(string(id)) AS adresse",
        "id AS postnummer",
        "string(id) AS poststed",
        "'NO' AS landkode",
        "'Norge' AS land",
    )
    patterns = [
        (1, "%", ""),
        (2, "__", ""),
        (3, "%___", ""),
        (4, "", "%"),
        (5, "_", "_%"),
    ]
    requests = spark.createDataFrame(
        patterns, "request_id long, name string, adresse string"
    )
    unused_filters = ("identifier", "postnummer", "poststed", "land", "landkode")
    requests = requests.withColumns(dict.fromkeys(unused_filters, F.lit("")))
    assert_rows_equal(
        count_matches(requests, directory_df).drop("rejected"),
        [(1, 4_999, 0), (2, 90, 10), (3, 4_900, 100), (4, 5_000, 0), (5, 9, 0)],
    )
    assert (
        aggregate_by_scope(parse_search_filters(requests), directory_df)[1].count()
        == 11
    )


def add_missing_filter_columns(requests):
    missing_columns = (name for name in FILTERS if name not in requests.columns)
    return requests.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )


def test_count_matches_does_not_shuffle_candidate_pairs(scattered, tmp_path):
    # All 300 searches and all 3,000 rows share the same anchor (the first 16 characters).
    directory_df = scattered.range(3_000).selectExpr(
        "id AS identifier",
        "concat('Fjord Bygg og Anlegg ', id % 300, '.', id) AS name",
        "'Kaia 1' AS adresse",
        "250L AS postnummer",
        "'OSLO' AS poststed",
        "'NO' AS landkode",
        "'Norge' AS land",
    )
    requests = scattered.range(300).selectExpr(
        "id AS request_id", "concat('fjord bygg og anlegg ', id, '.%') AS name"
    )
    with measured_work(scattered, tmp_path / "work") as metrics:
        counts = count_matches(add_missing_filter_columns(requests), directory_df)
        assert_rows_equal(
            counts, [(request_id, False, 10, request_id) for request_id in range(300)]
        )
    assert metrics["bytes_shuffled"] < 300 * 3_000


def test_count_matches_handles_edge_cases_and_skewed_requests(scattered):
    directory_df = scattered.createDataFrame([*ROWS, ROWS[0]], DIRECTORY_SCHEMA)
    edge_case_requests = [
        (-1, None, None),
        (-1, None, None),
        (-2, "", ""),
        (-3, "nobody", None),
        (-3, "NAME", None),
        (-4, "%", "x"),
        (None, None, "250"),
    ]
    skewed_requests = [(request_id, "%", None) for request_id in range(2_000)]
    requests = add_missing_filter_columns(
        scattered.createDataFrame(
            edge_case_requests + skewed_requests,
            "request_id long, name string, postnummer string",
        )
    )
    counts = count_matches(requests, directory_df)
    assert_rows_equal(
        counts,
        [
            (-1, False, 4, 100000001),
            (-2, False, 4, 100000001),
            (-3, False, 0, None),
            (-3, False, 1, 100000002),
            (-4, True, None, None),
            (None, False, 3, 100000001),
            *((request_id, False, 3, 100000001) for request_id in range(2_000)),
        ],
    )
    assert get_max_partition_fraction(counts) < 0.5


@pytest.mark.parametrize(
    ("data_set", "limit"), [("sample", 10**6), ("sample", 20), ("awkward", 10**6)]
)
def test_join_based_search_matches_inline_search(
    spark, folders, monkeypatch, data_set, limit
):
    monkeypatch.setattr(pattern_join, "ROWS_PER_LANE", 3)
    monkeypatch.setattr(pattern_join, "BROADCAST_ROWS", limit)
    searches = read_table(spark, folders[data_set], "saved_searches")
    directory_df = join_directory(spark, folders[data_set])
    join_result = run_searches(searches, directory_df, max_inline=0)
    assert collect_sorted_rows(join_result) == collect_sorted_rows(
        run_searches(searches, directory_df)
    )
