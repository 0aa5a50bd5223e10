"""Test deduplication, sampling, joins and ordering against plain Python equivalents."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from orgatlas.operators import columns, joins
from orgatlas.operators.dedup import first_per_key, last_per_key
from orgatlas.operators.ordering import (
    DistributedWindow,
    next_non_null,
    with_row_number,
    previous_non_null,
    sort_balanced,
    sum_after,
    sum_before,
)
from orgatlas.operators.sampling import draw
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    collect_sorted_rows,
)


def test_handles_column_names_with_dots(spark):
    rows = [("x", None, 1), (None, "y", 2)]
    df = spark.createDataFrame(rows, "`a.b` string, `a.c` string, n int")
    complete_df = columns.drop_incomplete(columns.select_columns(df, ["n", "a.b"]))
    assert columns.remove_from_column_names(complete_df, "a.").columns == ["n", "b"]
    assert_rows_equal(complete_df, [(1, "x")])


def test_deduplication_keeps_one_full_row_per_key(spark):
    rows = [
        (1, 2, "b"),
        (1, 1, None),
        (None, 4, "d"),
        (None, 3, "c"),
        (2, 5, "e"),
        (2, 5, "e"),
    ]
    df = spark.createDataFrame(rows, "key int, line int, value string")
    deduped_df = first_per_key(df, ["key"], ["line"])
    assert_rows_equal(deduped_df, [(1, 1, None), (None, 3, "c"), (2, 5, "e")])
    assert_rows_equal(
        last_per_key(df, ["key"], ["line"]), [(1, 2, "b"), (None, 4, "d"), (2, 5, "e")]
    )
    assert_rows_equal(
        first_per_key(df.drop("line"), ["key"]), [(1, "b"), (None, "c"), (2, "e")]
    )
    assert collect_sorted_rows(
        first_per_key(deduped_df, ["key"], ["line"])
    ) == collect_sorted_rows(deduped_df)


@pytest.mark.parametrize(
    ("n_rows", "partitions"), [(0, 1), (40, 3), (500, 1), (500, 7)]
)
def test_sample_has_expected_size_and_ignores_partitioning(spark, n_rows, partitions):
    keys_by_hash = sorted(
        range(n_rows), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    sample_df = draw(spark.range(n_rows, numPartitions=partitions), "id", 125, seed=7)
    assert [row.id for row in sample_df.collect()] == keys_by_hash[:125]


@pytest.fixture(scope="module")
def skewed(scattered):
    """Return a skewed DataFrame in which 60% of rows have key 0."""
    return scattered.range(20_000).selectExpr("id", "if(id % 10 < 6, 0, id) AS key")


def test_salted_join_is_correct_and_balanced(scattered, skewed):
    right_df = scattered.range(0, 20_000, 3).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    joined_df = joins.salted_join(skewed, right_df, ["key"], ["id"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.35


def test_group_totals_are_correct_and_balanced(skewed):
    totals_df = joins.with_group_totals(
        skewed, ["key"], ["id"], size="n", least={"first": "id"}
    )
    expected_df = skewed.selectExpr(
        "id", "key AS first", "if(key = 0, 12000L, 1L) AS n"
    )
    assert collect_sorted_rows(
        totals_df.select("id", "first", "n")
    ) == collect_sorted_rows(expected_df)
    assert get_max_partition_fraction(totals_df) < 0.35


def test_row_numbers_are_consecutive_with_duplicate_rows(skewed):
    numbered_df = with_row_number(
        sort_balanced(skewed.select("key"), ["key"]), "n", start=0
    )
    rows = numbered_df.collect()
    assert [row.n for row in rows] == list(range(20_000))
    assert [row.key for row in rows] == sorted(row.key for row in rows)
    assert get_max_partition_fraction(numbered_df) < 0.35


@pytest.fixture(scope="module")
def history():
    rng = random.Random(5)
    keys = ["hot"] * 12 + [None] * 5 + list("abcxyz")
    return [
        (rng.choice(keys), ts, rng.choice([None] * 6 + [1, 2])) for ts in range(600)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [
        list(group) for _, group in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_window_aggregates_span_partitions(request, session, history):
    # Null out most hot-key values so the last non-null value must cross all-null partitions.
    history = [
        (key, ts, value if key != "hot" or ts < 30 else None)
        for key, ts, value in history
    ]
    session = request.getfixturevalue(session)
    df = session.createDataFrame(history, "key string, at int, value int")
    value = F.col("value")
    windowed = DistributedWindow.of(df, ["key"], ["at"]).measure(
        count=sum_before(1),
        rest=sum_after(value),
        before=previous_non_null(value),
        after=next_non_null(value),
    )
    expected = []
    for group in group_by_key(history):
        for index, row in enumerate(group):
            preceding = [r[2] for r in group[:index] if r[2]] or [None]
            following = [r[2] for r in group[index + 1 :] if r[2]]
            expected.append(
                (*row, index, sum(following), preceding[-1], (following or [None])[0])
            )
    actual_df = windowed.rows.select(*df.columns, "count", "rest", "before", "after")
    assert [tuple(row) for row in actual_df.collect()] == expected


def test_window_distributes_hot_key_across_partitions(skewed):
    windowed_df = (
        DistributedWindow.of(skewed, ["key"], ["id"]).measure(count=sum_before(1)).rows
    )
    assert get_max_partition_fraction(windowed_df.where("count >= 0")) < 0.35
