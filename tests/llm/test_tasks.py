import numpy as np
import pytest

from orgatlas.llm.tasks import adaptive_left_join, sum_over_partitions
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("most_partial_sums", [256, 2])
def test_one_and_two_level_aggregation_produce_same_sums(
    spark, monkeypatch, most_partial_sums
):
    monkeypatch.setattr("orgatlas.llm.tasks._MOST_PARTIAL_SUMS", most_partial_sums)

    def compute_partial_sums(batches):
        return (
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert sum_over_partitions(
        spark.range(1000, numPartitions=5), 2, compute_partial_sums
    ).tolist() == [1000, 499_500]


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_threshold(scattered, monkeypatch, limit, join):
    monkeypatch.setattr("orgatlas.llm.tasks.BROADCAST_ROWS", limit)
    joined_df = adaptive_left_join(
        scattered.range(3), scattered.range(2).selectExpr("id", "-id AS value"), "id"
    )
    assert join in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, [(0, 0), (1, -1), (2, None)])
