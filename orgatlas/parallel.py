"""Helpers for concurrent Spark actions and repartitioning to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With dynamic allocation, an idle cluster reports very few cores.
_MIN_PARTITIONS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results. Exceptions propagate."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core with a lower bound."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(
        configured or max(spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since AQE coalesces partitions by their pre-fan-out size."""
    # Hash the keys: Spark drops a repartition on the plain columns after an aggregation by them.
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    A scan with enough partitions is returned unchanged, so large inputs avoid an extra shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
