"""Queries on the register lookup log: latest responses, failed lookups and the refresh queue.

The log contains retries, late-arriving rows and duplicates. An identifier's *latest* response is
its last when ordered by `fetched_at`, then `response_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.times import MICROS_PER_HOUR
from orgatlas.operators.dedup import last_per_key
from orgatlas.operators.joins import BROADCAST_ROWS, bloom_filter_by_keys
from orgatlas.operators.ordering import with_row_number
from orgatlas.scratch import checkpoint_iteration

TIME_ORDER = ("fetched_at", "response_id")
FOUND_STATUS = 200
GONE_STATUSES = (404, 410)
STALE_AFTER_HOURS = 720


def is_found() -> Column:
    """Return whether the status is exactly 200. Never null."""
    return F.col("status").eqNullSafe(FOUND_STATUS)


def is_transient() -> Column:
    """Return whether the lookup is retryable: no response, rate limiting or a server error."""
    return F.expr("status IS NULL OR status = 429 OR status >= 500")


def found(responses: DataFrame) -> DataFrame:
    """Return the successful responses."""
    return responses.where(F.col("status") == FOUND_STATUS)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each identifier."""
    return last_per_key(responses, ["identifier"], TIME_ORDER)


def answers_for(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest logged response, if any, for each of `keys` instead of making live requests.

    The log is filtered at the scan, by a broadcast semi join if the key set is small enough and
    by a Bloom filter otherwise. It is deduplicated before the exact join to avoid hot-key skew.
    """
    keys, metrics = checkpoint_iteration(keys.select("identifier"), n_keys=F.count("*"))
    if metrics["n_keys"] <= BROADCAST_ROWS:
        return get_latest_responses(
            responses.join(F.broadcast(keys), "identifier", "left_semi")
        )
    prefiltered = get_latest_responses(
        bloom_filter_by_keys(responses, keys, "identifier")
    )
    return prefiltered.join(keys, "identifier", "left_semi")


def failed_lookups(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the `keys` without a successful response, with response metadata and a `reason`."""
    reason = (
        F.when(F.isnull("asked"), "never_looked_up")
        .when(F.isnull("status"), "no_answer")
        .otherwise("bad_status")
    )
    attempted = answers.drop("body").withColumn("asked", F.lit(True))
    failed = keys.join(attempted, "identifier", "left").where(~is_found())
    return failed.withColumn("reason", reason).drop("asked")


def get_failed_lookups(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the candidates whose latest lookup is missing or failed, with their attempt counts."""
    lookups = responses.select("identifier", "status", *TIME_ORDER).distinct()
    latest_lookups = lookups.groupBy("identifier").agg(
        F.max_by("status", F.struct(*TIME_ORDER)).alias("status"),
        F.max("fetched_at").alias("fetched_at"),
        F.count("*").alias("n_lookups"),
    )
    failed = failed_lookups(candidates, latest_lookups).fillna({"n_lookups": 0})
    return failed.select(
        "identifier", "name", "reason", "status", "fetched_at", "n_lookups"
    )


def build_refresh_queue(
    candidates: DataFrame,
    responses: DataFrame,
    stale_after_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return the candidates that are due for a lookup, numbered in priority order.

    The order is `never` (not yet looked up), `retry` (transient failure), then `stale`, with the
    oldest first in each group. Age is measured from the log's latest entry, so a rerun on the
    same log produces the same queue.
    """
    as_of_micros = responses.agg(F.unix_micros(F.max("fetched_at"))).scalar()
    priority = (
        F.when(F.isnull("fetched_at"), 1)
        .when(is_transient(), 2)
        .when(
            as_of_micros - F.unix_micros("fetched_at")
            > stale_after_hours * MICROS_PER_HOUR,
            3,
        )
    )
    due = (
        candidates.join(get_latest_responses(responses), "identifier", "left")
        .select("identifier", priority.alias("urgency"), "fetched_at")
        .where("urgency IS NOT NULL")
    )
    return with_row_number(
        due.orderBy("urgency", "fetched_at", "identifier"), "queue_no"
    ).selectExpr(
        "identifier",
        "elt(urgency, 'never', 'retry', 'stale') AS reason",
        "fetched_at AS last_fetched_at",
        "queue_no",
    )
