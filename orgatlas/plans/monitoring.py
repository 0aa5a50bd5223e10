"""Service metrics for the register: outages, coverage and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    period_number,
    utc_day,
    utc_week_start,
)
from orgatlas.operators.joins import look_up
from orgatlas.operators.ordering import (
    DistributedWindow,
    next_non_null,
    with_row_number,
)
from orgatlas.plans.lookups import TIME_ORDER, found, is_found, is_transient

MIN_LOOKUPS_PER_DOWN_HOUR = 3
TRAILING_DAYS = 30

# 2^15 HLL registers give a standard error of about 0.6% using at most 32 kB per day.
_SKETCH_BITS = 15
# The relative rank error of the percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_WAIT_BUCKETS = {
    "up_to_a_minute": MICROS_PER_MINUTE,
    "up_to_an_hour": MICROS_PER_HOUR,
    "up_to_a_day": MICROS_PER_DAY,
}


def detect_outages(
    responses: DataFrame, min_lookups: int = MIN_LOOKUPS_PER_DOWN_HOUR
) -> DataFrame:
    """Find periods of consecutive UTC hours in which most lookups failed transiently."""
    lookups = responses.select(
        "response_id",
        "identifier",
        period_number("fetched_at", MICROS_PER_HOUR).alias("hour"),
        is_transient().alias("transient"),
    )
    down_hours = (
        lookups.drop("identifier")
        .distinct()
        .groupBy("hour")
        .agg(
            F.count("*").alias("n_lookups"),
            F.count_if("transient").alias("n_transient"),
        )
        .where(
            (F.col("n_lookups") >= min_lookups) & F.expr("2 * n_transient > n_lookups")
        )
    )
    # Gaps and islands: `hour - rank` is constant within a run of consecutive hours.
    outage_hours = with_row_number(down_hours.orderBy("hour"), "rank").withColumn(
        "outage", F.expr("hour - rank")
    )
    failures = lookups.where("transient").select("hour", "identifier").distinct()
    affected_counts = (
        look_up(
            failures,
            outage_hours.select("hour", "outage"),
            outage_hours.count(),
            "hour",
            ["identifier"],
        )
        .groupBy("outage")
        .agg(F.count_distinct("identifier").alias("n_identifiers"))
    )
    periods = outage_hours.groupBy("outage").agg(
        F.timestamp_micros(F.min("hour") * MICROS_PER_HOUR).alias("started_at"),
        F.timestamp_micros((F.max("hour") + 1) * MICROS_PER_HOUR).alias("ended_at"),
        F.sum("n_lookups").alias("n_lookups"),
        F.sum("n_transient").alias("n_transient"),
    )
    return periods.join(affected_counts, "outage").drop("outage")


def summarise_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count transient failures and those followed by a definitive response, by status and delay.

    `waited` buckets the time until the identifier's next lookup, or is `never` if there was none.
    """
    lookups = responses.select("identifier", *TIME_ORDER, "status").distinct()
    timeline = DistributedWindow.of(lookups, ["identifier"], TIME_ORDER).measure(
        next=next_non_null(F.struct("fetched_at", is_transient().alias("transient")))
    )
    retry_delay = micros_between("fetched_at", "next.fetched_at")
    delay_bucket = F.when(retry_delay.isNull(), "never")
    for label, limit in _WAIT_BUCKETS.items():
        delay_bucket = delay_bucket.when(retry_delay <= limit, label)
    return (
        timeline.rows.where(is_transient())
        .groupBy("status", delay_bucket.otherwise("longer").alias("waited"))
        .agg(
            F.count("*").alias("n_failures"),
            F.count_if(~F.col("next.transient")).alias("n_recovered"),
        )
    )


def estimate_distinct_lookups(responses: DataFrame) -> DataFrame:
    """Estimate the number of distinct organisations found per day and per trailing 30-day window.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches = (
        found(responses)
        .groupBy(utc_day("fetched_at").alias("seen_on"))
        .agg(F.hll_sketch_agg("identifier", _SKETCH_BITS).alias("sketch"))
    )
    window_end_dates = F.sequence("seen_on", F.date_add("seen_on", TRAILING_DAYS - 1))
    daily_estimate = F.when(
        F.col("day") == F.col("seen_on"), F.hll_sketch_estimate("sketch")
    )
    return (
        daily_sketches.withColumn("day", F.explode(window_end_dates))
        .groupBy("day")
        .agg(
            F.max(daily_estimate).alias("n_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_30_days"),
        )
        .where("n_day IS NOT NULL")
    )


def compute_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency by UTC week and lookup success."""
    latencies = responses.where("elapsed_ms IS NOT NULL").select(
        "response_id",
        utc_week_start("fetched_at").alias("week_start"),
        is_found().alias("ok"),
        "elapsed_ms",
    )
    percentiles = F.percentile_approx(
        "elapsed_ms", [*_PERCENTILES.values()], _PERCENTILE_ACCURACY
    )
    return (
        latencies.distinct()
        .groupBy("week_start", "ok")
        .agg(
            F.count("*").alias("n_lookups"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
