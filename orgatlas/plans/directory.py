"""Build the directory by joining marked participants to their addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.operators.joins import with_exists_flag
from orgatlas.operators.ordering import DistributedWindow, sort_balanced, sum_before
from orgatlas.operators.sampling import DEFAULT_SEED, draw, sampling_key
from orgatlas.plans.addresses import (
    extract_addresses,
    extract_requested_addresses,
    parse_unit_address,
)
from orgatlas.plans.lookups import answers_for
from orgatlas.plans.participants import get_feed_candidates, deduplicate_feed
from orgatlas.schemas import ADDRESS_FIELDS, DIRECTORY_COLUMNS, MARKED, UNIT_NUMBER
from orgatlas.scratch import checkpoint, checkpoint_iteration

EXPORT_ORDER = ("identifier", *ADDRESS_FIELDS)
DEFAULT_QUOTA = 100


def filter_marked(participants: DataFrame) -> DataFrame:
    """Return participants marked as having a stored address, regardless of their current flag."""
    return participants.where(F.col("sanitized") == MARKED)


def join_participant_names(participants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join participant names to addresses on identifier, preserving duplicates."""
    return participants.select("identifier", "name").join(addresses, "identifier")


def directory(participants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join marked participants to their addresses and select the directory columns."""
    return join_participant_names(filter_marked(participants), addresses).select(
        *DIRECTORY_COLUMNS
    )


def sort_for_export(df: DataFrame) -> DataFrame:
    """Sort directory rows in export order: by identifier, then by address."""
    return sort_balanced(df, EXPORT_ORDER)


def build_from_bulk_extract(candidates: DataFrame, units: DataFrame) -> DataFrame:
    """Join candidates to their business addresses from the register's bulk extract."""
    addresses = units.select(
        F.col(UNIT_NUMBER).alias("identifier"),
        parse_unit_address("forretningsadresse").alias("address"),
    ).where("address IS NOT NULL")
    return join_participant_names(candidates, addresses).select(
        "identifier", "name", "address.*"
    )


def preview_refresh(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the directory a full refresh would produce, without accessing stored tables."""
    addresses = extract_addresses(answers_for(responses, get_feed_candidates(feed)))
    # Checkpoint so both join sides are plain shuffles, which lets AQE split skewed partitions.
    participants = checkpoint(deduplicate_feed(feed).select("identifier", "name"))
    return join_participant_names(participants, addresses)


def diff_directories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose counts (`n_old`, `n_new`) differ between two directories."""
    # Group by a single struct to stop Spark from reusing the joins' partitioning by identifier,
    # which would put all rows for a hot key in one task.
    row = F.struct(*DIRECTORY_COLUMNS).alias("row")
    combined = old.select(row, F.lit(False).alias("is_new")).union(
        new.select(row, F.lit(True))
    )
    return (
        combined.groupBy("row")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .where("n_old != n_new")
        .select("row.*", "n_old", "n_new")
    )


def draw_until_quota(
    candidates: DataFrame,
    responses: DataFrame,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample candidates in seeded order until `quota` of them have an address.

    Only sampled candidates' responses are shuffled and parsed. The sample grows until it meets the
    quota or includes all candidates, so the result is exact even when few have an address.
    """
    keys, key_metrics = checkpoint_iteration(
        candidates.select("identifier"), n_keys=F.count("*")
    )
    sample_size = 4 * quota
    while True:
        includes_all = sample_size >= key_metrics["n_keys"]
        sampled = (
            keys
            if includes_all
            else checkpoint(draw(keys, "identifier", sample_size, seed))
        )
        sampled_responses = answers_for(responses, sampled)
        results = with_exists_flag(
            sampled,
            extract_requested_addresses(sampled_responses),
            "identifier",
            "found",
        )
        results, sample_metrics = checkpoint_iteration(
            results, n_found=F.count_if("found")
        )
        if includes_all or sample_metrics["n_found"] >= quota:
            break
        sample_size *= 32

    found_indicator = F.col("found").cast("bigint")
    with_sampling_key = results.withColumn("ticket", sampling_key("identifier", seed))
    window = DistributedWindow.of(with_sampling_key, [], ["ticket", "identifier"])
    running_counts = window.measure(
        earlier=sum_before(1), found_earlier=sum_before(found_indicator)
    ).rows
    return running_counts.where(F.col("found_earlier") < quota).select(
        (F.col("earlier") + 1).alias("draw_no"),
        "identifier",
        "found",
        (F.col("found_earlier") + found_indicator).alias("n_found"),
    )
