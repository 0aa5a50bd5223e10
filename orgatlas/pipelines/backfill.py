"""Backfill point-in-time address reports from the change log and the lookup log.

Both logs are first deduplicated to one row per identifier and month, valid until that identifier's
next row. Joining these validity intervals instead of monthly snapshots avoids reparsing a response
body for every month in which it remains the latest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.functions.times import utc_day
from orgatlas.operators.dedup import last_per_key
from orgatlas.plans.addresses import parse_response_bodies, clean_addresses
from orgatlas.plans.history import CHANGE_ORDER, is_removal
from orgatlas.plans.lookups import TIME_ORDER, found
from orgatlas.plans.participants import drop_null_identifiers, is_lacking
from orgatlas.schemas import DIRECTORY_COLUMNS, FLAG
from orgatlas.scratch import stage
from orgatlas.sources.store import Store

MONTHLY_REPORTS_TABLE = "monthly_reports"


def backfill(
    store: Store,
    baseline: DataFrame,
    changes: DataFrame,
    responses: DataFrame,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Overwrite the reports for `months` (default: all) and return all stored reports."""
    log_months = [
        row[0]
        for row in responses.select(_truncate_to_month("fetched_at"))
        .distinct()
        .collect()
    ]
    target_months = sorted(
        set(log_months).intersection(log_months if months is None else months)
    )
    reports = monthly_reports(baseline, changes, responses, target_months)
    with store.update() as update:
        return update.replace_parts(
            MONTHLY_REPORTS_TABLE, reports, F.col("month_start"), months
        )


def monthly_reports(
    baseline: DataFrame,
    changes: DataFrame,
    responses: DataFrame,
    months: Sequence[date],
) -> DataFrame:
    """Build month-end reports for `months`, including each row's source response and record.

    A participant's state comes from its latest change as of month end, falling back to `baseline`.
    A candidate's latest response as of month end is used only if it succeeded.
    """
    listings = stage(_build_listing_intervals(baseline, changes))
    monthly = responses.withColumn("since", _truncate_to_month("fetched_at"))
    successful = found(
        _with_interval_end(last_per_key(monthly, ["identifier", "since"], TIME_ORDER))
    )
    candidates = listings.where(is_lacking()).select("identifier", "since", "until")
    addresses = clean_addresses(
        parse_response_bodies(_intersect_intervals(successful, candidates))
    )
    months_in_interval = F.filter(
        F.lit(list(months)).cast("array<date>"),
        lambda month: (month >= F.col("since")) & _is_before_end(month),
    )
    return _intersect_intervals(addresses, listings).select(
        F.explode(months_in_interval).alias("month_start"),
        *DIRECTORY_COLUMNS,
        "response_id",
        "record_no"
    )


def _truncate_to_month(timestamp_col: str) -> Column:
    return F.trunc(utc_day(timestamp_col), "month")


def _is_before_end(month: Column) -> Column:
    return F.isnull("until") | (month < F.col("until"))


def _with_interval_end(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "until", F.lead("since").over(Window.partitionBy("identifier").orderBy("since"))
    )


def _build_listing_intervals(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the month intervals in which each identifier was listed. Null means unbounded."""
    monthly = drop_null_identifiers(changes).withColumn(
        "since", _truncate_to_month("changed_at")
    )
    latest = last_per_key(monthly, ["identifier", "since"], CHANGE_ORDER)
    states = _with_interval_end(
        latest.unionByName(drop_null_identifiers(baseline), allowMissingColumns=True)
    )
    return states.where(~is_removal()).select(
        "identifier", "since", "until", "name", FLAG
    )


def _intersect_intervals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join overlapping intervals on identifier and clip each pair to its intersection."""
    right = right.withColumnsRenamed({"since": "other_since", "until": "other_until"})
    overlap = {
        "since": F.greatest("since", "other_since"),
        "until": F.least("until", "other_until"),
    }
    joined = left.join(right, "identifier").withColumns(overlap)
    return joined.where(_is_before_end(F.col("since"))).drop(
        "other_since", "other_until"
    )
