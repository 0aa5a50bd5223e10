"""Jobs that report the addresses of organisations that cannot receive electronic credit notes."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.jobs._inputs import (
    land_and_read_feed,
    init_live_store,
    make_response_log_lookup,
    make_replay_client,
)
from orgatlas.operators.columns import union_by_name
from orgatlas.pipelines.backfill import backfill
from orgatlas.pipelines.refresh import (
    ADDRESSES_TABLE,
    PARTICIPANTS_TABLE,
    REPORT_EXPORT,
    SAMPLE_SIZE,
    CorruptDownloadError,
    RefreshResult,
    refresh,
    refresh_from_files,
    count_rows_by_stage,
    read_stored_directory,
    count_table_rows,
)
from orgatlas.plans import directory, lookups, participants
from orgatlas.scratch import checkpoint
from orgatlas.sources.exports import write_csv
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables


def address_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the business addresses of a deterministic sample of 125 candidates.

    Rebuilds both tables from the downloaded CSV files, records corrupt files and failed lookups,
    and exports the report as CSV. Candidates whose lookup fails are not replaced. If the download
    has no candidates, falls back to a sample of 100 participants.
    """
    run = refresh_from_files(
        Store(spark, output),
        land_and_read_feed(spark, data_dir),
        make_response_log_lookup(spark, data_dir),
        force=True,
        sample_size=SAMPLE_SIZE,
        seed_if_none=True,
    )
    return read_stored_directory(run.tables)


def address_report_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the address report for every candidate in the feed, with the same tables and export."""
    deduped_feed = participants.deduplicate_feed(
        read_table(spark, data_dir, "participant_feed")
    )
    run = refresh(
        Store(spark, output), deduped_feed, make_response_log_lookup(spark, data_dir)
    )
    return read_stored_directory(run.tables)


def bulk_address_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the address report by joining the register's bulk extract, avoiding per-row lookups."""
    feed, units = read_tables(spark, data_dir, "participant_feed", "register_units")
    report = checkpoint(
        directory.build_from_bulk_extract(participants.get_feed_candidates(feed), units)
    )
    with Store(spark, output).export(REPORT_EXPORT) as folder:
        write_csv(report.orderBy("identifier"), folder)
    return report


def sample_until_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample candidates sequentially until exactly 100 of them have an address."""
    feed, responses = read_tables(
        spark, data_dir, "participant_feed", "register_responses"
    )
    return directory.draw_until_quota(participants.get_feed_candidates(feed), responses)


def lookup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates excluded from the report by a failed lookup, with the failure reason."""
    feed, responses = read_tables(
        spark, data_dir, "participant_feed", "register_responses"
    )
    return lookups.get_failed_lookups(participants.get_feed_candidates(feed), responses)


def run_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the tables for all candidates and write per-stage row counts to an audit table."""
    store = Store(spark, output)
    feed = read_table(spark, data_dir, "participant_feed")
    deduped_feed = participants.deduplicate_feed(feed)
    run = refresh(
        store, deduped_feed, make_response_log_lookup(spark, data_dir), export=False
    )
    return store.write("run_audit", count_rows_by_stage(feed, run))


class _SimulatedInterruption(Exception):
    """Raised to deliberately interrupt a refresh."""


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted refresh, using copies of the stored tables.

    The first refresh is interrupted between its two table writes, the second completes, and the
    third is a rerun. Returns the live tables' row counts after each: readers see the old data after
    the interruption, then the same new data after both successful runs.
    """
    store = init_live_store(spark, data_dir, None, PARTICIPANTS_TABLE, ADDRESSES_TABLE)
    deduped_feed = participants.deduplicate_feed(
        read_table(spark, data_dir, "participant_feed")
    )
    lookup_fn = make_response_log_lookup(spark, data_dir)

    def interrupt(table: str) -> None:
        raise _SimulatedInterruption(f"after writing {table}")

    phase_counts = []
    for phase, options in (
        ("stopped", {"on_written": interrupt}),
        ("restarted", {}),
        ("repeated", {}),
    ):
        with suppress(_SimulatedInterruption):
            refresh(store, deduped_feed, lookup_fn, export=False, **options)
        phase_counts.append(
            count_table_rows(store.snapshot()).select(F.lit(phase).alias("phase"), "*")
        )
    return union_by_name(*phase_counts)


def guarded_live_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh copies of the stored tables via register requests, in strict and then forced mode.

    The `strict` run is rejected if any downloaded file is corrupt. Returns one row per run with
    its metrics and the resulting row counts of the live tables.
    """
    store = init_live_store(
        spark, data_dir, output, PARTICIPANTS_TABLE, ADDRESSES_TABLE
    )
    files = land_and_read_feed(spark, data_dir)
    client = make_replay_client(spark, data_dir)

    def try_refresh(mode: str) -> DataFrame:
        try:
            run = refresh_from_files(store, files, client.fetch, force=mode == "forced")
            return _summarize_run(mode, True, run)
        except CorruptDownloadError as error:
            return _summarize_run(
                mode,
                False,
                RefreshResult(store.snapshot(), n_bad_files=error.n_bad_files),
            )

    return try_refresh("strict").union(try_refresh("forced"))


def _summarize_run(mode: str, committed: bool, run: RefreshResult) -> DataFrame:
    def metric_column(name: str) -> Column:
        return F.lit(getattr(run, name)).cast("bigint").alias(name)

    return (
        run.tables.read(PARTICIPANTS_TABLE)
        .agg(F.count("identifier").alias("n_participants"))
        .select(
            F.lit(mode).alias("mode"),
            F.lit(committed).alias("committed"),
            *map(metric_column, ("n_bad_files", "n_ok", "n_failed")),
            "n_participants",
            run.tables.read(ADDRESSES_TABLE)
            .agg(F.count("*"))
            .scalar()
            .alias("n_addresses"),
            metric_column("n_exported"),
        )
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill month-end snapshots of the address report for every month with lookups.

    If `months` is given (as first-of-month dates), recomputes only those and preserves the rest.
    """
    tables = read_tables(
        spark,
        data_dir,
        "stored_participants",
        "participant_changes",
        "register_responses",
    )
    return backfill(Store(spark, output), *tables, months)
