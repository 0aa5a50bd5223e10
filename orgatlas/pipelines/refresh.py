"""Full refresh pipeline: load participants, look up candidates, then store and export addresses."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import Dialect
from orgatlas.functions.text import MISSING_TOKENS
from orgatlas.operators.columns import count_rows, union_by_name
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.sampling import DEFAULT_SEED, draw
from orgatlas.parallel import run_concurrently
from orgatlas.plans.addresses import parse_response_bodies, clean_addresses
from orgatlas.plans.directory import (
    directory,
    sort_for_export,
    filter_marked,
    join_participant_names,
)
from orgatlas.plans.lookups import failed_lookups, is_found
from orgatlas.plans.participants import (
    FILE_ORDER,
    candidates,
    find_corrupt_files,
    deduplicate_valid_records,
    mark_sanitized,
    validate_feed_records,
    seed_flag_if_none,
)
from orgatlas.schemas import ADDRESS_COLUMNS, FLAG, MARKED, PARTICIPANT_SCHEMA, UNMARKED
from orgatlas.scratch import checkpoint, checkpoint_iteration
from orgatlas.sources.exports import write_csv
from orgatlas.sources.feed import read_files
from orgatlas.sources.store import Snapshot, Store, Update

PARTICIPANTS_TABLE = "participants"
ADDRESSES_TABLE = "addresses"
FAILED_LOOKUPS_TABLE = "failed_lookups"
FEED_RECORDS_TABLE = "feed_records"
FEED_QUARANTINE_TABLE = "feed_quarantine"
REPORT_EXPORT = "address_report_csv"

# About 20% of lookups fail, so this sample size yields a report of roughly 100 addresses.
SAMPLE_SIZE = 125

# Takes distinct keys (identifier) and returns at most one response (identifier, status, body) each.
LookupFn = Callable[[DataFrame], DataFrame]

_MAX_FILES_IN_ERROR = 10


@dataclass(frozen=True)
class RefreshResult:
    """Table snapshot and metrics from a completed refresh.

    `n_ok` and `n_failed` count lookups, and `n_records` counts records in successful responses.
    Of those, `n_addresses` were complete, written and verified. `n_exported` counts report rows.
    """

    tables: Snapshot
    n_ok: int = 0
    n_failed: int = 0
    n_records: int = 0
    n_addresses: int = 0
    n_exported: int = 0
    n_bad_files: int = 0


class CorruptDownloadError(RuntimeError):
    """Raised to abort a refresh that would lose participants because of corrupt files."""

    def __init__(self, n_bad_files: int, examples: Sequence[str]):
        super().__init__(
            f"{n_bad_files} damaged file(s), all listed in {FEED_QUARANTINE_TABLE}: {', '.join(examples)}"
        )
        self.n_bad_files = n_bad_files


def read_stored_directory(snapshot: Snapshot) -> DataFrame:
    """Build the directory from the stored participant and address tables."""
    return directory(snapshot.read(PARTICIPANTS_TABLE), snapshot.read(ADDRESSES_TABLE))


def load_participants(update: Update, participants: DataFrame) -> DataFrame:
    """Recreate and load the participant table, with `sanitized` defaulting to `UNMARKED`."""
    update.create(
        PARTICIPANTS_TABLE, PARTICIPANT_SCHEMA, defaults={"sanitized": UNMARKED}
    )
    return update.append(
        PARTICIPANTS_TABLE, participants.select("identifier", "name", FLAG)
    )


def load_feed_files(
    store: Store, files: DataFrame, dialect: Dialect = Dialect()
) -> DataFrame:
    """Overwrite the participant table with the first record per identifier in the files.

    Unreadable files and records with non-numeric identifiers are quarantined. Records without an
    identifier are deduplicated to a single participant.
    """
    records = checkpoint(validate_feed_records(files, dialect))
    is_usable = F.expr("problem IS NULL OR problem = 'missing_identifier'")
    deduplicated = first_per_key(records.where(is_usable), ["identifier"], FILE_ORDER)
    with store.update() as update:
        loaded, _ = run_concurrently(
            store.spark,
            lambda: load_participants(update, deduplicated),
            lambda: update.replace(
                FEED_QUARANTINE_TABLE, records.where(~is_usable).hint("rebalance")
            ),
        )
    return loaded


def load_feed_records(
    store: Store, dialects_by_folder: Mapping[str, Dialect]
) -> DataFrame:
    """Overwrite the feed record table from the given folders, parsing each with its own dialect.

    Decoding never substitutes characters. An `undecodable` or otherwise `unreadable` file yields
    one row with that `problem` and is also quarantined. Returns the table read back from storage.
    """

    def read_records(folder: str) -> DataFrame:
        dialect = dialects_by_folder[folder]
        return validate_feed_records(read_files(store.spark, folder, dialect), dialect)

    dfs = run_concurrently(
        store.spark, *(partial(read_records, folder) for folder in dialects_by_folder)
    )
    records = union_by_name(*dfs).selectExpr(
        *FILE_ORDER,
        "identifier",
        "name",
        FLAG,
        "if(record_no = 0, problem, NULL) AS problem",
    )
    with store.update() as update:
        loaded = update.replace(FEED_RECORDS_TABLE, records)
        update.replace(
            FEED_QUARANTINE_TABLE, loaded.where("problem IS NOT NULL").hint("rebalance")
        )
    return loaded


def refresh_from_files(
    store: Store,
    files: DataFrame,
    lookup_fn: LookupFn,
    *,
    dialect: Dialect = Dialect(),
    force: bool = False,
    **options,
) -> RefreshResult:
    """Run `refresh` with `options` on the first record per identifier in the downloaded files.

    Corrupt files and records without a valid identifier are quarantined first. If any file is
    corrupt, `CorruptDownloadError` is raised before any lookup and the other tables are left
    unchanged. Set `force` to continue with the readable records instead.
    """
    records = checkpoint(validate_feed_records(files, dialect))
    quarantined = union_by_name(
        records.where("record_no > 0 AND problem IS NOT NULL"),
        find_corrupt_files(files, dialect),
    )
    bad_files = store.write(FEED_QUARANTINE_TABLE, quarantined.hint("rebalance")).where(
        "record_no = 0"
    )
    n_bad_files = bad_files.count()
    if n_bad_files and not force:
        examples = bad_files.orderBy(*FILE_ORDER).take(_MAX_FILES_IN_ERROR)
        raise CorruptDownloadError(
            n_bad_files, [f"{row.file} ({row.problem})" for row in examples]
        )
    result = refresh(store, deduplicate_valid_records(records), lookup_fn, **options)
    return replace(result, n_bad_files=n_bad_files)


def refresh(
    store: Store,
    participants: DataFrame,
    lookup_fn: LookupFn,
    *,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    seed_if_none: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
    strict: bool = False,
    export: bool = True,
    on_written: Callable[[str], None] = lambda table: None,
) -> RefreshResult:
    """Rebuild the participant, address and failed lookup tables and the CSV report atomically.

    `participants` must have one row per identifier. Each candidate is looked up once; set
    `sample_size` to look up only a sample. `seed_if_none` seeds candidates if there are none.
    `missing` lists the register's null tokens, and `strict` fails the run on a non-numeric key or
    postcode. `on_written` is called with the participant and address table names once their files
    are written. Readers see the old tables until the commit, and a failed run is safe to retry.
    """
    observations: dict[str, Observation] = {}

    def observe_row_count(name: str, df: DataFrame) -> DataFrame:
        observations[name] = Observation()
        return df.observe(observations[name], F.count("*").alias("n"))

    with store.update() as update:
        loaded = load_participants(update, participants)
        on_written(PARTICIPANTS_TABLE)
        if seed_if_none:
            loaded = seed_flag_if_none(loaded, seed=seed).drop("seeded")
        selected = candidates(loaded)
        if sample_size is not None:
            selected = draw(selected, "identifier", sample_size, seed)
        responses = lookup_fn(selected.select("identifier")).select(
            "identifier", "status", "body"
        )
        responses, counts = checkpoint_iteration(responses, n_ok=F.count_if(is_found()))

        records = observe_row_count(
            "n_records", parse_response_bodies(responses, missing=missing)
        )
        complete = observe_row_count(
            "n_addresses", clean_addresses(records, strict).select(*ADDRESS_COLUMNS)
        )
        failed = observe_row_count("n_failed", failed_lookups(selected, responses))
        addresses, _ = run_concurrently(
            store.spark,
            lambda: update.replace(ADDRESSES_TABLE, complete, verify=True),
            lambda: update.replace(FAILED_LOOKUPS_TABLE, failed),
        )
        on_written(ADDRESSES_TABLE)

        final_writes = [
            lambda: update.replace(
                PARTICIPANTS_TABLE, mark_sanitized(loaded, addresses)
            )
        ]
        if export:
            report = observe_row_count(
                "n_exported", join_participant_names(loaded, addresses)
            )
            final_writes.append(lambda: _export_report(update, report))
        run_concurrently(store.spark, *final_writes)
    return RefreshResult(
        update, **counts, **{name: obs.get["n"] for name, obs in observations.items()}
    )


def _export_report(update: Update, report: DataFrame) -> None:
    write_csv(sort_for_export(report), update.replace_export(REPORT_EXPORT))


def count_rows_by_stage(feed: DataFrame, run: RefreshResult) -> DataFrame:
    """Return the row count (`stage`, `n_rows`) at each stage of an unsampled refresh."""
    participants = run.tables.read(PARTICIPANTS_TABLE)
    stages = {
        "feed_lines": feed,
        "participants": participants,
        "addresses_read_back": run.tables.read(ADDRESSES_TABLE),
        "sanitized": filter_marked(participants),
        "exported": read_stored_directory(run.tables),
    }
    metrics = {
        "candidates": run.n_ok + run.n_failed,
        "lookups_ok": run.n_ok,
        "records": run.n_records,
        "clean_addresses": run.n_addresses,
    }
    metrics_table = pa.table({"stage": list(metrics), "n_rows": list(metrics.values())})
    return count_rows(stages).union(feed.sparkSession.createDataFrame(metrics_table))


def count_table_rows(snapshot: Snapshot) -> DataFrame:
    """Return one row counting participants, marked participants, addresses and directory rows."""
    address_counts = (
        snapshot.read(ADDRESSES_TABLE)
        .groupBy("identifier")
        .agg(F.count("*").alias("held"))
    )
    is_marked = F.col("sanitized") == MARKED
    return (
        snapshot.read(PARTICIPANTS_TABLE)
        .join(address_counts, "identifier", "full")
        .agg(
            F.count("sanitized").alias("n_participants"),
            F.count_if(is_marked).alias("n_sanitized"),
            F.zeroifnull(F.sum("held")).alias("n_addresses"),
            F.zeroifnull(F.sum(F.when(is_marked, F.col("held")))).alias("n_directory"),
        )
    )
