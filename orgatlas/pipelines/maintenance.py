"""Table updates between full refreshes. Each is idempotent and runs as a single commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.parallel import run_concurrently
from orgatlas.pipelines.refresh import ADDRESSES_TABLE, PARTICIPANTS_TABLE, LookupFn
from orgatlas.plans import addresses, participants
from orgatlas.plans.directory import join_participant_names
from orgatlas.scratch import checkpoint
from orgatlas.sources.store import Store

ADDRESS_QUARANTINE_TABLE = "address_quarantine"


def mark_participants(store: Store, known_addresses: DataFrame) -> DataFrame:
    """Mark participants in `known_addresses` as sanitized and return the participant table."""
    with store.update() as update:
        marked = participants.mark_sanitized(
            update.read(PARTICIPANTS_TABLE), known_addresses
        )
        return update.replace(PARTICIPANTS_TABLE, marked)


def upsert_participants(store: Store, downloaded: DataFrame) -> DataFrame:
    """Upsert downloaded participants and return the table with each row's `outcome`."""
    with store.update() as update:
        merged = participants.merge_download(
            update.read(PARTICIPANTS_TABLE), downloaded
        )
        return update.replace(PARTICIPANTS_TABLE, merged, hidden=["outcome"])


def upsert_addresses(store: Store, responses: DataFrame) -> DataFrame:
    """Merge a lookup log into the address table and return the table with each row's `outcome`."""
    with store.update() as update:
        merged = addresses.merge_lookups(update.read(ADDRESSES_TABLE), responses)
        return update.replace(ADDRESSES_TABLE, merged, hidden=["outcome"])


def append_missing_addresses(store: Store, lookup_fn: LookupFn) -> DataFrame:
    """Look up candidates without an address, append new addresses and mark their participants.

    Returns the updated directory, with `appended` flagging the rows added by this run. Both tables
    are committed atomically, so retrying an interrupted run does not create duplicates.
    """
    with store.update() as update:
        participants_df, existing = update.read(PARTICIPANTS_TABLE), update.read(
            ADDRESSES_TABLE
        )
        existing_keys = checkpoint(existing.select("identifier").distinct())
        pending = participants.candidates(participants_df).join(
            existing_keys, "identifier", "left_anti"
        )
        fetched = addresses.extract_addresses(lookup_fn(pending.select("identifier")))
        added = update.append(
            ADDRESSES_TABLE, fetched.join(existing_keys, "identifier", "left_anti")
        )
        marked = participants.mark_sanitized(
            participants_df, update.read(ADDRESSES_TABLE)
        )
        participants_df = update.replace(PARTICIPANTS_TABLE, marked)
    old = existing.withColumn("appended", F.lit(False))
    new = added.withColumn("appended", F.lit(True))
    return join_participant_names(participants_df, old.unionByName(new))


def load_addresses(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite the address table with the complete addresses in `responses` and return it.

    Incomplete records are dropped. Records with a non-numeric key or postcode are quarantined.
    """
    validated = checkpoint(
        addresses.validate_address_records(
            responses.select("identifier", "status", "body")
        )
    )
    quarantined = validated.where(F.col("reason").isin("bad_key", "bad_postcode"))
    with store.update() as update:
        loaded, _ = run_concurrently(
            store.spark,
            lambda: update.replace(
                ADDRESSES_TABLE,
                addresses.select_valid_addresses(validated),
                verify=True,
            ),
            lambda: update.replace(
                ADDRESS_QUARANTINE_TABLE, quarantined.drop("status", "missing_fields")
            ),
        )
    return loaded
