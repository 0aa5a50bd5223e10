"""Lossless archive of the lookup log, with lookups partitioned by day and bodies deduplicated."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orgatlas.functions.times import utc_day
from orgatlas.parallel import run_concurrently
from orgatlas.scratch import stage
from orgatlas.sources.store import WriteVerificationError, Snapshot, Store

LOOKUPS_TABLE = "archived_lookups"
BODIES_TABLE = "archived_bodies"

_METADATA_COLUMNS = ("identifier", "fetched_at", "status", "elapsed_ms")


def archive_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite the archive with the deduplicated responses and return the restored log.

    Each body's `body_id` is the lowest `response_id` with that body. The update is committed only
    if the log restored from the two tables matches the input's row count and checksum.
    """
    hashed = _with_digest(responses)
    bodies = (
        hashed.where("body IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("response_id").alias("body_id"), F.any_value("body").alias("body"))
    )
    with store.update() as update:
        lookups, bodies = run_concurrently(
            store.spark,
            lambda: stage(
                hashed.select("response_id", *_METADATA_COLUMNS, "digest").distinct()
            ),
            lambda: update.replace(BODIES_TABLE, bodies),
        )
        with_body_ids = lookups.join(bodies, "digest", "left").select(
            "response_id",
            utc_day("fetched_at").alias("day"),
            *_METADATA_COLUMNS,
            "body_id",
        )
        update.replace_parts(LOOKUPS_TABLE, with_body_ids, F.col("day"))
        expected, actual = run_concurrently(
            store.spark,
            lambda: _compute_checksum(lookups),
            lambda: _compute_checksum(_with_digest(restore(update))),
        )
        if actual != expected:
            raise WriteVerificationError(
                f"the log has {expected}, but the archive restores {actual}"
            )
    return restore(update)


def restore(tables: Snapshot) -> DataFrame:
    """Rebuild the log from the archive: one row per response, with its `day` and `body_id`."""
    lookups = tables.read(LOOKUPS_TABLE)
    return lookups.join(tables.read(BODIES_TABLE), "body_id", "left").select(
        *lookups.columns, "body"
    )


def _with_digest(responses: DataFrame) -> DataFrame:
    return responses.withColumn("digest", F.unhex(F.sha2("body", 256)))


def _compute_checksum(lookups: DataFrame) -> Row:
    row_hash = F.xxhash64("response_id", *_METADATA_COLUMNS, "digest")
    return lookups.agg(
        F.count("*").alias("n_rows"), F.bit_xor(row_hash).alias("hash")
    ).first()
