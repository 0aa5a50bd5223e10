"""Parse, validate and clean addresses from register responses.

An address is *complete* if all five fields are present and its postcode is numeric. It is keyed by
the organisation in its record, which differs from the requested one after a merger.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.numbers import to_number
from orgatlas.functions.text import MISSING_TOKENS, null_if_missing
from orgatlas.operators.columns import (
    drop_incomplete,
    prevent_filter_pushdown,
    remove_from_column_names,
)
from orgatlas.operators.documents import parse_documents
from orgatlas.operators.joins import with_exists_flag
from orgatlas.plans.lookups import (
    FOUND_STATUS,
    GONE_STATUSES,
    found,
    get_latest_responses,
)
from orgatlas.schemas import (
    ADDRESS_COLUMNS,
    ADDRESS_FIELDS,
    ADDRESS_PREFIX,
    UNIT_NUMBER,
)
from orgatlas.scratch import checkpoint

ADDRESS_HEADERS = (UNIT_NUMBER, *(ADDRESS_PREFIX + field for field in ADDRESS_FIELDS))
# Name, legal form, industry code, employee count, founding date and bankruptcy flag.
ATTRIBUTE_HEADERS = (
    "navn",
    "organisasjonsform",
    "naeringskode",
    "antall_ansatte",
    "stiftelsesdato",
    "konkurs",
)


def parse_response_bodies(
    responses: DataFrame,
    headers: Sequence[str] = ADDRESS_HEADERS,
    missing: Sequence[str] = MISSING_TOKENS,
    diagnose: bool = False,
) -> DataFrame:
    """Parse successful responses into string records, renaming `identifier` to `requested`."""
    successful = found(responses).withColumnRenamed("identifier", "requested")
    return parse_documents(
        successful, "body", headers, missing=missing, diagnose=diagnose
    )


def rename_register_columns(records: DataFrame) -> DataFrame:
    """Rename the register's columns to match the address table schema."""
    return remove_from_column_names(records, ADDRESS_PREFIX).withColumnRenamed(
        UNIT_NUMBER, "identifier"
    )


def clean_addresses(records: DataFrame, strict: bool = False) -> DataFrame:
    """Filter `parse_response_bodies` output to complete addresses, renaming and casting columns.

    Other columns are preserved. A record with a non-numeric key or postcode is dropped, or fails
    the job when `strict` is set.
    """
    numeric_cols = {
        name: to_number(F.col(name), strict) for name in ("identifier", "postnummer")
    }
    records = prevent_filter_pushdown(records, ADDRESS_HEADERS)
    non_null = rename_register_columns(drop_incomplete(records, ADDRESS_HEADERS))
    return drop_incomplete(non_null.withColumns(numeric_cols), list(numeric_cols))


def extract_addresses(responses: DataFrame) -> DataFrame:
    """Extract address table rows from the responses, preserving duplicates."""
    return clean_addresses(parse_response_bodies(responses)).select(*ADDRESS_COLUMNS)


def extract_requested_addresses(responses: DataFrame) -> DataFrame:
    """Extract complete addresses whose identifier matches the requested identifier."""
    return (
        clean_addresses(parse_response_bodies(responses))
        .where("identifier = requested")
        .drop("requested")
    )


def parse_unit_address(column: str) -> Column:
    """Return a bulk extract address struct with a numeric postcode, or null if incomplete."""
    raw = F.col(column)
    fields = {name: raw[name] for name in ADDRESS_FIELDS}
    normalized = {name: null_if_missing(value) for name, value in fields.items()}
    fields["postnummer"] = normalized["postnummer"] = to_number(raw["postnummer"])
    is_complete = reduce(
        operator.and_, (value.isNotNull() for value in normalized.values())
    )
    return F.when(
        is_complete, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def union_response_records(responses: DataFrame) -> DataFrame:
    """Combine records from successful responses of any layout into one wide table of strings."""
    key, *address_headers = ADDRESS_HEADERS
    responses = responses.select("response_id", "identifier", "status", "body")
    records = parse_response_bodies(
        responses, [key, *ATTRIBUTE_HEADERS, *address_headers]
    )
    # Deduplicate after parsing to avoid shuffling the headers.
    return (
        remove_from_column_names(records, ADDRESS_PREFIX)
        .select(
            "response_id",
            "record_no",
            "requested",
            key,
            *ATTRIBUTE_HEADERS,
            *ADDRESS_FIELDS
        )
        .distinct()
    )


def validate_address_records(responses: DataFrame) -> DataFrame:
    """Parse successful responses and add a rejection `reason` to each record.

    The reason is null for a complete address. A body without records yields one row with
    `record_no` 0. When the reason is `missing_field`, `missing_fields` lists the affected fields.
    """
    records = remove_from_column_names(
        parse_response_bodies(responses, diagnose=True), ADDRESS_PREFIX
    )
    null_field_names = (
        F.when(F.isnull(name), name) for name in (UNIT_NUMBER, *ADDRESS_FIELDS)
    )
    missing_fields = F.when(
        F.col("record_no") > 0, F.nullif(F.concat_ws(",", *null_field_names), F.lit(""))
    )
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("record_no") == 0, "no_records")
        .when(F.isnotnull("missing_fields"), "missing_field")
        .when(to_number(F.col(UNIT_NUMBER)).isNull(), "bad_key")
        .when(to_number(F.col("postnummer")).isNull(), "bad_postcode")
    )
    validated = records.withColumn("missing_fields", missing_fields).withColumn(
        "reason", reason
    )
    return validated.drop("readable", "ragged")


def select_valid_addresses(validated: DataFrame) -> DataFrame:
    """Select the records that passed validation and cast them to the address table schema."""
    return (
        validated.where(F.isnull("reason"))
        .withColumn("postnummer", F.col("postnummer").try_cast("bigint"))
        .select(
            F.col(UNIT_NUMBER).try_cast("bigint").alias("identifier"), *ADDRESS_FIELDS
        )
    )


def get_discarded_records(responses: DataFrame) -> DataFrame:
    """Return rejected records from each identifier's latest response, with the `raw_body`."""
    validated = validate_address_records(
        get_latest_responses(responses).withColumn("raw_body", F.col("body"))
    )
    return validated.where(F.isnotnull("reason")).selectExpr(
        "response_id",
        "record_no",
        "requested AS identifier",
        "reason",
        "missing_fields",
        "raw_body",
    )


def merge_lookups(existing: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge each identifier's latest definitive (found or gone) response into the address table.

    Rows for organisations no longer in the register are deleted. Complete addresses are upserted
    by identifier (`outcome` is `inserted` or `replaced`). All other rows are `kept`.
    """
    latest = get_latest_responses(
        responses.where(F.col("status").isin(FOUND_STATUS, *GONE_STATUSES))
    )
    incoming = checkpoint(extract_requested_addresses(latest).select(*ADDRESS_COLUMNS))
    deletes = latest.where(F.col("status").isin(*GONE_STATUSES))
    affected_keys = deletes.select("identifier").union(incoming.select("identifier"))
    unchanged = existing.select(*incoming.columns).join(
        affected_keys, "identifier", "left_anti"
    )
    upserts = with_exists_flag(incoming, existing, "identifier", "known").selectExpr(
        *incoming.columns, "if(known, 'replaced', 'inserted') AS outcome"
    )
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(upserts)
