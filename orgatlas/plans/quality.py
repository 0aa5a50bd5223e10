"""Data quality checks for the feed, the register's documents and the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import unescape_quotes
from orgatlas.functions.numbers import has_nine_digits, passes_check_digit, to_number
from orgatlas.functions.text import fold
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.documents import (
    explode_records,
    get_field_value,
    split_documents,
)
from orgatlas.operators.joins import split_by_keys, with_group_totals
from orgatlas.plans.addresses import parse_unit_address
from orgatlas.plans.lookups import found
from orgatlas.plans.participants import (
    REQUIRED_HEADERS,
    drop_null_identifiers,
    is_lacking,
)
from orgatlas.schemas import ADDRESS_FIELDS, FLAG, HOME_COUNTRY, MARKED, UNIT_NUMBER
from orgatlas.scratch import checkpoint


def file_verdicts(files: DataFrame) -> DataFrame:
    """Return each feed file's validation status, malformed record counts and `duplicate_of`."""
    required_headers = F.array(*map(F.lit, REQUIRED_HEADERS.values()))
    status = (
        F.when(F.isnull("header"), "unreadable")
        .when(
            F.array_size(F.array_except(required_headers, "header")) > 0,
            "missing_column",
        )
        .when(F.array_size("records") == 0, "no_records")
        .otherwise("ok")
    )
    # Compare files by digest to avoid shuffling their content. Null content never matches.
    digest = F.coalesce(F.sha2("content", 256), F.col("file_id").cast("string"))
    documents = split_documents(files, "content").select(
        "file_id",
        "records",
        status.alias("verdict"),
        digest.alias("digest"),
        F.array_size("header").alias("width"),
        (F.array_position("header", "identifier").cast("int") - 1).alias("key_index"),
    )
    is_record = F.col("record_no") > 0
    has_invalid_key = to_number(get_field_value(F.col("key_index"))).isNull()
    file_stats = checkpoint(
        explode_records(documents, keep_empty=True)
        .groupBy("file_id", "verdict", "digest")
        .agg(
            F.count_if(is_record).alias("n_records"),
            F.count_if(F.array_size("fields") != F.col("width")).alias("n_ragged"),
            F.count_if(is_record & has_invalid_key).alias("n_bad_identifier"),
        )
    )
    with_first_file_id = with_group_totals(
        file_stats, ["digest"], ["file_id"], least={"first": "file_id"}
    )
    return with_first_file_id.select(
        *file_stats.drop("digest").columns,
        F.nullif("first", "file_id").alias("duplicate_of"),
    )


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Summarise duplicate identifiers; `contested` means their lines disagree on candidate status."""
    # Pre-aggregate exact duplicates, so the two distinct counts expand only distinct variants.
    variants = (
        drop_null_identifiers(feed)
        .groupBy("identifier", "name", "provider", FLAG)
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    return (
        variants.groupBy("identifier")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("provider").alias("n_providers"),
            F.sum(F.when(is_lacking(), F.col("n")).otherwise(0)).alias("n_nei"),
            F.min_by(FLAG, "first").alias("first_flag"),
            F.max_by(FLAG, "last").alias("last_flag"),
        )
        .where("n_lines > 1")
        .withColumn("contested", F.expr("n_nei > 0 AND n_nei < n_lines"))
    )


def identifier_error(identifier: Column) -> Column:
    """Return `bad_length` or `bad_check_digit`, or null for a well-formed organisation number."""
    return F.when(~has_nine_digits(identifier), "bad_length").when(
        ~passes_check_digit(identifier), "bad_check_digit"
    )


def validate_identifiers(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Check whether each identifier in the feed is well-formed and exists in the register."""
    identifiers = (
        drop_null_identifiers(feed)
        .groupBy("identifier")
        .agg(F.count("*").alias("n_lines"))
    )
    join_condition = F.col("identifier") == F.col(UNIT_NUMBER)
    status = identifier_error(F.col("identifier")).when(
        F.isnull(UNIT_NUMBER), "not_in_register"
    )
    return identifiers.join(units.select(UNIT_NUMBER), join_condition, "left").select(
        "identifier", status.otherwise("ok").alias("verdict"), "n_lines"
    )


def find_postcode_problems(addresses: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Find domestic addresses with an unknown postcode or a town that does not match the postcode."""
    town = F.col("poststed")
    official_town = F.col("official_poststed")
    problem = (
        F.when(official_town.isNull(), "unknown_postcode")
        .when(F.lower(F.trim(town)) == F.lower(F.trim(official_town)), "town_spelling")
        .otherwise("town_mismatch")
    )
    town_lookup = postcodes.select("postnummer", town.alias("official_poststed"))
    return (
        addresses.where(F.col("landkode") == HOME_COUNTRY)
        .join(town_lookup, "postnummer", "left")
        .where(~town.eqNullSafe(official_town))
        .groupBy(
            "identifier", "postnummer", town, problem.alias("problem"), official_town
        )
        .agg(F.count("*").alias("n_rows"))
    )


def find_outdated_addresses(addresses: DataFrame, units: DataFrame) -> DataFrame:
    """Find stored addresses that differ from the bulk extract's business address and return both.

    `difference` is the first of `country`, `postcode` and `street` that differs. Street comparison
    ignores case and spacing. Units that are missing or have no complete address are skipped.
    """
    current_addresses = units.select(
        F.col(UNIT_NUMBER).alias("identifier"),
        parse_unit_address("forretningsadresse").alias("current"),
    ).where("current IS NOT NULL")
    difference = (
        F.when(F.col("landkode") != F.col("current.landkode"), "country")
        .when(F.col("postnummer") != F.col("current.postnummer"), "postcode")
        .when(fold("adresse") != fold("current.adresse"), "street")
    )
    compared = addresses.join(current_addresses, "identifier").select(
        "identifier",
        difference.alias("difference"),
        *ADDRESS_FIELDS,
        *(F.col(f"current.{name}").alias(f"current_{name}") for name in ADDRESS_FIELDS),
    )
    return compared.where("difference IS NOT NULL")


def find_integrity_issues(participants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cross-check the participant and address tables, returning one row per identifier and `issue`."""
    address_counts = (
        addresses.groupBy("identifier", *ADDRESS_FIELDS)
        .count()
        .groupBy("identifier")
        .agg(F.sum("count").alias("n_addresses"), F.count("*").alias("n_different"))
    )
    n_addresses = F.col("n_addresses")
    n_distinct = F.col("n_different")
    is_marked = F.col("sanitized") == MARKED
    issue_conditions = {
        "orphan_address": F.isnull("sanitized"),
        "marked_without_address": is_marked & (n_addresses == 0),
        "address_not_marked": ~is_marked & (n_addresses > 0),
        "marked_not_lacking": is_marked & ~is_lacking(),
        "repeated_address": n_addresses > n_distinct,
        "several_addresses": n_distinct > 1,
    }
    detected_issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        drop_null_identifiers(participants)
        .join(address_counts, "identifier", "full")
        .fillna({"n_addresses": 0})
        .select("identifier", F.explode(detected_issues).alias("issue"), n_addresses)
        .where("issue IS NOT NULL")
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`, finding duplicate IDs first to avoid shuffling most bodies."""
    duplicate_ids = responses.groupBy("response_id").count().where("count > 1")
    possible_duplicates, unique_responses = split_by_keys(
        responses, duplicate_ids, "response_id"
    )
    # `first_per_key` skips rows with a null timestamp, so drop them here too for consistency.
    unique_responses = unique_responses.where("fetched_at IS NOT NULL")
    return unique_responses.unionByName(
        first_per_key(possible_duplicates, ["response_id"], ["fetched_at"])
    )


def profile_columns(responses: DataFrame) -> DataFrame:
    """Profile each column in the register's documents: first and last seen, and value statistics."""
    unique_responses = _deduplicate_responses(found(responses))
    documents = split_documents(unique_responses, "body").select(
        "fetched_at", "header", "records"
    )
    # Explode each record into one row per column plus a header row at index -1. Only the header row
    # keeps the timestamp, so it is aggregated per layout, not shuffled with every distinct value.
    is_header = F.col("index") < 0
    cells = (
        explode_records(documents, keep_empty=True)
        .withColumn("index", F.expr("explode(sequence(-1, array_size(header) - 1))"))
        .withColumn("raw_name", F.get("header", "index"))
        .where(is_header | F.expr("array_position(header, raw_name) = index + 1"))
        .withColumns(
            {name: F.when(is_header, F.col(name)) for name in ("header", "fetched_at")}
        )
        .withColumn("value", get_field_value(F.col("index")))
    )
    partial_stats = cells.groupBy("header", "raw_name", "value").agg(
        F.count_if(is_header & (F.col("record_no") <= 1)).alias("n_documents"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_if(~is_header & (F.col("record_no") > 0)).alias("n_records"),
    )
    column_names = F.coalesce(F.array_distinct("header"), F.array("raw_name"))
    column_stats = partial_stats.withColumn("raw_name", F.explode(column_names))
    return column_stats.groupBy(
        unescape_quotes(F.col("raw_name")).alias("column_name")
    ).agg(
        F.sum("n_documents").alias("n_documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_records").alias("n_records"),
        F.sum(F.when(F.isnull("value"), F.col("n_records")).otherwise(0)).alias(
            "n_missing"
        ),
        F.count("value").alias("n_distinct"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )
