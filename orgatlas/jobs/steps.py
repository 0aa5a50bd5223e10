"""Standalone jobs that run each address report and search step over the full input.

Use them to inspect a single step's output, for example to find which step drops a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.functions import encoders
from orgatlas.functions.numbers import to_number
from orgatlas.functions.patterns import matches_ignoring_ascii_case
from orgatlas.functions.text import null_if_missing
from orgatlas.jobs._inputs import (
    land_and_read_feed,
    init_live_store,
    read_directory,
    read_documents,
    make_replay_client,
)
from orgatlas.operators import columns
from orgatlas.operators.documents import parse_documents
from orgatlas.operators.ordering import with_row_number
from orgatlas.operators.sampling import draw
from orgatlas.pipelines.refresh import (
    ADDRESSES_TABLE,
    PARTICIPANTS_TABLE,
    SAMPLE_SIZE,
    load_participants,
)
from orgatlas.plans import addresses, directory, lookups, participants, search
from orgatlas.schemas import (
    ADDRESS_FIELDS,
    ADDRESS_PREFIX,
    ADDRESS_SCHEMA,
    DIRECTORY_COLUMNS,
    FLAG,
    PARTICIPANT_SCHEMA,
    UNIT_NUMBER,
    UNMARKED,
)
from orgatlas.scratch import checkpoint
from orgatlas.sources import exports
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "participant_feed")


def _read_stored_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_participants")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_responses")


def _read_address_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = addresses.parse_response_bodies(
        read_documents(spark, data_dir, "register_responses")
    )
    return columns.select_columns(records, addresses.ADDRESS_HEADERS)


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


# Candidate selection


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three required columns from the landed semicolon-delimited files."""
    records = participants.scan_records(land_and_read_feed(spark, data_dir))
    return records.select("identifier", "name", FLAG)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both downloads by column name; each has columns that the other lacks."""
    later_feed = participants.scan_records(
        read_documents(spark, data_dir, "feed_files")
    )
    return columns.union_by_name(_read_feed(spark, data_dir), later_feed)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the feed by ascending identifier, nulls last, breaking ties by line number."""
    return _read_feed(spark, data_dir).orderBy(
        F.asc_nulls_last("identifier"), "line_no"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by identifier, keeping the first row with all its columns."""
    return participants.deduplicate_feed(_read_feed(spark, data_dir))


def project_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed columns that are stored in the participant table."""
    return columns.select_columns(
        _read_feed(spark, data_dir), ["identifier", "name", FLAG]
    )


def count_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored participants flagged `Nei`."""
    return _read_stored_participants(spark, data_dir).agg(
        F.count_if(participants.is_lacking()).alias("n")
    )


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored participants to report candidates."""
    return participants.candidates(_read_stored_participants(spark, data_dir))


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 125 stored candidates."""
    return draw(filter_flag(spark, data_dir), "identifier", SAMPLE_SIZE)


# Register lookups


def fetch_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Send one request per stored candidate in a single pass and store the responses."""
    responses = make_replay_client(spark, data_dir).fetch(filter_flag(spark, data_dir))
    return Store(spark, output).write("answers", responses)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged response for each stored candidate."""
    return lookups.answers_for(
        _read_responses(spark, data_dir), filter_flag(spark, data_dir)
    )


def filter_lookup_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged responses with status 200."""
    return lookups.found(_read_responses(spark, data_dir))


# Address cleaning


def parse_csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse organisation records from the logged response bodies, regardless of status."""
    responses = read_documents(spark, data_dir, "register_responses")
    bodies = responses.select("response_id", "status", "body")
    return parse_documents(bodies, "body", [UNIT_NUMBER, "navn"])


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders such as `N/A` with null in the bulk extract's business addresses."""
    fields = (
        null_if_missing(F.col(ADDRESS_PREFIX + name)).alias(name)
        for name in ADDRESS_FIELDS
    )
    return read_table(spark, data_dir, "register_units").select(UNIT_NUMBER, *fields)


def project_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and the five address columns from the records of successful responses."""
    return _sanitize_column_names(_read_address_records(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop address records that are missing any of the six values."""
    return _sanitize_column_names(
        columns.drop_incomplete(_read_address_records(spark, data_dir))
    )


def rename_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the address prefix from the records' column names."""
    return columns.remove_from_column_names(
        _read_address_records(spark, data_dir), ADDRESS_PREFIX
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the records' columns to match the address table schema."""
    return addresses.rename_register_columns(_read_address_records(spark, data_dir))


def cast_postnummer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's postcode both as raw text and cast to a number."""
    raw_postcode = F.col("postnummer")
    return rename_columns(spark, data_dir).select(
        "identifier",
        raw_postcode.alias("postnummer_text"),
        to_number(raw_postcode).alias("postnummer"),
    )


# Storage


def rebuild_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the participant table from the feed, unmarked, and empty the address table."""
    with init_live_store(
        spark, data_dir, output, PARTICIPANTS_TABLE, ADDRESSES_TABLE
    ).update() as update:
        update.create(ADDRESSES_TABLE, ADDRESS_SCHEMA)
        return load_participants(update, dedup_by_key(spark, data_dir))


def append_with_defaults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed's new participants to the stored ones, using the default for `sanitized`."""
    stored_participants = _read_stored_participants(spark, data_dir)
    new_participants = participants.drop_null_identifiers(
        dedup_by_key(spark, data_dir)
    ).join(stored_participants, "identifier", "left_anti")
    with Store(spark, output).update() as update:
        update.create(
            PARTICIPANTS_TABLE, PARTICIPANT_SCHEMA, defaults={"sanitized": UNMARKED}
        )
        update.append(PARTICIPANTS_TABLE, stored_participants)
        update.append(
            PARTICIPANTS_TABLE, new_participants.select(FLAG, "name", "identifier")
        )
        return update.read(PARTICIPANTS_TABLE)


def append_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an address table from the stored rows, then append the addresses from lookups."""
    with Store(spark).update() as update:
        update.append(ADDRESSES_TABLE, read_table(spark, data_dir, "stored_addresses"))
        update.append(
            ADDRESSES_TABLE, addresses.extract_addresses(lookup_join(spark, data_dir))
        )
        return update.read(ADDRESSES_TABLE)


def scan_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the full address table from the store."""
    return init_live_store(spark, data_dir, output, ADDRESSES_TABLE).read(
        ADDRESSES_TABLE
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage row counts for a dry run of the stored candidates' lookups."""
    ok_responses = checkpoint(lookups.found(lookup_join(spark, data_dir)))
    clean_addresses = checkpoint(addresses.extract_addresses(ok_responses))
    return columns.count_rows(
        {
            "lookups_ok": ok_responses,
            "clean_addresses": clean_addresses,
            "stored_addresses": read_table(spark, data_dir, "stored_addresses"),
            "exported": directory.join_participant_names(
                _read_stored_participants(spark, data_dir), clean_addresses
            ),
        }
    )


# Search


def filter_sanitized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored participants that are marked as having an address."""
    return directory.filter_marked(_read_stored_participants(spark, data_dir))


def join_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full directory."""
    return read_directory(spark, data_dir)


def like_ascii_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each participant matches when its official name is the search pattern."""
    units = read_table(spark, data_dir, "register_units")
    joined = _read_stored_participants(spark, data_dir).join(
        units, F.col("identifier") == F.col(UNIT_NUMBER)
    )
    is_match = matches_ignoring_ascii_case(F.col("name"), F.col("navn"))
    return joined.select("identifier", "name", "navn", is_match.alias("found"))


def _search_by_filter(
    spark: SparkSession, data_dir: str, filter_name: str
) -> DataFrame:
    """Run the saved searches that use the given filter, applying only that filter."""
    searches = read_table(spark, data_dir, "saved_searches").where(
        search.is_active(filter_name)
    )
    return search.run_searches(
        searches.select("search_id", filter_name), read_directory(spark, data_dir)
    )


def search_postnummer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its postcode filter."""
    return _search_by_filter(spark, data_dir, "postnummer")


def search_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its name pattern."""
    return _search_by_filter(spark, data_dir, "name")


def search_adresse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its street pattern."""
    return _search_by_filter(spark, data_dir, "adresse")


def search_poststed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its town pattern."""
    return _search_by_filter(spark, data_dir, "poststed")


def search_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its country pattern."""
    return _search_by_filter(spark, data_dir, "land")


def search_landkode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its country code pattern."""
    return _search_by_filter(spark, data_dir, "landkode")


def search_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with only its organisation number filter."""
    return _search_by_filter(spark, data_dir, "identifier")


def search_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search with all its filters. A search with no filters matches every row."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.run_searches(searches, read_directory(spark, data_dir))


# Encoding and export


def encode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each directory row as a CSV record."""
    line = encoders.to_csv_record(DIRECTORY_COLUMNS)
    return read_directory(spark, data_dir).select(line.alias("line"))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each directory row as a JSON object."""
    line = encoders.to_json_object(DIRECTORY_COLUMNS)
    return read_directory(spark, data_dir).select(line.alias("line"))


def encode_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each directory row as an HTML table row, with its index."""
    index_col = exports.ROW_INDEX
    indexed = with_row_number(
        directory.sort_for_export(read_directory(spark, data_dir)), index_col, start=0
    )
    return indexed.select(
        index_col, encoders.to_html_row(index_col, DIRECTORY_COLUMNS).alias("line")
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the directory as CSV and read it back."""
    directory_df = read_directory(spark, data_dir)
    with Store(spark, output).export("directory_csv") as folder:
        exports.write_csv(directory.sort_for_export(directory_df), folder)
    return exports.read_csv(spark, folder, directory_df.schema)


def export_encoded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the directory in all three formats, read each back and union the results."""
    directory_df = checkpoint(
        directory.sort_for_export(read_directory(spark, data_dir))
    )
    round_trip_dfs = []
    with Store(spark, output).update() as update:
        for fmt in encoders.FORMATS:
            folder = update.replace_export(f"directory_{fmt}")
            reader = exports.READERS[exports.write_encoded(directory_df, folder, fmt)]
            round_trip_dfs.append(
                reader(spark, folder, directory_df.schema).withColumn(
                    "format", F.lit(fmt)
                )
            )
    return columns.union_by_name(*round_trip_dfs)
