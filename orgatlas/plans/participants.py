"""Parse feed downloads, deduplicate them by identifier and update the participant list.

A *participant* is an identifier's first row in a download. A *candidate* is a participant that
has an identifier and whose credit note flag is exactly `Nei`. Deduplication always runs before
filtering on the flag, because duplicate lines can have conflicting values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import Dialect
from orgatlas.functions.numbers import to_number
from orgatlas.functions.times import to_iso_date
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.documents import parse_documents, split_documents
from orgatlas.operators.joins import with_exists_flag
from orgatlas.operators.ordering import with_row_number
from orgatlas.operators.sampling import DEFAULT_SEED, draw
from orgatlas.schemas import CAPABILITIES, FLAG, LACKING, MARKED, UNMARKED

# Map column names to their header names in the feed files.
REQUIRED_HEADERS = {"identifier_text": "identifier", "name": "name", FLAG: FLAG.upper()}
KNOWN_HEADERS = {
    "identifier_text": "identifier",
    "name": "name",
    "provider": "provider",
    "registered_on": "registered_on",
    **{capability: capability.upper() for capability in CAPABILITIES},
    "merknad": "merknad",
}
# Files without a number in their name sort first, ordered by file name.
FILE_ORDER = ("file_id", "file", "record_no")
SEEDED_ROWS = 100


def is_lacking(flag_col: str = FLAG) -> Column:
    """Return whether the flag is exactly `Nei` (case-sensitive). A null flag gives false."""
    return F.col(flag_col).eqNullSafe(LACKING)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the row with the lowest `line_no` per identifier; null identifiers form one group."""
    return first_per_key(feed, ["identifier"], ["line_no"])


def drop_null_identifiers(df: DataFrame) -> DataFrame:
    """Drop rows with a null identifier."""
    return df.where(F.isnotnull("identifier"))


def candidates(participants: DataFrame, flag_col: str = FLAG) -> DataFrame:
    """Return the `identifier` and `name` of the participants that lack the capability."""
    return (
        drop_null_identifiers(participants)
        .where(F.col(flag_col) == LACKING)
        .select("identifier", "name")
    )


def get_feed_candidates(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed download and return its candidates."""
    # Reducing the flag to a boolean allows hash aggregation when the name column is pruned.
    lines = drop_null_identifiers(feed).select(
        "identifier", "line_no", "name", is_lacking().alias("lacks")
    )
    return deduplicate_feed(lines).where("lacks").select("identifier", "name")


def _ensure_documents(files: DataFrame) -> DataFrame:
    """Convert a table of whole files (file_id, content) to the feed reader's schema, if needed."""
    if "file" in files.columns:
        return files
    return files.selectExpr(
        "file_id",
        "string(NULL) AS file",
        "0 AS records_before",
        "content",
        "false AS undecodable",
    )


def _parse_files(
    files: DataFrame,
    headers: Mapping[str, str],
    dialect: Dialect,
    diagnose: bool = False,
) -> DataFrame:
    """Parse whole files or file chunks; `record_no` is always relative to the whole file."""
    records = parse_documents(
        _ensure_documents(files),
        "content",
        headers,
        separator=dialect.separator,
        missing=dialect.missing,
        diagnose=diagnose,
    )
    return records.withColumn(
        "record_no", F.expr("if(record_no = 0, 0, records_before + record_no)")
    )


def _file_problem(is_readable: Column) -> Column:
    return F.when(F.col("undecodable"), "undecodable").when(~is_readable, "unreadable")


def scan_records(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse all feed records into a common typed schema, regardless of each file's layout."""
    records = _parse_files(files, KNOWN_HEADERS, dialect)
    _, *other_cols = KNOWN_HEADERS
    return records.withColumn(
        "registered_on", to_iso_date(F.col("registered_on"))
    ).select(
        "file_id",
        "record_no",
        "identifier_text",
        to_number(F.col("identifier_text")).alias("identifier"),
        *other_cols,
    )


def validate_feed_records(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse the required columns and report `missing_identifier` or `bad_identifier` in `problem`.

    A file that is `undecodable` or otherwise `unreadable` yields one row with `record_no` 0.
    """
    records = _parse_files(files, REQUIRED_HEADERS, dialect, diagnose=True)
    problem = (
        _file_problem(F.col("readable"))
        .when(F.isnull("identifier_text"), "missing_identifier")
        .when(F.isnull("identifier"), "bad_identifier")
    )
    return (
        records.where("record_no > 0 OR NOT readable")
        .withColumn("identifier", to_number(F.col("identifier_text")))
        .select(*FILE_ORDER, "identifier", *REQUIRED_HEADERS, problem.alias("problem"))
    )


def find_corrupt_files(files: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each corrupt file with its `problem`: `undecodable`, `unreadable` or `lacks_column`."""
    documents = split_documents(_ensure_documents(files), "content", dialect.separator)
    missing_headers = F.array_except(F.lit(list(REQUIRED_HEADERS.values())), "header")
    problem = _file_problem(F.isnotnull("header")).when(
        F.array_size(missing_headers) > 0, "lacks_column"
    )
    problems = documents.groupBy("file_id", "file").agg(F.min(problem).alias("problem"))
    return problems.where("problem IS NOT NULL").withColumn("record_no", F.lit(0))


def deduplicate_valid_records(records: DataFrame) -> DataFrame:
    """Return the first validated record for each numeric identifier."""
    deduplicated = first_per_key(
        drop_null_identifiers(records), ["identifier"], FILE_ORDER
    )
    return deduplicated.select("identifier", "name", FLAG)


def build_sorted_list(feed: DataFrame) -> DataFrame:
    """Return the participants sorted by ascending identifier, nulls last, with their `position`."""
    columns = ["identifier", "line_no", "name", FLAG]
    sorted_participants = deduplicate_feed(feed.select(*columns)).orderBy(
        F.asc_nulls_last("identifier")
    )
    return with_row_number(sorted_participants, "position").select("position", *columns)


def seed_flag_if_none(
    participants: DataFrame, size: int = SEEDED_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """If no participant is flagged `Nei`, flag a sample of `size` and mark those rows `seeded`.

    This creates synthetic data so that a demo has results even if no one lacks the capability.
    """
    if not participants.where(F.col(FLAG) == LACKING).isEmpty():
        return participants.withColumn("seeded", F.lit(False))
    sampled = draw(
        drop_null_identifiers(participants).select("identifier"),
        "identifier",
        size,
        seed,
    )
    return with_exists_flag(participants, sampled, "identifier", "seeded").withColumn(
        FLAG, F.when(F.col("seeded"), LACKING).otherwise(F.col(FLAG))
    )


def mark_sanitized(participants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Set `sanitized` to `yes` for participants with an address; leave other rows unchanged."""
    sanitized = F.when(F.col("has_address"), MARKED).otherwise(F.col("sanitized"))
    with_address_flag = with_exists_flag(
        participants, addresses, "identifier", "has_address"
    )
    return with_address_flag.withColumn("sanitized", sanitized).select(
        *participants.columns
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Full outer join on identifier, with each side's name and flag in structs `old` and `new`."""
    values = F.struct("name", FLAG)
    return (
        drop_null_identifiers(old)
        .select("identifier", values.alias("old"), *passthrough_cols)
        .join(
            drop_null_identifiers(new).select("identifier", values.alias("new")),
            "identifier",
            "full",
        )
    )


def merge_download(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Upsert a download's names and flags into the stored participants, preserving `sanitized`.

    `outcome` is `inserted`, `updated`, `unchanged`, or `absent` for rows not in the download.
    """
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = _join_old_and_new(stored, downloaded, ["sanitized"])
    return merged.withColumn("current", F.coalesce(new, old)).select(
        "identifier",
        "current.*",
        F.coalesce("sanitized", F.lit(UNMARKED)).alias("sanitized"),
        outcome.alias("outcome"),
    )


def compare_downloads(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the participants that were `added`, `removed` or `changed` between two downloads."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _join_old_and_new(earlier, later)
        .where(~old.eqNullSafe(new))
        .select(
            "identifier",
            change_type.alias("difference"),
            old["name"].alias("old_name"),
            new["name"].alias("new_name"),
            old[FLAG].alias("old_flag"),
            new[FLAG].alias("new_flag"),
        )
    )
