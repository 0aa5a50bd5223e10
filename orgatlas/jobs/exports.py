"""Jobs that export the directory as files for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.functions.encoders import to_html_row
from orgatlas.jobs._inputs import read_directory, read_stored_tables
from orgatlas.operators.ordering import with_row_number
from orgatlas.pipelines.publishing import publish_differences, publish_labels
from orgatlas.plans.directory import preview_refresh, diff_directories, sort_for_export
from orgatlas.plans.reports import build_mailing_labels
from orgatlas.schemas import DIRECTORY_COLUMNS
from orgatlas.sources import exports
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_tables


def directory_export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the directory as CSV, sorted by identifier, and return the written records.

    The export is published only if its files match the directory when parsed back.
    """
    with Store(spark, output).export("directory_csv") as export_dir:
        exports.write_verified_csv(
            sort_for_export(read_directory(spark, data_dir)), export_dir
        )
    identifier = F.substring_index("line", ",", 1).cast("bigint")
    return exports.read_csv_records(spark, export_dir).select(
        identifier.alias("identifier"), "line"
    )


def directory_export_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the directory as JSON Lines and return each line with its parsed values."""
    directory = read_directory(spark, data_dir)
    with Store(spark, output).export("directory_json") as export_dir:
        exports.write_json(directory, export_dir)
    return exports.read_json_lines(spark, export_dir, directory.schema)


def directory_export_html(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the directory as fragments of a single HTML table and return the indexed rows."""
    index_col = exports.ROW_INDEX
    indexed = with_row_number(
        sort_for_export(read_directory(spark, data_dir)), index_col, start=0
    )
    with Store(spark, output).export("directory_html") as export_dir:
        exports.write_html(indexed, export_dir)
    return indexed.select(
        index_col, "identifier", to_html_row(index_col, DIRECTORY_COLUMNS).alias("line")
    )


def directory_delta_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export only the rows that a full refresh would add to or remove from the directory."""
    refreshed = preview_refresh(
        *read_tables(spark, data_dir, "participant_feed", "register_responses")
    )
    changes = diff_directories(read_directory(spark, data_dir), refreshed)
    return publish_differences(Store(spark, output), changes)


def mailing_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the directory's mailing labels, partitioned by country, in batches of 500 by postcode."""
    labels = build_mailing_labels(*read_stored_tables(spark, data_dir))
    publish_labels(Store(spark, output), labels)
    return labels
