"""Exports for external consumers. Each export replaces its previous version on commit."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.encoders import FORMATS, content_type, format_of
from orgatlas.operators.columns import union_by_name
from orgatlas.operators.ordering import DistributedWindow, sum_before, with_row_ids
from orgatlas.parallel import run_concurrently, repartition_for_fan_out
from orgatlas.plans.directory import EXPORT_ORDER
from orgatlas.plans.search import is_rejected, run_searches
from orgatlas.schemas import DIRECTORY_COLUMNS
from orgatlas.scratch import checkpoint
from orgatlas.sources import exports
from orgatlas.sources.store import Store

ADDED_EXPORT = "directory_added_csv"
WITHDRAWN_EXPORT = "directory_withdrawn_csv"
SEARCH_RESULTS_EXPORT = "search_answers"
LABELS_EXPORT = "mailing_labels_csv"

COPIES_PER_BLOCK = 100_000


def publish_labels(store: Store, labels: DataFrame) -> None:
    """Write sorted mailing labels, with one `country=<code>` partition per exact country code.

    Only uppercase letters and digits are path-safe on every file system. Other codes are reduced
    to their alphanumeric characters, truncated, and suffixed with a hash to avoid collisions.
    """
    code = F.col("landkode")
    prefix = F.left(F.regexp_replace(code, "[^A-Za-z0-9]", ""), F.lit(8))
    country = F.when(code.rlike(r"\A[A-Z0-9]{1,8}\z"), code).otherwise(
        F.concat(prefix, F.lit("-"), F.md5(code))
    )
    sorted_labels = labels.withColumn("country", country).sortWithinPartitions(
        "country", "batch_no", "place"
    )
    with store.export(LABELS_EXPORT) as folder:
        exports.write_csv(sorted_labels, folder, by=["country"])


def publish_differences(store: Store, diff: DataFrame) -> DataFrame:
    """Export added and withdrawn rows, repeating each by the difference in its counts."""
    diff = checkpoint(diff)
    added = _replicate_rows(diff, "n_new - n_old")
    withdrawn = _replicate_rows(diff, "n_old - n_new")
    with store.update() as update:
        run_concurrently(
            store.spark,
            lambda: exports.write_csv(added, update.replace_export(ADDED_EXPORT)),
            lambda: exports.write_csv(
                withdrawn, update.replace_export(WITHDRAWN_EXPORT)
            ),
        )
    return diff


def _replicate_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row `copies` times, repartitioning blocks after the first to avoid skew."""
    df = df.withColumn("copies", F.expr(copies)).where("copies > 0")
    overflow_blocks = df.where(F.col("copies") > COPIES_PER_BLOCK).selectExpr(
        "*",
        f"explode(sequence({COPIES_PER_BLOCK + 1}, copies, {COPIES_PER_BLOCK})) AS start",
    )
    return (
        df.withColumn("start", F.lit(1))
        .union(repartition_for_fan_out(overflow_blocks, "start"))
        .selectExpr(
            "*",
            f"explode(sequence(start, least(copies, start + {COPIES_PER_BLOCK - 1})))",
        )
        .select(*DIRECTORY_COLUMNS)
    )


def publish_search_results(
    store: Store, searches: DataFrame, directory: DataFrame
) -> DataFrame:
    """Write each accepted search's results to `format=<f>/search_id=<id>/`, even when empty.

    Returns one row per search, with statistics computed by reading the files back. Searches with
    the same format share one write, so the job count does not grow with the number of searches.
    """
    requests = searches.select(
        "search_id",
        format_of("encoding").alias("format"),
        is_rejected().alias("rejected"),
    )
    accepted = requests.where("NOT rejected").drop("rejected")
    matches = with_row_ids(
        run_searches(searches, directory).join(accepted, "search_id"), "row_id"
    )
    with store.update() as update:
        folder = update.replace_export(SEARCH_RESULTS_EXPORT)
        _write_search_results(accepted, matches, folder)

    partition_schema = accepted.select("search_id").schema
    exported = union_by_name(
        *(
            exports.READERS[fmt](
                store.spark,
                f"{folder}/format={fmt}",
                directory.schema,
                partition_schema,
            )
            for fmt in FORMATS
        )
    )
    stats = exported.groupBy("search_id").agg(
        F.count("*").alias("n_rows"),
        F.min("identifier").alias("min_identifier"),
        F.max("identifier").alias("max_identifier"),
    )
    return requests.join(stats, "search_id", "left").select(
        "search_id",
        "format",
        content_type("format").alias("content_type"),
        "rejected",
        F.expr("if(rejected, NULL, coalesce(n_rows, 0)) AS n_rows"),
        "min_identifier",
        "max_identifier",
    )


def _write_search_results(accepted: DataFrame, matches: DataFrame, folder: str) -> None:
    sort_cols = [*EXPORT_ORDER, "row_id"]
    is_html = F.col("format") == "html"

    def write_records(fmt: str, write_fn: Callable) -> None:
        sorted_matches = matches.where(F.col("format") == fmt).orderBy(
            "search_id", *sort_cols
        )
        write_fn(
            sorted_matches.drop("format", "row_id"),
            f"{folder}/format={fmt}",
            by=["search_id"],
        )

    def write_html_tables() -> None:
        window = DistributedWindow.of(matches.where(is_html), ["search_id"], sort_cols)
        indexed = window.measure(**{exports.ROW_INDEX: sum_before(1)}).rows
        searches = accepted.where(is_html).select("search_id")
        exports.write_html(
            indexed.drop("format", "row_id"), f"{folder}/format=html", searches
        )

    run_concurrently(
        matches.sparkSession,
        lambda: write_records("csv", exports.write_csv),
        lambda: write_records("json", exports.write_json),
        write_html_tables,
    )

    # Spark writes no partition for an empty result, so add a header-only CSV or a blank JSON file.
    unmatched = accepted.where(~is_html).join(
        matches.select("search_id").distinct(), "search_id", "left_anti"
    )
    text = F.when(F.col("format") == "csv", ",".join(DIRECTORY_COLUMNS)).otherwise("")
    placeholder_writer = unmatched.withColumn("value", text).write.mode("append")
    placeholder_writer.partitionBy("format", "search_id").text(folder)
