"""Jobs that run directory searches and analyse the search log."""

from pyspark.sql import DataFrame, SparkSession

from orgatlas.jobs._inputs import read_directory
from orgatlas.pipelines.publishing import publish_search_results
from orgatlas.plans import search, search_log
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables


def directory_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the directory rows that match each saved search.

    Rejected searches are written to the table `rejected_searches` and do not stop the others. For
    a single search, see `orgatlas.plans.search.search` or `python -m orgatlas search`.
    """
    searches = read_table(spark, data_dir, "saved_searches")
    Store(spark, output).write(
        "rejected_searches", searches.where(search.is_rejected())
    )
    return search.run_searches(searches, read_directory(spark, data_dir))


def search_response_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each saved search's results as requested (CSV, HTML or JSON) and return a summary."""
    searches = read_table(spark, data_dir, "saved_searches")
    return publish_search_results(
        Store(spark, output), searches, read_directory(spark, data_dir)
    )


def search_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directory rows that match each logged request."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.count_matches(requests, read_directory(spark, data_dir))


def search_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest directory name for each searched name with no matches."""
    requests = read_table(spark, data_dir, "search_requests")
    return search_log.suggest_names(requests, read_directory(spark, data_dir))


def search_argument_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged arguments that were ignored or rejected, or that look like injection attempts."""
    return search_log.find_argument_problems(
        read_table(spark, data_dir, "search_requests")
    )


def search_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the register data as of each search by organisation number."""
    requests, responses = read_tables(
        spark, data_dir, "search_requests", "register_responses"
    )
    return search_log.compute_lookup_freshness(requests, responses)


def approx_frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 1% of a filter's uses, as candidates for precomputation."""
    return search_log.find_frequent_terms(
        read_table(spark, data_dir, "search_requests")
    )
