"""Input helpers shared by several jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orgatlas.parallel import run_concurrently, ensure_min_parallelism
from orgatlas.pipelines.refresh import LookupFn
from orgatlas.plans.directory import directory
from orgatlas.plans.lookups import answers_for
from orgatlas.scratch import create_temp_folder
from orgatlas.sources.feed import land_files, read_files
from orgatlas.sources.register import RecordedTransport, RegisterClient
from orgatlas.sources.store import Store
from orgatlas.sources.tables import read_table, read_tables

URL_TEMPLATE = "https://register.example/enhet/{identifier}.csv"


def read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the participant and address tables written by previous runs."""
    return read_tables(spark, data_dir, "stored_participants", "stored_addresses")


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directory from the stored participant and address tables."""
    return directory(*read_stored_tables(spark, data_dir))


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of CSV documents with enough partitions to parse them all in parallel."""
    return ensure_min_parallelism(read_table(spark, data_dir, table_name))


def land_and_read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived download to a landing folder as CSV files and read them back."""
    landing_dir = create_temp_folder(spark, "landing")
    land_files(read_table(spark, data_dir, "feed_files"), landing_dir)
    return read_files(spark, landing_dir)


def make_response_log_lookup(spark: SparkSession, data_dir: str) -> LookupFn:
    """Return a function that looks up keys in the register response log."""
    return partial(answers_for, read_table(spark, data_dir, "register_responses"))


def make_replay_client(spark: SparkSession, data_dir: str) -> RegisterClient:
    """Create an offline client that replays the latest logged response for each identifier."""
    return RegisterClient(
        URL_TEMPLATE, RecordedTransport(make_response_log_lookup(spark, data_dir))
    )


def init_live_store(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Store:
    """Open the store at `output`, initializing any missing `tables` from the input data."""
    store = Store(spark, output)
    missing_tables = [name for name in tables if name not in store.snapshot()]
    if missing_tables:
        with store.update() as update:
            inputs = {
                name: read_table(spark, data_dir, f"stored_{name}")
                for name in missing_tables
            }
            run_concurrently(
                spark, *(partial(update.replace, *item) for item in inputs.items())
            )
    return store
