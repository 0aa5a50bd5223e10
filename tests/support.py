"""Helpers for comparing results and writing small input datasets."""

import csv
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orgatlas.schemas import DIRECTORY_COLUMNS, INPUT_SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert collect_sorted_rows(df) == sorted(expected, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of `tasks`, `rows_read` and `bytes_shuffled`, filled from an event log on exit."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    work = Counter()
    folder.mkdir(parents=True)
    conf = spark_context.getConf()
    for conf_key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(conf_key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield work
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            work["tasks"] += 1
            work["rows_read"] += metrics["Input Metrics"]["Records Read"]
            work["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def list_part_files(folder: str | Path) -> list[Path]:
    """Return the part files in an output directory, sorted by name."""
    return sorted(Path(folder).glob("part-*"))


def csv_rows(folder: str | Path) -> list[tuple]:
    """Read the rows of a directory export in order, asserting that every file has the header."""
    rows = []
    assert list_part_files(folder)
    for path in list_part_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = map(tuple, csv.reader(file, strict=True))
        assert header == DIRECTORY_COLUMNS
        rows += records
    return rows


def write_inputs(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the input tables as Parquet, leaving omitted ones empty. Requires a SparkSession."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds to ignore Spark and DuckDB time zone differences."""
    fields = [
        (field.name, pa.int64() if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert actual.schema == expected.schema
    actual_rows, expected_rows = (
        Counter(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, f"surplus: {extra[:3]}, lost: {missing[:3]}"


@contextmanager
def in_background(work: Callable, keys: Iterable) -> Iterator[dict[object, Future]]:
    """Submit `work` to a thread pool for each key and yield the futures by key.

    Small Spark jobs spend most of their time waiting, so they benefit from running concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {key: pool.submit(work, key) for key in keys}
    finally:
        pool.shutdown(cancel_futures=True)
