"""Write results as folders of CSV, JSON or HTML part files, and read them back.

Row order is preserved when part files are read in file name order. The writers fail if the folder
already exists; `Update.replace_export` provides a new folder that replaces the old one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgatlas.functions import encoders
from orgatlas.operators.columns import conform_to_schema
from orgatlas.operators.documents import parse_documents, split_documents
from orgatlas.operators.ordering import with_row_number
from orgatlas.sources.store import WriteVerificationError

# Values may contain line breaks, so files are not splittable on read. This keeps each one small.
MAX_RECORDS_PER_FILE = 250_000

ROW_INDEX = "row_index"


def _build_writer(rows: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    return rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*by)


def write_csv(rows: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write comma-separated UTF-8 with a header in every file, partitioned on the `by` columns."""
    _build_writer(rows, by).options(**encoders.CSV_OPTIONS).csv(folder, header=True)


def write_json(rows: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write one JSON object per line, including null fields."""
    _build_writer(rows, by).options(**encoders.JSON_OPTIONS).json(folder)


def write_html(
    indexed_df: DataFrame, folder: str, partitions: DataFrame | None = None
) -> None:
    """Write fragments that concatenate into a table: header, sorted rows with `row_index`, footer.

    Each row of `partitions` gets its own subfolder and HTML table, even if it has no data. The
    partition columns must also be in `indexed_df`, as its leading sort keys.
    """
    if partitions is None:
        partitions = indexed_df.sparkSession.range(1, numPartitions=1).select()
    by = partitions.columns
    data_columns = indexed_df.drop(ROW_INDEX, *by).columns

    def build_section(
        rows: DataFrame, section_no: int, index: Column, text: Column | str
    ) -> DataFrame:
        sort_key = F.struct(
            F.lit(section_no).alias("section"), index.cast("bigint").alias("index")
        )
        return rows.select(*by, sort_key.alias("place"), F.lit(text).alias("value"))

    fragments = (
        build_section(partitions, 0, F.lit(0), encoders.html_table_start(data_columns))
        .union(
            build_section(
                indexed_df,
                1,
                F.col(ROW_INDEX),
                encoders.to_html_row(ROW_INDEX, data_columns),
            )
        )
        .union(build_section(partitions, 2, F.lit(0), encoders.HTML_TABLE_END))
    )
    _build_writer(fragments.sortWithinPartitions(*by, "place").drop("place"), by).text(
        folder
    )


def write_encoded(
    sorted_df: DataFrame, folder: str, encoding: str | None = None
) -> str:
    """Write sorted rows as `csv` or `html` (case-insensitive), otherwise JSON. Return the format."""
    format_name = (encoding or "").lower()
    if format_name == "csv":
        write_csv(sorted_df, folder)
    elif format_name == "html":
        write_html(with_row_number(sorted_df, ROW_INDEX, start=0), folder)
    else:
        format_name = encoders.DEFAULT_FORMAT
        write_json(sorted_df, folder)
    return format_name


def write_verified_csv(rows: DataFrame, folder: str) -> None:
    """Write with `write_csv`, then read the files back to verify the row count and checksum."""
    # CSV writes nulls and empty strings identically, so the checksum treats them as equal.
    values = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in rows.columns
    ]
    checksum = F.sum(F.xxhash64(*values).cast("decimal(20)"))
    metrics = F.count("*").alias("n_rows"), checksum.cast("string").alias("checksum")
    observation = Observation()
    write_csv(rows.observe(observation, *metrics), folder)
    read_metrics = (
        read_csv(rows.sparkSession, folder, rows.schema).agg(*metrics).first().asDict()
    )
    if read_metrics != observation.get:
        raise WriteVerificationError(
            f"wrote {observation.get} to {folder} but read back {read_metrics}"
        )


def _read_text_files(
    spark: SparkSession, folder: str, by: StructType | None, whole: bool
) -> DataFrame:
    text_df = spark.read.text(folder, wholetext=whole)
    return conform_to_schema(
        text_df, StructType(list(by or ())).add("value", "string"), defaults={}
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, by: StructType | None = None
) -> DataFrame:
    """Read a CSV export; `by` is its partition schema. Empty fields are read as null."""
    files = _read_text_files(spark, folder, by, whole=True)
    records = parse_documents(files, "value", schema.names, separator=",", missing=[""])
    typed_columns = {
        field.name: F.col(field.name).cast(field.dataType) for field in schema
    }
    return records.withColumns(typed_columns).drop("record_no")


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw, unparsed records of a CSV export into the column `line`."""
    files = split_documents(
        _read_text_files(spark, folder, None, whole=True), "value", separator=","
    )
    return files.select(F.explode(F.coalesce("records", F.array())).alias("line"))


def read_json(
    spark: SparkSession, folder: str, schema: StructType, by: StructType | None = None
) -> DataFrame:
    """Read a JSON export."""
    return read_json_lines(spark, folder, schema, by).drop("line")


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType, by: StructType | None = None
) -> DataFrame:
    """Read a JSON export, keeping each row's raw JSON in the column `line`."""
    lines = _read_text_files(spark, folder, by, whole=False).where(F.col("value") != "")
    parsed = lines.withColumn("row", F.from_json("value", schema, {"mode": "FAILFAST"}))
    return parsed.select(
        *lines.drop("value").columns, "row.*", F.col("value").alias("line")
    )


def read_html(
    spark: SparkSession, folder: str, schema: StructType, by: StructType | None = None
) -> DataFrame:
    """Read an HTML export. Cells with the text `None` are read as null."""
    files = _read_text_files(spark, folder, by, whole=True)
    rows = F.regexp_extract_all(
        "value", F.lit(r"(?s)<tr><th>[0-9]+</th><td>(.*?)</td></tr>"), 1
    )
    cells = files.withColumn("row", F.explode(rows)).withColumn(
        "row", F.split("row", "</td><td>")
    )
    values = [
        encoders.html_unescape(F.nullif(F.get("row", index), F.lit(encoders.HTML_NULL)))
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    ]
    return cells.select(*files.drop("value").columns, *values)


READERS = {"csv": read_csv, "json": read_json, "html": read_html}
