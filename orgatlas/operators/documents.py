"""Parse a column of CSV documents, each with its own header, into rows without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.csv_text import (
    split_csv_fields,
    split_csv_lines,
    is_valid_csv,
    unescape_quotes,
)
from orgatlas.functions.text import MISSING_TOKENS, null_if_missing
from orgatlas.operators.columns import prevent_filter_pushdown


def split_documents(
    documents: DataFrame, column: str, separator: str = ";"
) -> DataFrame:
    """Add `header` (field names) and `records` (raw lines); both are null for invalid documents.

    A document is invalid if it is null, has no header, or contains any malformed CSV.
    """
    lines = F.col("_lines")
    is_valid = is_valid_csv(lines)
    return (
        documents.withColumn("_lines", split_csv_lines(column, separator))
        .withColumns(
            {
                "header": F.when(
                    is_valid, split_csv_fields(F.get(lines, 0), separator)
                ),
                "records": F.when(is_valid, F.slice(lines, 2, F.array_size(lines))),
            }
        )
        .drop("_lines")
    )


def explode_records(
    split_df: DataFrame, separator: str = ";", keep_empty: bool = False
) -> DataFrame:
    """Explode `split_documents` output to one row per record: 1-based `record_no` and `fields`.

    With `keep_empty`, a document without records yields one row with `record_no` 0 and null fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    # For a bare column, Catalyst would infer a size filter and split the lines again to evaluate it.
    records = explode(F.coalesce("records", F.array())).alias("_at", "_line")
    exploded = split_df.select("*", records).withColumns(
        {
            "record_no": F.expr("coalesce(_at + 1L, 0L)"),
            "fields": split_csv_fields(F.col("_line"), separator),
        }
    )
    return prevent_filter_pushdown(exploded.drop("records", "_at", "_line"), ["fields"])


def get_field_value(index: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the value at a 0-based index of `fields`, or null if in `missing` or out of bounds."""
    return unescape_quotes(null_if_missing(F.get("fields", index), missing))


def parse_documents(
    documents: DataFrame,
    column: str,
    columns: Mapping[str, str] | Sequence[str],
    *,
    separator: str = ";",
    missing: Sequence[str] = MISSING_TOKENS,
    diagnose: bool = False,
) -> DataFrame:
    """Return one row per CSV record: the other input columns, `record_no` and requested `columns`.

    `columns` lists header names, or maps output names to header names. Names are resolved per
    document, so schemas may differ; for duplicate header names the first is used. Values are
    strings, or null if the column is absent or its value is in `missing`.

    With `diagnose`, a document without records yields one row with `record_no` 0, and every row
    gets two flags: `readable` (the document is valid CSV) and `ragged` (the record's field count
    differs from the header's).
    """
    if not isinstance(columns, Mapping):
        columns = {name: name for name in columns}
    indexes = {
        f"_index_{i}": F.array_position("header", name.replace('"', '""')).cast("int")
        - 1
        for i, name in enumerate(columns.values())
    }
    output_cols = [
        get_field_value(F.col(index), missing).alias(name)
        for name, index in zip(columns, indexes)
    ]
    if diagnose:
        is_ragged = F.array_size("fields") != F.array_size("header")
        output_cols += [
            F.isnotnull("header").alias("readable"),
            F.coalesce(is_ragged, F.lit(False)).alias("ragged"),
        ]
    split_df = split_documents(documents, column, separator).withColumns(indexes)
    other_cols = [name for name in documents.columns if name != column]
    return explode_records(split_df, separator, diagnose).select(
        *other_cols, "record_no", *output_cols
    )
