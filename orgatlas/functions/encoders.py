"""Render a row as one CSV record, JSON object or HTML table row."""

import html
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgatlas.functions.text import fold_ascii

FORMATS = ("json", "csv", "html")
DEFAULT_FORMAT = "json"

# Minimal quoting with doubled quotes. Spark's defaults would trim values and write `\"`.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_OPTIONS = {"ignoreNullFields": "false"}

HTML_NULL = "None"
HTML_TABLE_END = "</tbody></table>"
_HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def format_of(encoding: Column | str) -> Column:
    """Resolve an `encoding` argument to an output format, falling back to JSON if unknown."""
    normalized = fold_ascii(encoding)
    return F.when(normalized.isin(*FORMATS), normalized).otherwise(DEFAULT_FORMAT)


def content_type(format_name: Column | str) -> Column:
    """Return the Content-Type for a response in the given format."""
    return F.format_string("text/%s; charset=utf-8", format_name)


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as a CSV record. Nulls and empty strings become empty fields."""
    return F.to_csv(F.struct(*columns), CSV_OPTIONS)


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def html_escape(text: Column) -> Column:
    """Replace `&`, `<` and `>` with their HTML entities."""
    for character, entity in _HTML_ENTITIES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html_unescape(text: Column) -> Column:
    """Decode the HTML entities produced by `html_escape`."""
    for character, entity in reversed(_HTML_ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def html_table_start(columns: Sequence[str]) -> str:
    """Return a table's opening tags and header row: an empty index cell, then the column names."""
    header_cells = "".join(
        f"<th>{html.escape(name, quote=False)}</th>" for name in ("", *columns)
    )
    return f'<table border="1" class="dataframe"><thead><tr>{header_cells}</tr></thead><tbody>'


def to_html_row(index_col: str, columns: Sequence[str]) -> Column:
    """Render a table row with the index as its header cell, then one escaped cell per column."""
    cells = [
        F.coalesce(html_escape(F.col(c).cast("string")), F.lit(HTML_NULL))
        for c in columns
    ]
    return F.concat(
        F.lit("<tr><th>"),
        F.col(index_col).cast("string"),
        F.lit("</th><td>"),
        F.concat_ws("</td><td>", *cells),
        F.lit("</td></tr>"),
    )
