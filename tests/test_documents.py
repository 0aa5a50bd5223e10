"""Tests for CSV document parsing against a character-by-character reference parser.

The documents are synthetic, and many are deliberately malformed.
"""

import itertools

import pytest
from pyspark.sql import functions as F

from orgatlas.functions.text import MISSING_TOKENS
from orgatlas.operators.documents import parse_documents
from tests.support import assert_rows_equal, get_physical_plan

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_document_reference(text: str | None) -> list[list[str]] | None:
    """Parse a CSV document into rows of fields, or return None if it cannot be parsed."""
    if text is None or text.endswith("\r"):
        return None
    remaining, rows, fields = text.removeprefix(BOM) + "\n", [], []
    while remaining:
        value, is_quoted = "", remaining.startswith('"')
        while remaining.startswith('"'):
            part, closing_quote, remaining = remaining[1:].partition('"')
            if not closing_quote:
                return None
            value += part + ('"' if remaining.startswith('"') else "")
        while not is_quoted and remaining[0] not in '";\r\n':
            value, remaining = value + remaining[0], remaining[1:]
        delimiter = next(
            (token for token in (";", "\n", "\r\n") if remaining.startswith(token)),
            None,
        )
        if delimiter is None:
            return None
        remaining = remaining.removeprefix(delimiter)
        if fields or value or is_quoted or delimiter == ";":
            fields.append(value)
        if delimiter != ";" and fields:
            rows, fields = [*rows, fields], []
    return rows or None


def build_expected_records(
    doc_id: int, text: str | None, columns: list[str]
) -> list[tuple]:
    parsed_rows = parse_document_reference(text)
    if parsed_rows is None or len(parsed_rows) == 1:
        return [(doc_id, 0, *(None for _ in columns), parsed_rows is not None, False)]
    header, *records = parsed_rows
    rows = []
    for record_no, fields in enumerate(records, 1):
        fields_by_name = dict(reversed(list(itertools.zip_longest(header, fields))))
        values = (
            None if fields_by_name.get(c) in MISSING_TOKENS else fields_by_name.get(c)
            for c in columns
        )
        rows.append((doc_id, record_no, *values, True, len(fields) != len(header)))
    return rows


def generate_short_documents(max_length: int) -> list[str]:
    """Return all test-alphabet strings of up to `max_length` characters, with and without a header."""
    texts = [
        "".join(characters)
        for length in range(max_length + 1)
        for characters in itertools.product('a";\r\n' + BOM, repeat=length)
    ]
    return texts + ["b;a\n" + text for text in texts]


def test_all_short_documents_match_reference_parser(spark):
    documents = list(enumerate([None, *generate_short_documents(5)]))
    documents_df = spark.createDataFrame(documents, "number int, text string")
    assert_rows_equal(
        parse_documents(documents_df, "text", ["a", "b"], diagnose=True),
        [
            row
            for doc_id, text in documents
            for row in build_expected_records(doc_id, text, ["a", "b"])
        ],
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a;b\n"x ""y"";z";2', [('x "y";z', "2")]),
        ('b;a\r\n1;"two\r\nlines"\r\n', [("two\r\nlines", "1")]),
        ("a;a;b\n1;2;3;4", [("1", "3")]),
        ('a;b\n"NA"; NA', [(None, " NA")]),
        ("A;b \n1;2", [(None, None)]),
        ('a;b\n1;2\n3;"cut o', []),
    ],
)
def test_documented_cases(spark, text, expected):
    parsed_df = parse_documents(
        spark.createDataFrame([(text,)], "text string"), "text", ["a", "b"]
    )
    assert_rows_equal(parsed_df.drop("record_no"), expected)


def test_separator_and_missing_tokens_are_configurable(spark):
    documents_df = spark.createDataFrame([('x.y|z\nNA|"a|b"\n-|;',)], "text string")
    parsed_df = parse_documents(
        documents_df, "text", ["x.y", "z"], separator="|", missing=["-"]
    )
    assert_rows_equal(parsed_df, [(1, "NA", "a|b"), (2, None, ";")])
    with pytest.raises(ValueError):
        parse_documents(documents_df, "text", ["z"], separator='"')


def test_large_documents_and_fields_do_not_overflow_the_stack(spark):
    text = (
        "a;b\n" + '1;"x"\n' * 100_000 + '"' + 'y""\n' * 100_000 + '"' + ';"z"' * 100_000
    )
    parsed_df = parse_documents(
        spark.createDataFrame([(text,)], "text string"), "text", ["a"]
    )
    assert tuple(parsed_df.agg(F.count("*"), F.max(F.length("a"))).first()) == (
        100_001,
        300_000,
    )


def test_filters_do_not_duplicate_parsing_expressions(spark):
    parsed_df = parse_documents(
        spark.createDataFrame([("a\n1",)], "text string"), "text", ["a", "b"]
    )
    assert (
        get_physical_plan(parsed_df.where("a > '0' AND b IS NULL")).count(
            "regexp_extract_all"
        )
        == 3
    )
