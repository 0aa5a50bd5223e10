import itertools
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orgatlas.functions import encoders, numbers, patterns, text, times
from tests.support import assert_rows_equal


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_function_results(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def fits(value: str, pattern: str) -> bool:
    regex = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern)
    return re.fullmatch(regex, value, re.DOTALL) is not None


def test_to_number_accepts_only_ascii_digits(spark):
    invalid_values = [
        "",
        " ",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "1" * 19,
        None,
    ]
    valid_cases = {"0250": 250, "  7 ": 7, "9" * 18: int("9" * 18)}
    assert_function_results(
        spark, numbers.to_number, valid_cases | dict.fromkeys(invalid_values)
    )


def test_strict_to_number_raises_on_non_numeric_input(spark):
    def to_number_strict(value):
        return numbers.to_number(value, strict=True)

    assert_function_results(spark, to_number_strict, {"0250": 250, None: None})
    with pytest.raises(PySparkException, match="not a number: SW1A"):
        apply(spark, to_number_strict, ["SW1A"])


def test_integer_division_is_exact(spark):
    values = [-7, -6, 0, 5, 2**60 + 1]
    assert_function_results(
        spark, lambda v: numbers.floor_div(v, 3), {v: v // 3 for v in values}, "bigint"
    )
    assert_function_results(
        spark,
        lambda v: numbers.ceil_div(v, 3),
        {v: -(-v // 3) for v in values},
        "bigint",
    )


def test_check_digit(spark):
    assert_function_results(
        spark, numbers.passes_check_digit, {314159268: True, 314159267: False}, "bigint"
    )


def test_missing_tokens_require_exact_match(spark):
    unchanged_cases = {value: value for value in ["NO", " NA", "Na", "None", " "]}
    assert_function_results(
        spark,
        text.null_if_missing,
        unchanged_cases | dict.fromkeys(text.MISSING_TOKENS),
    )


def test_text_normalization_and_tokenization(spark):
    assert_function_results(spark, text.fold_ascii, {"FØRDE As": "fØrde as"})
    nbsp = "\N{NO-BREAK SPACE}"
    assert_function_results(
        spark, text.fold, {" BLÅ \t\r\nRØR\n": "blå rør", nbsp: nbsp}
    )
    assert_function_results(
        spark, text.words, {"Blå_Rør A/S 24": ["blå", "rør", "a", "s", "24"], "&": []}
    )


def test_utc_dates_ignore_session_time_zone(scattered):
    def to_timestamp(value):
        return value.cast("timestamp")

    day_cases = {
        "2025-01-05T23:59:59Z": date(2025, 1, 5),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_function_results(
        scattered, lambda v: times.utc_day(to_timestamp(v)), day_cases
    )
    week_cases = {
        "2025-01-05T23:59:59Z": date(2024, 12, 30),
        "2025-01-06T00:00:00Z": date(2025, 1, 6),
    }
    assert_function_results(
        scattered, lambda v: times.utc_week_start(to_timestamp(v)), week_cases
    )


def test_to_iso_date_rejects_invalid_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 ", "2024-02-09T00", "2024"]
    )
    assert_function_results(
        spark, times.to_iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_pattern_matching_agrees_with_regex_on_all_short_inputs(spark):
    def generate_strings(alphabet, max_length):
        lengths = range(max_length + 1)
        return [
            "".join(t) for n in lengths for t in itertools.product(alphabet, repeat=n)
        ]

    pairs = list(
        itertools.product(
            generate_strings("a\\\n\N{FISH}", 3), generate_strings("a\\%_.", 4)
        )
    )
    df = spark.createDataFrame(pairs, "value string, pattern string")
    matched_df = df.where(patterns.matches(F.col("value"), F.col("pattern")))
    assert_rows_equal(matched_df, [pair for pair in pairs if fits(*pair)])


@pytest.mark.parametrize(
    "pattern", ["a\\b", "%\\", "a_b", "%a%b%c%", "[a-z]%", "%$_(%_%", "\N{FISH}%"]
)
def test_literal_patterns(spark, pattern):
    values = ["a\\b", "a\nb", "ab\\", "xaxbxc", "cba", "[a-z]", "$1(ab", "\N{FISH}"]
    assert_function_results(
        spark,
        lambda v: patterns.matches(v, pattern),
        {v: fits(v, pattern) for v in values},
    )


def test_matching_ignores_case_only_for_ascii_letters(spark):
    cases = {"fØrde": True, "f_rde": True, "førde": False, "FØR": False}
    assert_function_results(
        spark, lambda p: patterns.matches_ignoring_ascii_case(F.lit("FØRDE"), p), cases
    )


def test_matching_avoids_catastrophic_backtracking(spark):
    assert_function_results(
        spark, lambda v: patterns.matches(v, "%a" * 30 + "%b"), {"a" * 3_000: False}
    )


def test_unknown_formats_default_to_json(spark):
    cases = {
        "CSV": "csv",
        "Html": "html",
        "xml": "json",
        "csv ": "json",
        "": "json",
        None: "json",
    }
    assert_function_results(spark, encoders.format_of, cases)
