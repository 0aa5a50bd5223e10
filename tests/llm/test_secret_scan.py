"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
import string
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgatlas.llm.secret_scan import find_secrets, redact_secrets, secret_spans
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal


def generate_random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_reference_spans(text: str) -> list[tuple]:
    """Return the spans of reference regex matches that meet each pattern's minimum length."""
    keyword_pattern = r"(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.I,
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 18),
        ("hex", "[0-9a-f]+", 0, 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, flags, group, min_length in rules
        for match in re.finditer(pattern, text, flags | re.A)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(text: str) -> list[str]:
    return [
        text[start:end] for kind, start, end, _ in find_secrets(text) if kind == "novel"
    ]


TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABC1234",
    "00ff12ab",
    "🙂",
    "\n",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_fixed_patterns_match_reference(text):
    assert [
        span[:3] for span in find_secrets(text) if span.kind != "novel"
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "place",
    [
        "Authorization: Bearer {}",
        "connect('postgres://admin:{}@db.example/x')",
        "signingKey := `{}`",
        "the passphrase is {0}. I repeat: {0}",
        "password:\n  {}",
        "signing_key =\r\n" + " " * 40 + "'{}'",
        "secret: |\n  {}",
    ],
)
def test_flags_random_strings_in_sensitive_contexts_as_novel(place):
    secrets = [generate_random_string(seed, 16 + 3 * seed) for seed in range(40)]
    secrets.append(generate_random_string(0, 128, "0123456789ABCDEF"))
    assert all(
        secret in find_novel_secrets(f"{generate_text(1, 50)}\n{place.format(secret)}")
        for secret in secrets
    )


@pytest.mark.parametrize(
    "text",
    [
        "session = getDefaultSessionManager()",
        'key = "YOUR_PRIVATE_ACCESS_TOKEN_HERE"',
        "auth: 'xxxxxxxxxxxxxxxxxxxxxxxx'",
        "class QuokkaZephyrNimbusGlyph: ...\nkey = makeQuokkaZephyrNimbusGlyph2()",
        "the key internationalization problem",
        f"build {generate_random_string(1, 30)} has no sensitive word before it",
        f"the key\n{generate_random_string(2, 30)} is on another line",
    ],
)
def test_does_not_flag_predictable_or_benign_strings_as_novel(text):
    assert find_novel_secrets(text) == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n    ", "\\n", " ", '\\n" +\n"'])
@pytest.mark.parametrize("ending", ["-----END RSA PRIVATE KEY-----", "and so on"])
def test_detects_every_line_of_private_key_block(line_break, ending):
    # Randomly generated test data, not a real key.
    lines = [generate_random_string(seed, 64) for seed in range(25)] + ["a+/b9Q=="]
    pem_block = line_break.join(["-----BEGIN RSA PRIVATE KEY-----", *lines, ending])
    detected = find_novel_secrets(
        f"{pem_block}\nbuild {generate_random_string(99, 30)}"
    )
    assert (
        set(lines) <= set(detected) and generate_random_string(99, 30) not in detected
    )


def test_ignores_public_keys_and_placeholder_key_blocks():
    pem_template = "-----BEGIN {0} KEY-----\n{1}\n-----END {0} KEY-----"
    assert (
        find_novel_secrets(pem_template.format("PUBLIC", generate_random_string(1, 64)))
        == []
    )
    assert find_novel_secrets(pem_template.format("PRIVATE", "x" * 64)) == []


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    documents_df = create_documents_df(
        spark, [(1, '🙂 Token": "0123456789abcdef" secret = short')]
    )
    spans, redacted = documents_df.select(
        secret_spans(F.col("text")), redact_secrets(F.col("text"))
    ).first()
    assert [span[:3] for span in spans] == [("assign", 2, 27), ("hex", 11, 27)]
    assert redacted == '🙂 Token": "[SECRET]" secret = short'


def test_placeholder_matching_a_pattern_is_reported_as_compressible():
    spans = find_secrets(
        f"password = changeme_password\napi_key = {generate_random_string(5, 24)}"
    )
    assert [span.incompressible for span in spans if span.kind == "assign"] == [
        False,
        True,
    ]


def test_flags_unusual_identifier_without_surrounding_code():
    assert find_novel_secrets("key = makeQuokkaZephyrNimbusGlyph2()") == [
        "makeQuokkaZephyrNimbusGlyph2"
    ]


def test_scans_and_redacts_dataframes(spark):
    hex_digits = generate_random_string(3, 40, "0123456789abcdef")
    filler = generate_text(3, 60_000, "ru")
    redactions = {
        f'🙂 token = "{hex_digits}"': '🙂 token = "[SECRET]"',
        f"{filler} AKIA{hex_digits.upper()[:16]}, pwd '#9{generate_random_string(4, 14)}!'": (
            f"{filler} [SECRET], pwd '[SECRET]'"
        ),
    }
    rows = [*enumerate(redactions), *generate_edge_case_documents()]
    documents_df = create_documents_df(spark, rows)
    text_col = F.col("text")
    scanned_rows = documents_df.select(text_col, secret_spans(text_col)).collect()
    assert all(
        list(map(tuple, spans)) == find_secrets(text or "")
        for text, spans in scanned_rows
    )
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert_rows_equal(documents_df.select("doc_id", redact_secrets(text_col)), expected)
    assert_rows_equal(
        create_documents_df(spark, []).select(
            secret_spans(text_col), redact_secrets(text_col)
        ),
        [],
    )


@pytest.mark.parametrize("unit", ["-", "_.", "a", '"a', " ", "://", "key=", "AKIA"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets("token " + unit * 200_000)
    assert time.process_time() - start_time < 5


def test_detects_secrets_in_every_batch_slice(spark):
    text_col = F.expr("concat(repeat('filler ', 1000), 'token=', md5(string(id)))")
    kinds_df = spark.range(500, numPartitions=1).select(
        secret_spans(text_col).kind.alias("kinds")
    )
    assert_rows_equal(kinds_df.groupBy("kinds").count(), [(["assign", "hex"], 500)])
