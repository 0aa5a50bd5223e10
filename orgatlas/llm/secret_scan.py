"""Detect credentials in text using three fixed patterns and a compression-based novelty check.

Secrets have high entropy, whereas identifiers and placeholders reuse words already seen in code.
Each candidate string in a sensitive context is therefore compressed with a Zstandard dictionary
built from the surrounding text and common identifier words. Its novelty is its compressed size
divided by the compressed size of the same characters in random order.
"""

import random
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orgatlas.llm.tasks import make_text_udf

KINDS = ("assign", "access", "hex", "novel")

# Fixed patterns, as kind -> (regex, minimum secret length). The last capture group of each regex is
# the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Keywords that typically precede a credential.
SENSITIVE_WORDS = (
    "auth|authorization|bearer|cookie|credential|key|pass|passphrase|passwd|password|private|pwd|"
    "salt|secret|session|signature|token"
)

# Words commonly used in identifiers and placeholders near credentials.
IDENTIFIER_WORDS = """
    access account address admin application argument attribute authentication authorization base
    bearer buffer build cache callback certificate change changeme check client config configuration
    connection constant content context cookie create credential current data database decode
    decrypt default delete development digest directory document dummy element email empty encode
    encrypt endpoint enter environ environment error example expected expires fake fetch field file
    format from function generate handler hash header here hidden identifier index input insert
    instance internal invalid label length list load local login manager master message method model
    name number object option output parameter parse passphrase password path placeholder private
    process production profile project property provider public random read redacted refresh replace
    request required reset resource response result return sample secret secure security server
    service session setting signature source storage store string system target temp test text this
    token type undefined unknown update user username valid value variable vault verify version with
    your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

# A sensitive keyword not followed by a lowercase letter, or the username in a URL.
_SENSITIVE_CONTEXT_PATTERN = rf"(?ai:{SENSITIVE_WORDS})s?(?![a-z])|://[^\s/:@]+:"
_QUOTED_VALUE_PATTERN = r"""(?<=["'`])[!#-&(-_a-~]{12,}(?=["'`])"""
# The second alternative consumes runs of dashes, so the match is not retried from every dash.
_UNQUOTED_VALUE_PATTERN = (
    r"[A-Za-z0-9+_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9]={0,2}|[+_-][+/_.-]{11,}"
)
# The end of an assignment whose value is on the next line, including that line's indentation.
_LINE_CONTINUATION_PATTERN = r"[:=][ \t\r|>\\(\"'`-]*\n\s*"
# The body of a non-public key block, up to the next BEGIN/END marker or the end of the text.
_KEY_BLOCK_PATTERN = (
    r"(?s)-{4} ?BEGIN (?![\w ]{0,40}PUBLIC)[\w ]{0,40}(?ai:key)[\w ]{0,10}-{4}"
    r"(?P<body>.*?)(?=-{4} ?(?:BEGIN|(?P<closed>END)) |\Z)"
)
# The first two alternatives skip escaped line breaks and headers.
_KEY_LINE_PATTERN = (
    r"\\[nr]|(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\n\\]*"
    r"""|(?P<piece>[A-Za-z0-9+/]{2,}={0,2})(?P<ends_line>(?= *(?:["'`\\\r\n-]|\Z)))?"""
)
# Matches every text that has a finding, so non-matching texts can skip the Python regexes.
_PREFILTER_PATTERN = rf"(?i:{SENSITIVE_WORDS})|://|AKIA|[0-9a-f]{{16}}"


class Span(NamedTuple):
    """A finding at code point offsets [start, end). `incompressible` is False for placeholders."""

    kind: str
    start: int
    end: int
    incompressible: bool


_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_())))
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for flagging a string as novel.

    The string must start within `reach` characters after a sensitive keyword on the same line, or
    on the next if that line ends in ':' or '='. With `context` characters from either side in the
    dictionary, its compressed size must be at least `min_bytes` and its novelty at least
    `min_novelty`. If any line of a key block is novel, all of its lines are flagged.
    """

    reach: int = 32
    context: int = 2048
    min_bytes: int = 12
    min_novelty: float = 0.9
    identifier_words: Sequence[str] = tuple(IDENTIFIER_WORDS)


def secret_spans(text: Column, config: NoveltyConfig = NoveltyConfig()) -> Column:
    """Apply `find_secrets` to a text column without truncation. Null gives an empty array."""

    def scan(texts: pa.Array) -> pa.Array:
        findings = [
            find_secrets(doc, config) if doc else [] for doc in _prefilter_texts(texts)
        ]
        return pa.array(findings, _SPANS_TYPE)

    return make_text_udf(scan, from_arrow_type(_SPANS_TYPE).simpleString())(text)


def redact_secrets(
    text: Column, mask: str = "[SECRET]", config: NoveltyConfig = NoveltyConfig()
) -> Column:
    """Replace each contiguous range of secret values with a single `mask`. Nulls are preserved."""

    def redact(texts: pa.Array) -> pa.Array:
        masked = [
            doc and _mask_spans(doc, find_secrets(doc, config, values_only=True), mask)
            for doc in _prefilter_texts(texts)
        ]
        return pa.array(masked, pa.string())

    return F.coalesce(make_text_udf(redact, "string")(text), text)


def find_secrets(
    text: str, config: NoveltyConfig = NoveltyConfig(), values_only: bool = False
) -> list[Span]:
    """Return all findings, sorted by start offset and then in `KINDS` order.

    Each fixed pattern reports its leftmost non-overlapping matches, regardless of novelty. An
    `assign` finding starts at its keyword, or at the value if `values_only` is set; novelty is
    always measured on the value. A `novel` finding is skipped if these values already cover it.
    """

    def build_span(kind: str, start: int, end: int) -> Span:
        return Span(kind, start, end, _is_novel(text, start, end, config))

    matches = [
        (kind, match)
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    spans = [build_span(kind, *match.span(match.lastindex)) for kind, match in matches]
    covered = _merge_spans(spans)
    for block in re.finditer(_KEY_BLOCK_PATTERN, text):
        lines = [build_span("novel", *bounds) for bounds in _find_key_lines(block)]
        if any(line.incompressible for line in lines):
            spans += [
                line
                for line in lines
                if not _contains_span(covered, line.start, line.end)
            ]
    covered = _merge_spans(spans)
    candidates = (
        bounds
        for bounds in _find_candidate_spans(text, config.reach)
        if not _contains_span(covered, *bounds)
    )
    spans += [
        span
        for bounds in candidates
        if (span := build_span("novel", *bounds)).incompressible
    ]
    if not values_only:
        for i, (_, match) in enumerate(matches):
            spans[i] = spans[i]._replace(start=match.start())
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def marginal_compressed_bytes(candidates: Sequence[str], dictionary: str) -> list[int]:
    """Return each string's compressed size with `dictionary`, minus an empty Zstandard frame."""
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        window_log=max(len(zstd_dict).bit_length() + 1, 10),
        hash_log=14,
        chain_log=15,
        search_log=6,
        min_match=3,
        target_length=64,
        strategy=zstandard.STRATEGY_BTULTRA,
        write_content_size=0,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    empty_frame_size = len(compressor.compress(b""))
    return [
        len(compressor.compress(candidate.encode())) - empty_frame_size
        for candidate in candidates
    ]


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each decoded text if it may contain a secret, otherwise None."""
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    for text, is_match in zip(texts, match_mask):
        yield text.as_py().decode(errors="replace") if is_match else None


def _find_candidate_spans(text: str, max_distance: int) -> list[tuple[int, int]]:
    """Find candidate strings in sensitive contexts, ignoring unquoted plain words of any length."""
    trigger_ends = [
        match.end() for match in re.finditer(_SENSITIVE_CONTEXT_PATTERN, text)
    ]
    continuation_re = re.compile(rf".{{0,{max_distance}}}?{_LINE_CONTINUATION_PATTERN}")
    trigger_ends += [
        match.end()
        for end in trigger_ends
        if (match := continuation_re.match(text, end))
    ]
    trigger_ends.sort()

    def iter_sensitive_matches(pattern: str) -> Iterator[re.Match]:
        for match in re.finditer(pattern, text) if trigger_ends else ():
            idx = bisect_right(trigger_ends, start := match.start())
            is_near = idx and start - trigger_ends[idx - 1] <= max_distance
            if is_near and "\n" not in text[trigger_ends[idx - 1] : start]:
                yield match

    quoted_spans = [
        match.span() for match in iter_sensitive_matches(_QUOTED_VALUE_PATTERN)
    ]
    return quoted_spans + [
        match.span()
        for match in iter_sensitive_matches(_UNQUOTED_VALUE_PATTERN)
        if re.search("[0-9]|[a-z][A-Z]", match[0])
        and not _contains_span(quoted_spans, *match.span())
    ]


def _find_key_lines(block: re.Match) -> list[tuple[int, int]]:
    """Return the spans of a key block's base64 lines, including a short final line.

    If the block has no END marker, stop at the first text that does not look like key data.
    """
    lines = []
    for match in re.compile(_KEY_LINE_PATTERN).finditer(
        block.string, *block.span("body")
    ):
        if not (chunk := match["piece"]):
            continue
        may_be_last = match["ends_line"] is not None or not re.fullmatch(
            "[A-Z]?[a-z]+", chunk
        )
        if len(chunk) >= 16 or (lines and may_be_last):
            lines.append(match.span())
        elif not block["closed"]:
            break
    return lines


def _contains_span(intervals: Sequence[Sequence[int]], start: int, end: int) -> bool:
    """Return whether any of the sorted, disjoint intervals fully contains the span."""
    idx = bisect_right(intervals, start, key=lambda interval: interval[0])
    return idx > 0 and intervals[idx - 1][1] >= end


def _is_novel(text: str, start: int, end: int, config: NoveltyConfig) -> bool:
    candidate = text[start:end]
    # Remove all occurrences of the candidate, or a secret would compress against itself.
    context = text[max(start - config.context, 0) : end + config.context].replace(
        candidate, " "
    )
    words = config.identifier_words
    case_variants = [
        "_".join(words),
        "_".join(words).upper(),
        "".join(map(str.title, words)),
    ]
    shuffled = "".join(random.Random(0).sample(candidate, len(candidate)))
    size, shuffled_size = marginal_compressed_bytes(
        [candidate, shuffled], " ".join([*case_variants, context])
    )
    return size >= config.min_bytes and size >= config.min_novelty * shuffled_size


def _merge_spans(spans: list[Span]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals."""
    intervals = []
    for _, start, end, _ in sorted(spans, key=lambda span: span.start):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return intervals


def _mask_spans(text: str, spans: list[Span], mask: str) -> str | None:
    """Return the redacted text, or None if there is nothing to redact."""
    offsets = [
        0,
        *(offset for interval in _merge_spans(spans) for offset in interval),
        len(text),
    ]
    return (
        mask.join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        if spans
        else None
    )
