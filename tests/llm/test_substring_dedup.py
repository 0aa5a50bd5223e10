import os
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orgatlas.llm.anchors import iter_fragments
from orgatlas.llm.arrays import lengths_to_offsets
from orgatlas.llm.substring_dedup import remove_repeated_substrings
from orgatlas.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=300).map(bytes)


def deduplicate_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    documents = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for _, sort_key, text in documents:
        for start in range(len(text) - width + 1):
            window = text[start : start + width]
            first_seen[window] = min(first_seen.get(window, sort_key), sort_key)
    expected = []
    for doc_id, sort_key, text in documents:
        keep_mask = bytearray(b"\x01" * len(text))
        for start in range(len(text) - width + 1):
            if first_seen[text[start : start + width]] < sort_key:
                keep_mask[start : start + width] = bytes(width)
        removed_spans = [match.span() for match in re.finditer(b"\x00+", keep_mask)]
        expected.append(
            (doc_id, len(text), removed_spans, bytes(compress(text, keep_mask)))
        )
    return sorted(expected, key=repr)


def run_deduplication(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), **options
    ).collect()
    row_tuples = [
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))
        for r in result
    ]
    return sorted(row_tuples, key=repr)


@settings(deadline=None)
@given(
    SMALL_ALPHABET_BYTES | st.binary(max_size=200),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, repeats, max_lcp):
    text *= repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [b"", *(text[start : start + max_lcp] for start in suffix_array)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(data, suffix_array, max_lcp).tolist() == expected


@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted)))
def test_merges_sorted_runs(runs):
    strings = [string for run in runs for string in run]
    assert [strings[i] for i in merge_sorted_runs(np.array(strings, "S2"))] == sorted(
        strings
    )


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 20))
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(t) for t in texts])
    seen, anchors = [], {}
    for block in iter_fragments(data, offsets, width):
        for doc_index, first_start, n_windows, anchor in zip(*block):
            for start in range(first_start, first_start + n_windows):
                seen.append((doc_index, start))
                assert (
                    anchors.setdefault(texts[doc_index][start : start + width], anchor)
                    == anchor
                )
    assert seen == [
        (doc_index, start)
        for doc_index, t in enumerate(texts)
        for start in range(len(t) - width + 1)
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text(100, 60, "ru")
    min_length_text = generate_text(101, 30)[:50]
    rows = [
        (
            i,
            f"{generate_text(i, 90)} {passage if i % 3 == 0 else ''} {generate_text(-i, 9)}",
        )
        for i in range(30)
    ]
    rows += [
        (40, f"<{min_length_text}>"),
        (41, f"[{min_length_text}]"),
        (42, f"({min_length_text[1:]})"),
        (43, rows[4][1]),
    ]
    rows += [
        (44, min_length_text[:25]),
        (45, min_length_text[25:]),
        (46, "ab " * 900),
        (47, "b ab a" * 40),
    ]
    rows += [
        (48, generate_text(48, 20) * 3),
        *generate_edge_case_documents(),
        (9100, generate_text(9006, 70_000)[1000:]),
    ]
    assert run_deduplication(spark, rows) == deduplicate_brute_force(rows, 50)


def test_merges_skewed_anchor_across_small_shards(scattered):
    rng = random.Random(5)
    affixes = ["".join(rng.choices("xyz", k=3)) for _ in range(600)]
    rows = [
        (rng.randrange(10_000), f"{affix}a shared middle{affix[::-1]}")
        for affix in affixes
    ]
    rows += [(i, "".join(rng.choices("ab", k=200))) for i in range(20)]
    assert run_deduplication(
        scattered, rows, min_bytes=17, shard_bytes=400
    ) == deduplicate_brute_force(rows, 17)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert run_deduplication(spark, rows) == deduplicate_brute_force(rows, 50)


def test_deduplicates_periodic_texts_spanning_many_shards(spark):
    rows = [
        (1, "ab" * 25),
        (2, "ab" * 400_000),
        (3, "ab" * 400_000),
        (4, "z" * 800_000),
    ]
    deduplicated_df = remove_repeated_substrings(
        create_documents_df(spark, rows), shard_bytes=1 << 16
    )
    sizes = deduplicated_df.selectExpr(
        "doc_id", "length(kept)", "size(removed)"
    ).collect()
    assert sorted(sizes) == [(1, 50, 0), (2, 0, 1), (3, 0, 1), (4, 800_000, 0)]
