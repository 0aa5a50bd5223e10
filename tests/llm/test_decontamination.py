import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from orgatlas.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    hash_word_shingles,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

TEMPLATE = "Answer the following question in one word:"
BENCHMARK_ITEMS = [
    (i, f"{TEMPLATE} {generate_text(500 + i, 8 + 7 * i, 'de')}") for i in range(6)
]
BENCHMARK_ITEMS += [
    (6, "la la la la la la la"),
    (7, None),
    (8, "too short"),
    BENCHMARK_ITEMS[0],
    (None, generate_text(510, 12)),
]


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "x" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


def corpus() -> list[tuple]:
    passages = [text for _, text in BENCHMARK_ITEMS if text]
    passages += [
        BENCHMARK_ITEMS[3][1].upper().replace(" ", " —\n"),
        f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[2][1]}" * 2,
    ]
    passages += [
        replace_every_nth_word(BENCHMARK_ITEMS[5][1], n) for n in (30, 17, 12, 4)
    ]
    passages += [TEMPLATE, "la " * 50]
    rows = [
        (i, f"{generate_text(i, 40)} {text} {generate_text(99 - i, 30)}")
        for i, text in enumerate(passages)
    ]
    words = BENCHMARK_ITEMS[4][1].split()
    rows += [
        (50, " ".join(words[:20])),
        (51, " ".join(words[20:])),
        (52, " ".join(words[2:])),
    ]
    return rows


def find_contamination_brute_force(
    rows: list[tuple], config: MatchConfig, benchmark=BENCHMARK_ITEMS
) -> list[tuple]:
    """Fingerprint every sliding window of every document and compare it to each benchmark item."""

    def hash_shingles(text):
        hashes = hash_word_shingles(pa.array([(text or "").encode()]), 3)[0].tolist()
        assert len(hashes) == max(len(re.findall(r"[^\W_]+", text or "")) - 2, 0)
        return hashes

    items = [
        (i, hash_shingles(text))
        for i, text in dict.fromkeys(benchmark)
        if hash_shingles(text)
    ]
    doc_freq = Counter(
        shingle for _, item_shingles in items for shingle in set(item_shingles)
    )

    def compute_tfidf(shingles):
        return Counter(
            {
                shingle: n
                * round(8 * math.log1p(len(items) / (doc_freq[shingle] or 1)))
                for shingle, n in Counter(shingles).items()
            }
        )

    def compute_simhash(weights):
        return [
            sum(w if h >> bit & 1 else -w for h, w in weights.items()) > 0
            for bit in range(64)
        ]

    def find_best_window(doc_shingles, item_shingles):
        matches = []
        for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
            a, b = compute_tfidf(
                doc_shingles[start : start + len(item_shingles)]
            ), compute_tfidf(item_shingles)
            if (
                similarity := (a & b).total() / (a | b).total()
            ) >= config.min_similarity:
                distance = sum(
                    x != y for x, y in zip(compute_simhash(a), compute_simhash(b))
                )
                matches += [(start, distance, similarity)] * (distance <= config.radius)
        return max(matches, key=lambda window: window[2], default=None)

    return [
        (
            doc_id,
            {
                (i, *best)
                for i, item_shingles in items
                if (best := find_best_window(hash_shingles(text), item_shingles))
            },
        )
        for doc_id, text in rows
    ]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(shard_shingles=80), MatchConfig(radius=7, blocks=8)],
)
def test_leaks_match_brute_force(spark, matching):
    leaks_df = find_leaks(
        create_documents_df(spark, corpus()),
        create_benchmark_df(spark),
        matching=matching,
    )
    actual = sorted(
        (doc_id, set(map(tuple, leaks))) for doc_id, leaks in leaks_df.collect()
    )
    assert actual == find_contamination_brute_force(corpus(), matching)


def test_edited_passages_match_on_similarity_alone(spark):
    # Synthetic items of 15 to 40 words, copied into documents with one to three words replaced.
    edits = [(15, 8), (20, 11), (30, 11), (40, 11)] * 10
    items = [
        (i, generate_text(700 + i, n_words, "de"))
        for i, (n_words, _) in enumerate(edits)
    ]
    rows = [
        (
            i,
            f"{generate_text(i, 3)} {replace_every_nth_word(text, edits[i][1])} {generate_text(i, 2)}",
        )
        for i, text in items
    ]
    expected = find_contamination_brute_force(rows, MatchConfig(radius=64), items)
    assert all(leaks for _, leaks in expected)
    actual = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    n_missed = sum(not leaks for _, leaks in actual)
    assert n_missed == 0
    assert (
        sorted((doc_id, set(map(tuple, leaks))) for doc_id, leaks in actual) == expected
    )


def test_drops_contaminated_rows_and_preserves_others(spark):
    contaminated_ids = {0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 17, 52, 60}
    rows = [
        row for row in corpus() if row[0] not in (13, 14)
    ] + generate_edge_case_documents()
    docs_df = create_documents_df(
        spark, [*rows, (60, f"{generate_text(60, 90_000)} {BENCHMARK_ITEMS[2][1]}")]
    )
    expected = [
        row for row in collect_sorted_rows(docs_df) if row[0] not in contaminated_ids
    ]
    assert_rows_equal(drop_contaminated(docs_df, create_benchmark_df(spark)), expected)


def test_empty_tables(spark):
    assert (
        find_leaks(create_documents_df(spark, []), create_benchmark_df(spark)).count()
        == 0
    )
    assert_rows_equal(
        find_leaks(
            create_documents_df(spark, [(1, "a b c")]), create_benchmark_df(spark, [])
        ),
        [(1, [])],
    )
