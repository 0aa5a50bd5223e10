"""Validate job output on the sample data against brute force, SQL or held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

from orgatlas.llm import jobs
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_simhash_dedup import compute_reference_simhash
from tests.llm.test_substring_dedup import deduplicate_brute_force
from tests.support import assert_tables_equal, in_background, run_sql

JOBS = [
    jobs.near_duplicate_embeddings,
    jobs.repeated_substrings,
    jobs.language_model_scores,
    jobs.near_duplicate_texts,
    jobs.archived_pages,
    jobs.mixing_rates,
    jobs.quality_scores,
    jobs.benchmark_leaks,
    jobs.document_languages,
    jobs.document_secrets,
]


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with in_background(lambda job: job(spark, folder).toArrow(), JOBS) as futures:
        yield lambda job: futures[job].result(timeout=600)


@pytest.fixture(scope="module")
def beside_documents(result_of, folder):
    docs_df = pd.read_parquet(f"{folder}/documents.parquet")

    def join_with_documents(job) -> pd.DataFrame:
        joined_df = docs_df.merge(
            result_of(job).to_pandas(), on="doc_id", validate="1:1"
        )
        assert len(joined_df) == len(docs_df)
        return joined_df

    return join_with_documents


def is_in_fold(df: pd.DataFrame, fold: int, of: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % of == fold)


def test_near_duplicate_embeddings(result_of, folder):
    members = result_of(jobs.near_duplicate_embeddings).to_pandas()
    assert sorted(members.vec_id) == sorted(
        pd.read_parquet(f"{folder}/embeddings.parquet").vec_id
    )
    assert members.kept.equals(members.vec_id == members.component_id)


def test_repeated_substrings(beside_documents):
    df = beside_documents(jobs.repeated_substrings)
    expected = {
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in deduplicate_brute_force(
            list(zip(df.doc_id, df.text)), 50
        )
    }
    actual = zip(df.doc_id, df.n_bytes, df.n_removed, df.n_spans, df.kept_sha256)
    assert set(actual) == expected


def test_language_model_scores(beside_documents):
    df = beside_documents(jobs.language_model_scores)
    assert df.held_out.equals(is_in_fold(df, 2, of=7))
    assert (df.train_tokens == df.n_tokens[~df.held_out].sum()).all()
    assert (df.score > df.base_score)[df.held_out].mean() > 0.9


def test_near_duplicate_texts(beside_documents):
    df = beside_documents(jobs.near_duplicate_texts)
    assert df.fingerprint.tolist() == [
        f"{compute_reference_simhash(text):016x}" for text in df.text
    ]
    assert (df.groupby("text").component_id.nunique() == 1).all()


def test_archived_pages(result_of, folder):
    assert_tables_equal(
        result_of(jobs.archived_pages), run_sql(jobs.ARCHIVED_PAGES_SQL, folder)
    )


def test_mixing_rates(beside_documents):
    df = beside_documents(jobs.mixing_rates)
    token_shares = df.rate * df.n_tokens / df.n_tokens.sum()
    for column in (df.lang, df.source):
        assert token_shares.groupby(column).sum().to_numpy() == pytest.approx(
            1 / column.nunique(), rel=0.03
        )


def test_quality_scores(beside_documents, folder):
    df = beside_documents(jobs.quality_scores).merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert df.held_out.equals(is_in_fold(df, 1, of=3))
    assert (df.predicted == df.quality)[df.held_out].mean() >= 0.98


def test_benchmark_leaks(beside_documents, folder):
    df = beside_documents(jobs.benchmark_leaks)
    benchmark_df = pd.read_parquet(f"{folder}/benchmark.parquet")
    casefolded_items = benchmark_df.text.str.casefold()
    expected = [
        any(item in text for item in casefolded_items)
        for text in df.text.str.casefold()
    ]
    assert any(expected) and df.contaminated.tolist() == expected


def test_document_languages(beside_documents):
    df = beside_documents(jobs.document_languages)
    assert df.held_out.equals(is_in_fold(df, 2, of=4))
    assert (df.lang_pred == df.lang)[df.held_out].mean() >= 0.99


def test_document_secrets(beside_documents):
    df = beside_documents(jobs.document_secrets)
    assert df.n_assign.any()
    for row in df.itertuples():
        spans = ["{}:{}:{}".format(*span) for span in find_reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
