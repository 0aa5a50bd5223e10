from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orgatlas.llm.jobs import MAX_REPEATS
from orgatlas.llm.tables import CORPUS_SCHEMAS
from orgatlas.scratch import stage
from tests.llm.corpus import (
    generate_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_quality import bad
from tests.support import in_background

BENCHMARK_ITEM = generate_text(777, 30)

# Fake credential, used only for testing.
SECRET = "token = 0123456789abcdef0123"


def write_corpus(spark, folder: Path, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), CORPUS_SCHEMAS[name])
        add_conflicting_columns(df).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    """Return the input documents followed by the output of each pipeline stage."""
    texts = [
        (i, generate_text(i, 150, "de" if i % 5 == 0 else "en")) for i in range(200)
    ]
    texts += [(i, bad(i)) for i in range(300, 360)]
    texts += [(401, texts[1][1]), (402, texts[2][1].replace(" ", "  ")), texts[3]]
    texts += [
        (501, f"{generate_text(501, 90)} {BENCHMARK_ITEM}"),
        (601, f"{generate_text(601, 150)} {SECRET}"),
    ]
    documents = [
        (
            i,
            text,
            i and ("de" if i % 5 == 0 else "en"),
            i and "ab"[i % 4 == 0],
            len(text or ""),
        )
        for i, text in texts + generate_edge_case_documents()
        if i != 0
    ]
    folder = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=[(i, 1, None) for i in range(100)]
        + [(1, 1, 0), (300, 0, 0), (None, None, None)],
        benchmark=[(1, BENCHMARK_ITEM), (None, None)],
    )
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, step in corpus_pipeline.STAGES:
        stage_dfs.append(stage(step(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    regular_dfs = (df.where("doc_id BETWEEN 0 AND 999") for df in outputs)
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in regular_dfs]
    clean_ids = list(range(1, 200))
    assert ids_by_stage[1] == sorted([*clean_ids, 3, 401, 402, 501, 601])
    assert ids_by_stage[2] == [*clean_ids, 501, 601]
    assert ids_by_stage[3] == ids_by_stage[4] == [*clean_ids, 601]


def test_preserves_schema_and_redacts_secrets(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    (redacted,) = outputs[4].exceptAll(outputs[3]).collect()
    assert redacted.text.endswith("token = [SECRET]") and redacted.n_chars == len(
        redacted.text
    )


def test_mixing_upsamples_rare_language(outputs):
    before, after = (
        dict(df.groupBy("lang").sum("n_chars").collect()) for df in outputs[-2:]
    )
    assert after["de"] > 4 * before["de"]
    assert outputs[-1].agg(F.max("copy_no")).first()[0] <= MAX_REPEATS


@pytest.mark.parametrize(
    ("nulls", "n_rows"),
    [
        (("doc_id", "lang", "source", "n_chars"), [20] * 5),
        (("text",), [0, 1, 20, 20, 0]),
    ],
)
def test_each_stage_handles_all_null_columns(spark, tmp_path, nulls, n_rows):
    rows = [(i, generate_text(i, 80), "en", "a", 1) for i in range(20)]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=[(1, 1, 0)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = stage(docs_df.withColumns({name: F.nullif(name, name) for name in nulls}))
    steps = [step for _, step in corpus_pipeline.STAGES]
    with in_background(
        lambda step: step(spark, docs_df, folder).collect(), steps
    ) as futures:
        assert [len(futures[step].result(timeout=600)) for step in steps] == n_rows


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
