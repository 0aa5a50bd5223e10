"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve the input schema, including extra columns, and empty input produces empty
output. `run` checkpoints each stage's output to Parquet, so losing an executor costs at most the
running tasks of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.llm.decontamination import drop_contaminated
from orgatlas.llm.jobs import fit_balanced_mixture
from orgatlas.llm.quality import quality_score, train_from_labels
from orgatlas.llm.secret_scan import redact_secrets
from orgatlas.llm.simhash_dedup import drop_near_duplicates
from orgatlas.llm.tables import read_corpus_table
from orgatlas.llm.tasks import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Documents marked good in `labels` are trusted. If there are none, all non-blank texts are kept.
    """
    model = train_from_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single copy of the lowest-id row in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    redacted = docs.withColumn("text", redact_secrets(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to balance languages and downweight large sources.

    Adds `domain`, `rate` and `copy_no`. Documents with no tokens are dropped.
    """
    return fit_balanced_mixture(docs).sample(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = store(stage(spark, docs, sf_dir))
    return docs
