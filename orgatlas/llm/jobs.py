"""Jobs that run each operator with its default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.llm import embedding_dedup, mixing, quality, warc
from orgatlas.llm.decontamination import find_leaks
from orgatlas.llm.language_id import detect_language, train_language_model
from orgatlas.llm.lm_scoring import score_documents
from orgatlas.llm.secret_scan import BASE_PATTERNS, secret_spans
from orgatlas.llm.simhash_dedup import simhash_groups
from orgatlas.llm.substring_dedup import remove_repeated_substrings
from orgatlas.llm.tables import read_corpus_table
from orgatlas.parallel import ensure_min_parallelism
from orgatlas.scratch import create_temp_folder

MAX_REPEATS = 8

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and count of same-label matches at a cosine threshold of 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    result = embedding_dedup.find_near_duplicate_vectors(vectors, label_col="label")
    return result.members.withColumn(
        "audited_recall", F.lit(result.audited_recall).cast("double")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out one of seven folds from training."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), _in_fold(2, of=7)
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC files under `output` and reload them with the fault-tolerant reader."""
    output = output or create_temp_folder(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output}/archives"
    )
    segments = warc.read_archives(spark, f"{output}/archives")
    return warc.catalogue_pages(segments, quarantine=f"{output}/gaps").drop("url")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate from `fit_balanced_mixture`."""
    return fit_balanced_mixture(read_corpus_table(spark, data_dir, "documents")).rates


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of three folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = quality.train_from_labels(documents, labels)
    score = quality.quality_score(F.col("text"), model)
    scored = ensure_min_parallelism(documents).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = detect_language(
        F.col("text"), train_language_model(documents.where(~held_out))
    )
    scored = ensure_min_parallelism(documents).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    incompressible = F.filter("found", lambda span: span.incompressible)
    return documents.select(
        "doc_id", secret_spans(F.col("text")).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size(incompressible).cast("long").alias("n_incompressible"),
    )


def fit_balanced_mixture(documents: DataFrame) -> mixing.Mixture:
    """Fit a corpus-sized mixture with equal tokens per language and square-root source weights.

    Language memberships are learned from the rows that have a `lang` label. A language or source
    too small to reach its target share in `MAX_REPEATS` epochs stays below that target.
    """
    classifier = train_language_model(documents)
    source_weights = mixing.tempered_weights(documents, "source")
    targets = mixing.MixtureTargets(
        dict.fromkeys(classifier.classes, 1.0), source_weights, max_rate=MAX_REPEATS
    )
    return mixing.fit_mixture(documents, classifier, targets)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. A null id matches no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
