"""Small synthetic test corpora, with text generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion wh sh ly ea".split(),
    "de": "sch ung keit lich ein ver ge be ch ä ö ü ß zu tz pf ie".split(),
    "ru": "про ст но ова ли ть ни ка ра же щи вы мо ду".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score fingerprint component_id key row owner text_hash handle runs n_tokens is_first rate "
    "domain copy_no leaks spans node weight first digest _salt a.b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, in which the short words repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choices(["", ",", ".", ".\n"], [30, 3, 2, 1])[0]
        for _ in range(n_words)
    ]
    return " ".join(words).replace("\n ", "\n").strip()


def generate_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blank and very long texts, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ÄÖ two \x00 🙂 WORDS\x1c"),
        (9006, generate_text(9006, 70_000)),
        (9007, "z" * 150_000),
        (9008, generate_text(9008, 80)),
        (9008, generate_text(9008, 80)),
        (9009, generate_text(1, 90)),
        (9009, generate_text(9009, 30)),
        (None, generate_text(9008, 80)),
        (None, generate_text(9010, 60)),
        (None, None),
        (-5, generate_text(9011, 40, "de")),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame in three partitions, with extra conflicting columns."""
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )
