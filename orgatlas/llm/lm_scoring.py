"""Score full documents with a GRU language model trained on the corpus.

The network (`gru.py`) predicts symbols. The most frequent words each get a dedicated symbol. All
other words are bucketed by prefix and share their bucket's probability in proportion to their
add-one smoothed counts, so every word is covered regardless of vocabulary size.

Training uses parameter averaging over all training text. Each task trains a local copy of the
weights on its partition, and the copies are averaged after each of a few rounds over disjoint,
increasingly large subsets of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.llm.arrays import (
    lengths_to_offsets,
    pack_binary_array,
    parent_row_indices,
    unpack_binary_array,
)
from orgatlas.llm.gru import EOS_TOKEN_ID, Gru, TrainingConfig
from orgatlas.llm.tasks import (
    Batches,
    quoted_col,
    store,
    sum_over_partitions,
    make_text_udf,
    iter_text_slices,
    to_utf8_bytes,
)
from orgatlas.llm.words import tokenize_on_whitespace
from orgatlas.parallel import ensure_min_parallelism

# Cumulative fraction of training documents seen at each averaging round. Early rounds are shorter
# because local weights diverge fastest at the start of training.
_AVERAGING_SCHEDULE = (0, 1 / 27, 1 / 9, 1 / 3, 1)

# Tokenization allocates about 20 times the input size in temporary arrays.
_SLICE_BYTES = 3 << 20
# Scoring needs larger slices to have enough texts of similar length to batch together.
_SCORING_BYTES = 8 << 20
_POOL_PREFIX_BYTES = 8


@dataclass(frozen=True)
class Lexicon:
    """Frequent words in descending count order, and the mapping from any word to its symbol."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    pool_starts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, counts: np.ndarray, n_symbols: int) -> "Lexicon":
        """Assign up to half the symbols to top words and the rest to count-balanced buckets."""
        n_dedicated = min(len(words), n_symbols // 2)
        prefixes = _prefixes(words[n_dedicated:])
        order = np.argsort(prefixes)
        cum_counts = np.cumsum(counts[n_dedicated:][order])
        splits = (
            np.linspace(0, cum_counts[-1], n_symbols - n_dedicated)[1:-1]
            if len(cum_counts)
            else []
        )
        return cls(
            words,
            counts,
            n_dedicated,
            np.unique(prefixes[order][np.searchsorted(cum_counts, splits)]),
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Words not in the lexicon have count 0."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        bucket = np.searchsorted(self.pool_starts, _prefixes(words), "right")
        symbols = (
            EOS_TOKEN_ID + 1 + np.where(rank < self.n_own, rank, self.n_own + bucket)
        )
        return symbols.astype(np.uint16), np.append(self.counts, 0)[rank]


def score_documents(
    documents: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    model: Gru = Gru(),
    config: TrainingConfig = TrainingConfig(),
    frequent_words: int = 1 << 18,
    seed: int = 42,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended. Returns
    one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and the text's log10 probability under an add-one smoothed unigram model
    (`base_score`) and under the GRU (`score`). In both, an unseen word has count 0.

    A null text is treated as empty, and texts are never truncated. A null `held_out` is treated as
    false. Ids are passed through, so they may be null or duplicated, and rows are not deduplicated.
    Without training rows the network stays untrained; an empty input gives an empty result.

    Counts for the top `frequent_words` words (ties broken by byte order) are sent to every task,
    which keeps hot keys from skewing the join that looks up the counts of all other words.
    """
    if not 4 <= model.n_symbols <= 1 << 16:
        raise ValueError("the model must have from 4 to 65,536 symbols")
    texts = ensure_min_parallelism(documents).select(
        quoted_col(id_col).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        to_utf8_bytes(quoted_col(text_col)).alias("text"),
    )
    counts, word_stats = store(
        count_words(texts.where("NOT held_out")), n_words=F.sum("count")
    )
    # The lexicon also determines the bucket boundaries, so it always needs a few words per symbol.
    lexicon = _build_lexicon(
        counts, max(frequent_words, 2 * model.n_symbols), model.n_symbols
    )
    encoded, doc_stats = store(
        _encode_texts(texts, lexicon), n_ends=F.count_if(~F.col("held_out"))
    )
    n_eos = doc_stats["n_ends"]
    symbol_counts = _smoothed_symbol_counts(counts, lexicon, model.n_symbols)
    symbol_counts[EOS_TOKEN_ID] += n_eos
    weights = model.initial_weights(symbol_counts, seed)
    weights = _train_epoch(encoded.where("NOT held_out"), model, config, weights)

    def compute_gru_term(sequences: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(sequences)
        symbols = data.view(np.uint16)
        offsets = offsets // 2
        log_normalizers = np.add.reduceat(np.log(symbol_counts)[symbols], offsets[:-1])
        log_scores = model.log_likelihoods(weights, symbols, offsets) - log_normalizers
        return pa.array(log_scores / np.log(10))

    gru_term = make_text_udf(compute_gru_term, "double", _SCORING_BYTES)(
        F.col("symbols")
    )
    scored = encoded.withColumn("network", gru_term).join(
        _aggregate_rare_words(encoded, counts), "row", "left"
    )
    n_tokens = (word_stats["n_words"] or 0) + n_eos
    vocab_size = word_stats["n_rows"] + (n_eos > 0)
    n_known = F.expr("n_frequent + coalesce(n_rare, 0)") + int(n_eos > 0)
    log_counts = F.expr("log_frequent + coalesce(log_rare, 0)") + float(
        np.log10(n_eos + 1)
    )
    log_total = float(np.log10(n_tokens + vocab_size + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("network")).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the exact `count` per `word` in a binary `text` column, with map-side aggregation."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                word_counts = tokenize_on_whitespace(text_slice)[0].value_counts()
                yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(counts: DataFrame, max_words: int, n_symbols: int) -> Lexicon:
    """Build a lexicon of the top `max_words` words. Words over 64 bytes are treated as rare.

    A histogram of log counts prefilters the candidates, so few other words are sent between tasks.
    """
    words = counts.where("length(word) <= 64").withColumn(
        "level", F.floor(8 * F.log2("count"))
    )
    histogram = sorted(words.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    min_level = next(
        (level for (level, _), total in zip(histogram, totals) if total >= max_words), 0
    )
    candidates = words.where(F.col("level") >= min_level)
    top = candidates.orderBy(F.desc("count"), "word").limit(max_words).toArrow()
    return Lexicon.of(top["word"].combine_chunks(), top["count"].to_numpy(), n_symbols)


def _prefixes(words: pa.Array) -> np.ndarray:
    """Encode each word's leading bytes as an integer that preserves lexicographic order."""
    data, offsets = unpack_binary_array(words)
    padded = np.append(data, np.zeros(_POOL_PREFIX_BYTES, np.uint8))
    prefixes = np.ndarray(len(data), ">u8", padded, strides=1)[offsets[:-1]].astype(
        np.uint64
    )
    excess_bits = 8 * np.maximum(_POOL_PREFIX_BYTES - np.diff(offsets), 0).astype(
        np.uint64
    )
    return prefixes >> excess_bits << excess_bits


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as symbols, with frequent-word aggregates and a list of its rare words."""

    def encode(text_slice: pa.Array) -> pa.Array:
        words, offsets = tokenize_on_whitespace(text_slice)
        dict_encoded = words.dictionary_encode()
        symbols, counts = lexicon.look_up(dict_encoded.dictionary)
        word_ids = dict_encoded.indices.to_numpy()
        is_rare = (counts == 0)[word_ids]
        n_words = np.diff(offsets)
        rare_offsets = lengths_to_offsets(is_rare)[offsets]
        log_counts = np.bincount(
            parent_row_indices(n_words), np.log10(counts + 1)[word_ids], len(text_slice)
        )
        return pa.record_batch(
            {
                "symbols": pack_binary_array(
                    np.insert(symbols[word_ids], offsets[1:], EOS_TOKEN_ID),
                    lengths_to_offsets(n_words + 1),
                ),
                "n_tokens": n_words + 1,
                "n_frequent": n_words - np.diff(rare_offsets),
                "log_frequent": log_counts.astype(np.float64),
                "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare)),
            }
        ).to_struct_array()

    fields = "symbols binary, n_tokens long, n_frequent long, log_frequent double"
    encode_udf = make_text_udf(encode, f"{fields}, rare array<binary>", _SLICE_BYTES)
    encoded = texts.withColumn("coded", encode_udf(F.col("text")))
    return encoded.select(
        "doc_id", "held_out", "coded.*", F.monotonically_increasing_id().alias("row")
    )


def _smoothed_symbol_counts(
    counts: DataFrame, lexicon: Lexicon, n_symbols: int
) -> np.ndarray:
    """Sum the add-one smoothed word counts per symbol, plus one for an unseen word."""

    def count_symbols(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            symbols, _ = pruned_lexicon.look_up(batch["word"])
            yield np.bincount(symbols, batch["count"].to_numpy() + 1, n_symbols)

    ranks = np.arange(lexicon.n_own)
    pruned_lexicon = Lexicon(
        lexicon.words.take(ranks),
        lexicon.counts[ranks],
        len(ranks),
        lexicon.pool_starts,
    )
    return sum_over_partitions(counts, n_symbols, count_symbols) + 1


def _train_epoch(
    encoded: DataFrame, model: Gru, config: TrainingConfig, weights: np.ndarray
) -> np.ndarray:
    """Train for one epoch, averaging the tasks' weights in proportion to their token counts."""

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        local_weights, n_tokens = weights.copy(), 0
        for batch in batches:
            symbols = unpack_binary_array(batch["symbols"])[0].view(np.uint16)
            config.fit(model, local_weights, symbols, lr_scale)
            n_tokens += len(symbols)
        yield np.append(local_weights, 1.0).astype(np.float64) * n_tokens

    sample_key = F.pmod(F.xxhash64("symbols"), 1 << 30) / (1 << 30)
    for step, (low, high) in enumerate(pairwise(_AVERAGING_SCHEDULE), 1):
        lr_scale = step**-0.5
        subset = encoded.where((sample_key >= low) & (sample_key < high)).select(
            "symbols"
        )
        total = sum_over_partitions(
            subset.sortWithinPartitions(sample_key), len(weights) + 1, train_partition
        )
        if total[-1]:
            weights = (total[:-1] / total[-1]).astype(np.float32)
    return weights


def _aggregate_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each row's rare words that were seen in training and sum their smoothed log counts."""
    matched = encoded.select("row", F.explode("rare").alias("word")).join(
        counts, "word"
    )
    return matched.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )
