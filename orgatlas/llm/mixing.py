"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier gives each document a posterior over the domains, and its source counts as an extra
membership with probability 1. With a sampling rate r per document, the expected token count of a
domain or source is the sum of r * tokens * membership. The rates are fitted by projected gradient
descent, minimising the squared error between these sums and their targets subject to r >= 0.

Each step needs one aggregate per target. The targets, their sums and their steps stay in a
DataFrame, so any number of sources is supported. The rates are never materialised or collected:
each task recomputes them by replaying the step history, with per-source steps joined to the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgatlas.llm.subword_classifier import SubwordClassifier
from orgatlas.llm.tasks import (
    Batches,
    adaptive_left_join,
    quoted_col,
    store,
    iter_text_slices,
    to_utf8_bytes,
)
from orgatlas.llm.words import tokenize_on_whitespace
from orgatlas.operators.joins import BROADCAST_ROWS
from orgatlas.parallel import ensure_min_parallelism

_MAX_STEPS = 100

# Non-monotone line search: a step must beat the max loss of the last N steps (Birgin et al., 2000).
_STEP_HISTORY_SIZE = 5


@dataclass(frozen=True)
class MixtureTargets:
    """Target mixture. Weights are relative, and unlisted names have weight 0.

    Omitting `domains` or `sources` leaves that dimension unconstrained. `sources` may be a
    DataFrame of any size with columns name and weight. The source None covers null and all unlisted
    sources. `tokens` is the token budget, defaulting to the corpus size, and `max_rate` caps the
    expected number of copies of a document.
    """

    domains: Mapping[str, float] | None = None
    sources: DataFrame | Mapping[str | None, float] | None = None
    tokens: float | None = None
    max_rate: float = np.inf
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture.

    `rates` has one row per document: doc_id, n_tokens, domain (the most likely), posterior, rate
    and copies. `totals` has one row per domain and source: kind, name, and the token counts
    `before` (original), `wanted` (target) and `expected` (after sampling).
    """

    rates: DataFrame
    totals: DataFrame
    _sampling: Callable[[DataFrame], tuple[DataFrame, Column]]

    @property
    def report(self) -> list[dict]:
        """All rows of `totals`, collected to the driver and sorted by kind and name."""
        sorted_df = self.totals.orderBy("kind", F.asc_nulls_last("name"))
        return [row.asDict() for row in sorted_df.collect()]

    def sample(self, documents: DataFrame) -> DataFrame:
        """Repeat each row `copies` times, adding `domain`, `rate` and `copy_no` columns.

        Existing columns with these names are replaced. The texts are reclassified, and are shuffled
        only if there are too many sources to broadcast.
        """
        df, sampling_col = self._sampling(ensure_min_parallelism(documents))
        copies = F.inline(
            F.transform(
                F.array_repeat(sampling_col, sampling_col["copies"]),
                lambda x, i: F.struct(x["domain"], x["rate"], (i + 1).alias("copy_no")),
            )
        )
        added_cols = ["domain", "rate", "copy_no"]
        other_cols = (
            quoted_col(name)
            for name in documents.columns
            if name.lower() not in added_cols
        )
        return df.select(*other_cols, copies.alias(*added_cols))


def fit_mixture(
    documents: DataFrame,
    classifier: SubwordClassifier,
    targets: MixtureTargets,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 42,
) -> Mixture:
    """Fit a sampling rate for each document, using a `classifier` trained on labelled texts.

    Tokens are counted by splitting the full, untruncated text on ASCII whitespace. `copies` is the
    rate after seeded stochastic rounding. Infeasible targets, such as one for a domain missing from
    the corpus, are approximated as closely as possible.

    Null or empty texts have rate 0. Texts without letters get a uniform posterior, and ties between
    domains go to the first by name. Null ids are sampled like any other id. Duplicate rows are each
    counted and get the same number of copies. An empty input gives an empty mixture.
    """
    problem = _MixtureProblem(len(classifier.classes), targets.max_rate)
    shares_df, has_sources = _build_target_shares(
        documents.sparkSession, classifier.classes, targets
    )
    source = (quoted_col(source_col) if has_sources else F.lit(None)).cast("string")
    draw = F.pmod(
        F.xxhash64(F.lit(seed), quoted_col(id_col), quoted_col(text_col)), 1 << 53
    ) / (1 << 53)
    membership = _classify_column(to_utf8_bytes(quoted_col(text_col)), draw, classifier)
    members, metrics = store(
        ensure_min_parallelism(documents).select(
            quoted_col(id_col).alias("doc_id"),
            source.alias("name"),
            membership.alias("member"),
        ),
        n_tokens=F.sum("member.n_tokens"),
    )
    indexed_df = adaptive_left_join(
        members, shares_df.where("kind = 'source'").select("name", "no"), "name"
    )
    members, _ = store(indexed_df.drop("name").fillna(problem.n_domains, "no"))
    state = _solve_mixture(
        members, max(metrics["n_tokens"] or 0, 1), problem, shares_df, targets
    )
    steps = state.domain_steps
    domains = pa.array([*classifier.classes, None], pa.string())

    def sample_members(batch: pa.Array, source_steps: pa.Array) -> pa.Array:
        rate = problem.rates(batch, steps, source_steps)[1]
        copies = np.floor(rate + batch.field("draw").to_numpy()).astype(np.int32)
        top_domain_idx = np.column_stack(
            [problem.posteriors(batch), np.zeros(len(batch))]
        ).argmax(axis=1)
        columns = {
            "domain": domains.take(top_domain_idx),
            "rate": rate,
            "copies": copies,
        }
        return pa.record_batch(columns).to_struct_array()

    def sample_texts(
        texts: pa.Array, draws: pa.Array, source_steps: pa.Array
    ) -> pa.Array:
        return sample_members(_classify_batch(texts, draws, classifier), source_steps)

    sampling_schema = "domain string, rate double, copies int"

    def prepare_sampling(df: DataFrame) -> tuple[DataFrame, Column]:
        # Longer than every existing column name, so it cannot collide with one.
        temp_col = "_" * max(map(len, df.columns)) + "source"
        sources_df = state.table.where("kind = 'source'").select(
            F.struct("name", "steps").alias(temp_col)
        )
        df = df.join(
            state.for_join(sources_df), source == F.col(temp_col)["name"], "left"
        )
        default_steps = (
            state.table.where(F.col("no") == problem.n_domains).first().steps
        )
        source_steps = F.coalesce(F.col(temp_col)["steps"], F.lit(default_steps))
        sample_udf = F.arrow_udf(sample_texts, sampling_schema)
        return df, sample_udf(to_utf8_bytes(quoted_col(text_col)), draw, source_steps)

    sampling_df = members.join(
        state.for_join(state.table.select("no", "steps")), "no", "left"
    ).select(
        "doc_id",
        "member.*",
        F.arrow_udf(sample_members, sampling_schema)("member", "steps").alias("drawn"),
    )
    rates_df = sampling_df.select(
        "doc_id", "n_tokens", "drawn.domain", "posterior", "drawn.rate", "drawn.copies"
    )
    totals_df = state.table.select("kind", "name", "before", "wanted", "expected")
    return Mixture(rates_df, totals_df, prepare_sampling)


def tempered_weights(
    documents: DataFrame, column: str, exponent: float = 0.5
) -> DataFrame:
    """Flatten a column's distribution by weighting each value as its row count ** `exponent`.

    Returns a name and a weight for each distinct value, including null.
    """
    by_name = documents.groupBy(quoted_col(column).cast("string").alias("name"))
    return by_name.agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


@dataclass(frozen=True)
class _MixtureProblem:
    """Computes sampling rates and token totals for a batch of classified documents.

    Targets are indexed in order: domains, the source None, then named sources (non-consecutive).
    """

    n_domains: int
    max_rate: float

    def posteriors(self, members: pa.StructArray) -> np.ndarray:
        return (
            members.field("posterior")
            .flatten()
            .to_numpy()
            .reshape(len(members), self.n_domains)
        )

    def rates(
        self,
        members: pa.StructArray,
        steps: Sequence[np.ndarray],
        source_steps: pa.ListArray,
    ) -> tuple[np.ndarray, ...]:
        """Replay the steps from zero and return the rates before and after the last one."""
        posteriors = self.posteriors(members)
        source_step_matrix = (
            source_steps.flatten().to_numpy().reshape(len(members), len(steps))
        )
        max_rates = np.where(members.field("n_tokens").to_numpy() > 0, self.max_rate, 0)
        prev_rates = rates = np.zeros(len(members))
        for step, source_step in zip(steps, source_step_matrix.T):
            prev_rates = rates
            rates = np.clip(rates + posteriors @ step + source_step, 0, max_rates)
        return prev_rates, rates

    def totals(
        self, batch: pa.RecordBatch, steps: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Sum a batch's expected tokens and the last step's squared displacement per target.

        If `steps` is empty, the totals are the batch's original token counts.
        """
        members = batch["member"]
        prev_rates, rates = (
            self.rates(members, steps, batch["steps"]) if steps else (1.0, 1.0)
        )
        n_tokens = members.field("n_tokens").to_numpy()
        tokens = n_tokens * rates
        squared_change = n_tokens * (rates - prev_rates) ** 2
        source_ids, source_idx = np.unique(batch["no"].to_numpy(), return_inverse=True)
        return pa.record_batch(
            {
                "no": np.append(np.arange(self.n_domains), source_ids),
                "reached": np.append(
                    tokens @ self.posteriors(members), np.bincount(source_idx, tokens)
                ),
                "moved": np.append(
                    np.zeros(self.n_domains), np.bincount(source_idx, squared_change)
                ),
            }
        )


@dataclass(frozen=True)
class _SolverState:
    """Gradient descent state. `table` has one row per target, with its step history in `steps`.

    A target's `pull` is its descent direction, i.e. its next step at step size 1. `moved` and
    `curvature` are the squared norms of the last change in the rates and in the token totals.
    """

    table: DataFrame
    domain_steps: list[np.ndarray]
    domain_pulls: np.ndarray
    n_rows: int
    loss: float
    moved: float
    curvature: float

    def for_join(self, steps: DataFrame) -> DataFrame:
        """Add a broadcast hint to the per-target `steps` table if it is small enough."""
        can_broadcast = self.n_rows * len(self.domain_steps) <= BROADCAST_ROWS
        return F.broadcast(steps) if can_broadcast else steps


def _classify_batch(
    texts: pa.Array, draws: pa.Array, classifier: SubwordClassifier
) -> pa.Array:
    chunks = list(iter_text_slices(texts))
    posteriors = np.concatenate([classifier.posteriors(chunk)[0] for chunk in chunks])
    offsets = posteriors.shape[1] * np.arange(len(texts) + 1)
    return pa.record_batch(
        {
            "n_tokens": np.concatenate(
                [np.diff(tokenize_on_whitespace(chunk)[1]) for chunk in chunks]
            ),
            "posterior": pa.ListArray.from_arrays(offsets, posteriors.ravel()),
            "draw": draws,
        }
    ).to_struct_array()


def _classify_column(
    text: Column, draw: Column, classifier: SubwordClassifier
) -> Column:
    def classify(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return _classify_batch(texts, draws, classifier)

    return F.arrow_udf(classify, "n_tokens long, posterior array<double>, draw double")(
        text, draw
    )


def _build_target_shares(
    spark: SparkSession, domains: Sequence[str], targets: MixtureTargets
) -> tuple[DataFrame, bool]:
    """Return the targets (kind, name, no, share or NaN if unconstrained) and whether sources are weighted."""

    def validate_weights(min_weight: float, total: float) -> float:
        if min_weight < 0 or not 0 < total < np.inf:
            raise ValueError(
                "weights must not be negative, and must have a positive, finite sum"
            )
        return total

    def create_df(schema: str, *columns: Sequence) -> DataFrame:
        names = [field.split()[0] for field in schema.split(",")]
        return spark.createDataFrame(
            pa.table(list(map(list, columns)), names), schema
        ).coalesce(1)

    weights = targets.domains or {}
    sources = targets.sources
    total = (
        validate_weights(min(weights.values()), sum(weights.values()))
        if weights
        else np.nan
    )
    shares = [weights.get(name, 0) / total for name in domains]
    domain_shares_df = create_df(
        "name string, no long, share double", domains, range(len(domains)), shares
    )

    schema = "name string, weight double"
    if not isinstance(sources, DataFrame):
        sources = create_df(schema, sources or {}, (sources or {}).values())
    sources = sources.selectExpr("CAST(name AS string)", "CAST(weight AS double)")
    sources = sources.union(create_df(schema, [None], [None]))
    first_id = F.lit(len(domains))
    source_id = F.when(F.isnull("name"), first_id).otherwise(
        first_id + 1 + F.monotonically_increasing_id()
    )
    sources, metrics = store(
        sources.groupBy("name")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("no", source_id),
        least=F.min("weight"),
        total=F.sum("weight"),
    )
    has_sources = metrics["total"] is not None
    total = (
        validate_weights(metrics["least"], metrics["total"]) if has_sources else np.nan
    )
    source_shares_df = sources.select(
        "name", "no", F.coalesce("weight", F.lit(0)) / total
    )
    domain_shares_df = domain_shares_df.withColumn("kind", F.lit("domain"))
    return (
        domain_shares_df.union(source_shares_df.withColumn("kind", F.lit("source"))),
        has_sources,
    )


def _solve_mixture(
    members: DataFrame,
    n_tokens: int,
    problem: _MixtureProblem,
    shares_df: DataFrame,
    targets: MixtureTargets,
) -> _SolverState:
    """Run projected gradient descent and return the step history and per-target token totals.

    The loss is the sum of squared residuals, each divided by its target's original token count. Its
    curvature is at most 2, so a step size of 1/2 is always safe; larger steps are tried using the
    Barzilai-Borwein rule.
    """

    def with_totals(
        targets_df: DataFrame, members_df: DataFrame, steps: list[np.ndarray]
    ) -> DataFrame:
        def aggregate_batches(batches: Batches) -> Batches:
            return (problem.totals(batch, steps) for batch in batches)

        partials_df = members_df.drop("doc_id").mapInArrow(
            aggregate_batches, "no long, reached double, moved double"
        )
        totals_df = partials_df.groupBy("no").agg(
            *(F.sum(name).alias(name) for name in ("reached", "moved"))
        )
        return targets_df.join(totals_df, "no", "left").fillna(
            0.0, ["reached", "moved"]
        )

    def normalise(value: Column) -> Column:
        is_active = ~F.isnan("wanted") & (F.col("before") > 0)
        return F.when(is_active, value / F.col("before")).otherwise(0.0)

    def evaluate_state(targets_df: DataFrame, steps: list[np.ndarray]) -> _SolverState:
        residual = F.col("wanted") - F.col("reached")
        direction_aggs = {
            f"pull_{domain_id}": F.max(F.when(F.col("no") == domain_id, F.col("pull")))
            for domain_id in range(problem.n_domains)
        }
        targets_df, metrics = store(
            targets_df.withColumn("pull", normalise(residual)),
            loss=F.sum(normalise(residual**2)),
            moved=F.sum("moved"),
            curvature=F.sum(normalise((F.col("reached") - F.col("expected")) ** 2)),
            **direction_aggs,
        )
        domain_directions = np.array([metrics.pop(name) for name in direction_aggs])
        targets_df = targets_df.drop("expected", "moved").withColumnRenamed(
            "reached", "expected"
        )
        return _SolverState(targets_df, steps, domain_directions, **metrics)

    def take_step(state: _SolverState, step_size: float) -> _SolverState:
        steps = [*state.domain_steps, step_size * state.domain_pulls]
        targets_df = state.table.withColumn(
            "steps", F.array_append("steps", step_size * F.col("pull"))
        )
        members_df = members.join(
            state.for_join(targets_df.select("no", "steps")), "no", "left"
        )
        return evaluate_state(with_totals(targets_df, members_df, steps), steps)

    budget = float(n_tokens if targets.tokens is None else targets.tokens)
    uniform_tokens = F.col("before") * min(budget / n_tokens, targets.max_rate)
    initial_df = (
        with_totals(shares_df, members, [])
        .withColumnRenamed("reached", "before")
        .withColumns(
            {
                "wanted": F.col("share") * budget,
                "steps": F.array(
                    F.when(F.col("kind") == "source", budget / n_tokens).otherwise(0.0)
                ),
                "expected": uniform_tokens,
                "reached": uniform_tokens,
            }
        )
    )
    state, step_size = (
        evaluate_state(initial_df.drop("share"), [np.zeros(problem.n_domains)]),
        0.5,
    )
    losses = [state.loss]
    for _ in range(_MAX_STEPS):
        if state.loss * n_tokens <= (targets.tolerance * budget) ** 2:
            break
        trial = take_step(state, step_size)
        if step_size > 0.5 and trial.loss >= max(losses[-_STEP_HISTORY_SIZE:]):
            step_size = max(step_size / 4, 0.5)
            continue
        state, losses = trial, [*losses, trial.loss]
        if state.moved * n_tokens <= (targets.tolerance * budget * step_size / 10) ** 2:
            break
        step_size = state.moved / max(state.curvature, 1e-6 * state.moved)
    return state
