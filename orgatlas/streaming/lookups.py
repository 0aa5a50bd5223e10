"""Streaming pipelines over register responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.functions.times import MICROS_PER_DAY, micros_between, period_number
from orgatlas.operators.columns import union_by_name
from orgatlas.operators.joins import BROADCAST_ROWS, look_up, bloom_filter_by_keys
from orgatlas.operators.ordering import DistributedWindow, next_non_null
from orgatlas.operators.sequences import as_of_join
from orgatlas.parallel import run_concurrently
from orgatlas.plans.addresses import extract_requested_addresses
from orgatlas.plans.directory import join_participant_names
from orgatlas.plans.history import reports_lacking
from orgatlas.plans.lookups import TIME_ORDER, found, is_found, is_transient
from orgatlas.plans.participants import candidates, drop_null_identifiers
from orgatlas.schemas import DIRECTORY_COLUMNS
from orgatlas.scratch import checkpoint, checkpoint_iteration
from orgatlas.sources.store import Store, Update
from orgatlas.streaming.base import StreamPipeline
from orgatlas.streaming.static import StaticTable
from orgatlas.streaming.tables import EventLog, KeyedTable, StreamTable

FAILURES_PER_ALERT = 3


def _keep_latest_response(rows: DataFrame) -> DataFrame:
    """Keep the rows of the latest response for each identifier.

    Spark also applies the rank limit before the shuffle, so a hot key does not overload one task.
    """
    newest_first = Window.partitionBy("identifier").orderBy(*map(F.desc, TIME_ORDER))
    ranked = rows.withColumn("rank", F.rank().over(newest_first))
    return ranked.where("rank = 1").drop("rank")


class DirectoryEnrichment(StreamPipeline):
    """Maintains each candidate's addresses from the latest response that contained any.

    Failed and empty responses never remove addresses. Only candidates' response bodies are parsed.
    """

    table = StreamTable("report", lambda rows: _keep_latest_response(rows.distinct()))

    def __init__(self, store: Store, participants: DataFrame):
        super().__init__(store)
        self.candidates = StaticTable("candidates", candidates(participants))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return found(stream)

    def apply(self, batch: DataFrame, update: Update) -> None:
        addresses = extract_requested_addresses(
            join_participant_names(self.candidates.shelves_for(update, batch), batch)
        )
        # Checkpoint here so that AQE can split the skewed partition of a hot identifier's bodies.
        address_rows = checkpoint(
            addresses.select(*DIRECTORY_COLUMNS, *TIME_ORDER, "record_no")
        )
        self.table.add(update, self.table.merge(address_rows))

    def result(self) -> DataFrame:
        report = self.table.read(self.store.snapshot())
        return report.select(*DIRECTORY_COLUMNS, "response_id", "record_no")


def _aggregate_by_period(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_lookups", "n_ok", "n_transient"))
    max_elapsed = F.max("max_elapsed_ms").alias("max_elapsed_ms")
    return counts.groupBy("period_start").agg(*sums, max_elapsed)


class LookupHealth(StreamPipeline):
    """Counts lookups and failures in one-hour windows that slide every 15 minutes.

    Late rows are always counted. Deduplication checks only the days present in the batch, and each
    batch appends partial counts, so no state is carried between batches.
    """

    log = EventLog("lookups", ["response_id"], "fetched_at")
    table = StreamTable("periods", _aggregate_by_period)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TIME_ORDER, "status", "elapsed_ms")

    def apply(self, batch: DataFrame, update: Update) -> None:
        window = F.window("fetched_at", "1 hour", "15 minutes")
        new_lookups = self.log.record(update, batch).rows
        counts = new_lookups.groupBy(window.start.alias("period_start")).agg(
            F.count("*").alias("n_lookups"),
            F.count_if(is_found()).alias("n_ok"),
            F.count_if(is_transient()).alias("n_transient"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        self.table.add(update, counts)

    def result(self) -> DataFrame:
        periods = self.table.read(self.store.snapshot())
        *leading_cols, max_elapsed_col = periods.columns
        return periods.selectExpr(
            *leading_cols,
            "(n_lookups - n_ok) / n_lookups AS failure_rate",
            max_elapsed_col
        )


def _keep_earliest_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("change_id", "identifier", "changed_at").agg(
        F.min("match").alias("match")
    )


class ChangeLookupMatch(StreamPipeline):
    """Matches each missing-capability notice to the first lookup within the next 24 hours.

    Either side can arrive first: new events are joined against the same and adjacent days in the
    event log. A match can only move earlier, so the result is the earliest across all batches.
    """

    log = EventLog("events", ["is_notice", "id"], "at")
    table = StreamTable("matches", _keep_earliest_matches)

    @staticmethod
    def events(changes: DataFrame, responses: DataFrame) -> DataFrame:
        """Union change notices and responses into this pipeline's input stream."""
        notices = drop_null_identifiers(changes).where(reports_lacking())
        return union_by_name(
            notices.selectExpr(
                "true AS is_notice", "change_id AS id", "identifier", "changed_at AS at"
            ),
            responses.selectExpr(
                "false AS is_notice",
                "response_id AS id",
                "identifier",
                "fetched_at AS at",
                "status",
            ),
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        new_events = self.log.record(update, batch)
        nearby_events = self.log.on_days(
            update, {day + offset for day in new_events.days for offset in (-1, 0, 1)}
        )

        def filter_by_identifiers(events: DataFrame, keys: DataFrame) -> DataFrame:
            identifiers = keys.selectExpr("identifier", "true AS wanted").distinct()
            return look_up(
                events, identifiers, new_events.at_most, "identifier", ["id"]
            ).where("wanted")

        notices = checkpoint(
            filter_by_identifiers(
                nearby_events.where("is_notice"), new_events.rows
            ).selectExpr("id AS change_id", "identifier", "at AS changed_at")
        )
        lookups = filter_by_identifiers(
            nearby_events.where("NOT is_notice"), notices
        ).selectExpr("identifier", "at AS fetched_at", "id AS response_id", "status")
        joined = as_of_join(
            notices, lookups, "identifier", "changed_at", TIME_ORDER, forward=True
        )
        within_24h = micros_between("changed_at", "match.fetched_at") <= MICROS_PER_DAY
        self.table.add(
            update, joined.withColumn("match", F.when(within_24h, F.col("match")))
        )

    def result(self) -> DataFrame:
        matches = self.table.read(self.store.snapshot())
        lookup_cols = ("match.response_id", "match.fetched_at", "match.status")
        return matches.select("change_id", "identifier", "changed_at", *lookup_cols)


def _event_order_key() -> Column:
    """Return a lookup's sort key: its event time plus a tiebreaker."""
    return F.struct(*TIME_ORDER).alias("moment")


def failure_runs(lookups: DataFrame) -> DataFrame:
    """Find runs of consecutive transient failures in distinct (identifier, moment, transient) rows.

    Each input row represents `weight` lookups. Each run has `n_failures`, the sort keys of its
    `first` three failures, and the sort key of the lookup that `closed` it, if any.
    """
    timeline = DistributedWindow.of(lookups, ["identifier"], ["moment"]).measure(
        closed=next_non_null(F.when(~F.col("transient"), F.col("moment")))
    )
    failures = timeline.where(F.col("transient")).checkpoint().rows
    run_keys = ["identifier", "closed"]
    row_number = F.row_number().over(Window.partitionBy(*run_keys).orderBy("moment"))
    first_failures = failures.withColumn("turn", row_number).where(
        F.col("turn") <= FAILURES_PER_ALERT
    )
    combined = union_by_name(
        first_failures.select(*run_keys, "moment"), failures.select(*run_keys, "weight")
    )
    return combined.groupBy(*run_keys).agg(
        F.sort_array(F.collect_list("moment")).alias("first"),
        F.sum("weight").alias("n_failures"),
    )


def _summarise_failures_before(
    day: int, runs: DataFrame, n_identifiers: int, later_lookups: DataFrame
) -> DataFrame:
    """Summarise each run's failures before `day` as at most three weighted rows.

    The weights sum to the run's failure count minus its failures in `later_lookups`, which is the
    event log from `day` onwards as it was when `runs` was computed.
    """
    moments_before_day = F.filter(
        "first", lambda moment: period_number(moment.fetched_at, MICROS_PER_DAY) < day
    )
    started_runs = runs.withColumn("first", moments_before_day).where("size(first) > 0")
    failures = later_lookups.where("transient").select("identifier", _event_order_key())
    run_ends = started_runs.select("identifier", "closed", "n_failures")
    later_counts = (
        look_up(failures, run_ends, n_identifiers, "identifier", ["moment"])
        .where("n_failures IS NOT NULL AND (closed IS NULL OR moment < closed)")
        .groupBy("identifier")
        .count()
    )
    exploded = started_runs.join(later_counts, "identifier", "left").selectExpr(
        "*", "posexplode(first)"
    )
    return exploded.selectExpr(
        "identifier",
        "col AS moment",
        "true AS transient",
        "if(pos + 1 < size(first), 1, n_failures - coalesce(count, 0) - pos) AS weight",
    )


class _Identifiers:
    """A DataFrame's distinct identifiers and their count, which determines the join strategy."""

    def __init__(self, rows: DataFrame):
        distinct = rows.selectExpr("identifier", "true AS picked").distinct()
        self.table, metrics = checkpoint_iteration(distinct, n_identifiers=F.count("*"))
        self.count = metrics["n_identifiers"]

    def pick(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Filter `rows` to these identifiers."""
        if self.count > BROADCAST_ROWS:
            rows = bloom_filter_by_keys(rows, self.table, "identifier")
        joined = look_up(rows, self.table, self.count, "identifier", [salt_col])
        return joined.where("picked").drop("picked")


class FailureAlerts(StreamPipeline):
    """Maintains an alert for each run of three or more transient failures of one identifier.

    A late row can extend, split or close a run, so each batch recomputes its identifiers' runs
    from its earliest day onwards. Failures before that day are derived from each run's summary, so
    older lookups and runs that closed earlier are never read. Identifiers are skipped unless they
    have a new failure, an open run, or a run that closed on or after that day.
    """

    log = EventLog("lookups", ["response_id"], "fetched_at")
    closed_runs = KeyedTable("closed_runs", ["closed_day", "identifier", "closed"])
    open_runs = "open_runs"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "identifier", *TIME_ORDER, is_transient().alias("transient")
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        snapshot = self.store.snapshot()
        new_events = self.log.record(update, batch)
        has_history = self.open_runs in snapshot
        start_day = min(new_events.days, default=0)
        if has_history and not new_events.days:
            return
        relevant_lookups = new_events.rows.where("transient")
        if has_history:
            previously_open = snapshot.read(self.open_runs)
            recently_closed = self.closed_runs.read(
                snapshot, F.col("closed_day") >= start_day
            )
            candidate_runs = checkpoint(union_by_name(previously_open, recently_closed))
            non_transient = _Identifiers(candidate_runs).pick(
                new_events.rows.where("NOT transient"), "response_id"
            )
            relevant_lookups = union_by_name(relevant_lookups, non_transient)
        affected_ids = _Identifiers(relevant_lookups)

        recent_lookups = affected_ids.pick(
            self.log.since(update, start_day), "response_id"
        )
        timeline = recent_lookups.select(
            "identifier", _event_order_key(), "transient", F.lit(1).alias("weight")
        )
        unaffected_runs, stale_runs = [], None
        if has_history:
            affected_runs = checkpoint(affected_ids.pick(candidate_runs, "closed"))
            prior_failures = _summarise_failures_before(
                start_day,
                affected_runs,
                affected_ids.count,
                self.log.since(snapshot, start_day),
            )
            timeline, stale_runs = timeline.union(prior_failures), affected_runs.where(
                "closed IS NOT NULL"
            )
            unaffected_runs = [
                previously_open.join(affected_ids.table, "identifier", "left_anti")
            ]

        runs = checkpoint(failure_runs(timeline))
        closed = runs.where("closed IS NOT NULL").withColumn(
            "closed_day", period_number("closed.fetched_at", MICROS_PER_DAY)
        )
        still_open = union_by_name(runs.where("closed IS NULL"), *unaffected_runs).hint(
            "rebalance"
        )
        run_concurrently(
            update.spark,
            lambda: self.closed_runs.upsert(update, closed, stale_runs),
            lambda: update.replace(self.open_runs, still_open),
        )

    def result(self) -> DataFrame:
        snapshot = self.store.snapshot()
        runs = union_by_name(
            self.closed_runs.read(snapshot), snapshot.read(self.open_runs)
        )
        alerts = runs.withColumn("raised", F.get("first", FAILURES_PER_ALERT - 1))
        return alerts.where("raised IS NOT NULL").selectExpr(
            "raised.response_id",
            "identifier",
            "raised.fetched_at AS raised_at",
            "n_failures",
            "closed.fetched_at AS closed_at",
        )
