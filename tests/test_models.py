"""Test model accuracy on held-out rows and behaviour with little or no training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orgatlas.jobs import learning
from orgatlas.models import linkage, predictions
from orgatlas.models.classifier import fit_and_score, traits
from orgatlas.schemas import FLAG, UNIT_NUMBER
from orgatlas.sources.tables import read_tables
from tests.support import assert_rows_equal, in_background, run_sql

JOBS = [
    learning.predict_lookup_failure,
    learning.predict_lacking_capability,
    learning.predict_industry_from_name,
    learning.link_unidentified_participants,
    learning.outreach_segments,
    learning.outreach_segment_profiles,
]


@pytest.fixture(scope="module")
def result_of(spark, folders):
    cases = [(job, data_set) for data_set in folders for job in JOBS]
    with in_background(
        lambda case: case[0](spark, folders[case[1]]).toPandas(), cases
    ) as futures:
        yield lambda job, data_set="sample": futures[job, data_set].result(timeout=600)


def compute_roc_auc(scored: pd.DataFrame) -> float:
    pos_scores, neg_scores = (
        scored.score[scored.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


@pytest.mark.parametrize(("job", "least_area"), [(JOBS[0], 0.68), (JOBS[1], 0.75)])
def test_scores_meet_min_auc_and_are_calibrated(result_of, job, least_area):
    scored = result_of(job)
    held_out = scored.dropna(subset="label")
    assert scored.score.between(0, 1).all() and scored.iloc[:, 0].is_unique
    assert len(held_out) >= 400 and (held_out.iloc[:, 0] % 5 == 0).all()
    assert compute_roc_auc(held_out) >= least_area
    assert held_out.score.mean() == pytest.approx(held_out.label.mean(), abs=0.05)


def test_industry_predictions_meet_min_accuracy(result_of):
    predicted = result_of(learning.predict_industry_from_name)
    held_out = predicted.dropna(subset="division")
    assert predicted.predicted_division.notna().all() and len(held_out) >= 400
    assert (held_out.division == held_out.predicted_division).mean() >= 0.72


@pytest.mark.parametrize("job", JOBS[:4])
def test_held_out_labels_do_not_leak(spark, folders, result_of, job):
    units_df, feed_df, responses_df = read_tables(
        spark,
        folders["sample"],
        "register_units",
        "participant_feed",
        "register_responses",
    )

    def corrupt_labels(df, column: str, value: str, key: str = "identifier"):
        return df.withColumn(column, F.expr(f"if({key} % 5 = 0, {value}, {column})"))

    def rotate_identifiers():
        """Give each held-out unit's feed rows the identifier of an adjacent held-out unit."""
        identifiers = sorted(
            row[0] for row in units_df.where("organisasjonsnummer % 5 = 0").collect()
        )
        mapping_df = spark.createDataFrame(
            zip(identifiers, np.roll(identifiers, 1).tolist()), ["identifier", "new"]
        )
        return feed_df.join(mapping_df, "identifier", "left").withColumn(
            "identifier", F.coalesce("new", "identifier")
        )

    corrupted_runs = (
        lambda: predictions.predict_lookup_failures(
            feed_df, corrupt_labels(responses_df, "status", "404")
        ),
        lambda: predictions.predict_missing_capability(
            units_df, corrupt_labels(feed_df, FLAG, "'Nei'")
        ),
        lambda: predictions.predict_industries(
            corrupt_labels(units_df, "naeringskode", "'99'", UNIT_NUMBER)
        ),
        lambda: linkage.link_feed_to_units(rotate_identifiers(), units_df),
    )
    actual, baseline = (
        result.set_index(result.columns[0]).sort_index().iloc[:, -1]
        for result in (corrupted_runs[JOBS.index(job)]().toPandas(), result_of(job))
    )
    pd.testing.assert_series_equal(actual, baseline, atol=1e-6)


def test_classifier_handles_high_cardinality_features(spark):
    df = spark.range(40_000).selectExpr(
        "id % 1000 AS kind",
        "int(pmod(hash(id % 1000), 2)) AS label",
        "id >= 1000 AS learn",
    )
    scored = fit_and_score(df, ["label"], traits(kind="kind"), {}).toPandas()
    assert len(scored) == 1_000 and (scored.score.round() == scored.label).mean() > 0.98


def test_linkage_matches_feed_rows_to_correct_units(result_of, folders):
    names = run_sql(
        "SELECT line_no, name, navn FROM participant_feed"
        " LEFT JOIN register_units ON identifier = organisasjonsnummer",
        folders["sample"],
    ).to_pandas()
    linked = result_of(learning.link_unidentified_participants).merge(
        names, on="line_no"
    )
    held_out = linked.dropna(subset="identifier")
    is_correct = held_out.identifier == held_out.matched_unit
    assert linked.line_no.is_unique and len(held_out) >= 400
    assert is_correct.mean() >= 0.96
    assert (
        is_correct[held_out.navn.notna() & (held_out.name != held_out.navn)].mean()
        >= 0.7
    )
    assert held_out.matched_unit[~is_correct].notna().sum() <= 0.01 * len(held_out)
    assert (linked.groupby("name").matched_unit.nunique(dropna=False) == 1).all()


def test_linkage_without_training_data(spark):
    # Synthetic names, one with an intentional typo.
    feed_rows = [
        (1, None, "Fjord Byg A/S"),
        (2, None, "HELT ANNET AS"),
        (3, None, None),
    ]
    feed_df = spark.createDataFrame(
        feed_rows, "line_no long, identifier long, name string"
    )
    unit_rows = [(7, "FJORD BYGG AS"), (8, None)]
    units_df = spark.createDataFrame(unit_rows, "organisasjonsnummer long, navn string")
    assert_rows_equal(
        linkage.link_feed_to_units(feed_df, units_df), [(1, None, 7), (2, None, None)]
    )


def test_within_segment_variance_is_below_total_variance(result_of):
    members = result_of(learning.outreach_segments)
    clustered = members[members.segment > 0]
    founding_dates = pd.to_datetime(clustered.stiftelsesdato)
    numeric = pd.DataFrame(
        {"size": np.log1p(clustered.antall_ansatte), "year": founding_dates.dt.year}
    )
    one_hot = pd.get_dummies(clustered[["organisasjonsform", "division"]], dtype=float)
    features = pd.concat(
        [(numeric - numeric.mean()) / numeric.std() / 2, one_hot], axis=1
    )
    residuals = features - features.groupby(clustered.segment).transform("mean")
    assert members.identifier.is_unique and clustered.segment.nunique() == 8
    assert residuals.var().sum() < 0.7 * features.var().sum()


def test_segments_do_not_depend_on_partitioning(scattered, folders, result_of):
    rerun_df = learning.outreach_segments(scattered, folders["sample"]).select(
        "identifier", "segment"
    )
    members = result_of(learning.outreach_segments)
    assert_rows_equal(
        rerun_df, zip(members.identifier.tolist(), members.segment.tolist())
    )


def test_profiles_report_modes_and_medians_per_segment(result_of):
    members = result_of(learning.outreach_segments)
    profiles = result_of(learning.outreach_segment_profiles).set_index("segment")
    assert profiles.n_organisations.sum() == len(members)
    for segment, group in members[members.segment > 0].groupby("segment"):
        years = pd.to_datetime(group.stiftelsesdato).dt.year
        modes = [
            group[column].mode()[0] for column in ("organisasjonsform", "division")
        ]
        medians = [
            values.quantile(0.5, "lower") for values in (group.antall_ansatte, years)
        ]
        assert profiles.loc[segment].tolist() == [len(group), *modes, *medians]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_edge_case_and_empty_tables(result_of, job):
    edge_case_result = result_of(job, "awkward")
    empty_result = result_of(job, "empty")
    assert len(edge_case_result) > 0 and edge_case_result.iloc[:, 0].is_unique
    assert "score" not in edge_case_result or edge_case_result.score.between(0, 1).all()
    assert empty_result.empty and list(empty_result.columns) == list(
        edge_case_result.columns
    )
