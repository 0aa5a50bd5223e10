"""Cluster organisations that lack the capability into segments for targeted outreach."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.models.classifier import build_feature_pipeline, traits
from orgatlas.models.predictions import log_employees
from orgatlas.operators.sampling import DEFAULT_SEED
from orgatlas.plans.reports import industry_division
from orgatlas.schemas import UNIT_NUMBER
from orgatlas.scratch import checkpoint, checkpoint_iteration

NUM_SEGMENTS = 8
NOT_IN_REGISTER = 0

_FEATURE_BUCKETS = 1 << 12
_ROWS_PER_TASK = 500_000


def segment(
    candidates: DataFrame,
    units: DataFrame,
    n_segments: int = NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster candidates with k-means and return each with its `segment` and input attributes.

    Segments are numbered from 1, ordered by their centroid's employee count and then age. Segment 0
    holds the candidates that are not in the register. Results are deterministic for the same rows
    and seed, regardless of input partitioning.
    """
    enriched = candidates.join(
        units, F.col("identifier") == F.col(UNIT_NUMBER), "left"
    ).select(
        "identifier",
        "name",
        "organisasjonsform",
        industry_division().alias("division"),
        "antall_ansatte",
        "stiftelsesdato",
        F.isnotnull(UNIT_NUMBER).alias("registered"),
    )
    numeric_features = {
        "size": F.when(F.isnotnull("antall_ansatte"), log_employees()),
        "founded": F.year("stiftelsesdato"),
    }
    enriched, metrics = checkpoint_iteration(
        enriched,
        n_registered=F.count_if("registered"),
        # Round for reproducibility: floating-point sums depend on the order of their terms.
        **{
            f"mean_{name}": F.round(F.avg(value), 3)
            for name, value in numeric_features.items()
        },
        **{
            f"spread_{name}": F.round(F.stddev_pop(value), 3)
            for name, value in numeric_features.items()
        },
    )
    columns = [
        "identifier",
        "segment",
        *enriched.drop("identifier", "registered").columns,
    ]
    unregistered = enriched.where("NOT registered").withColumn(
        "segment", F.lit(NOT_IN_REGISTER)
    )
    if metrics["n_registered"] == 0:
        return unregistered.select(*columns)

    # Scale by two standard deviations so numeric and categorical features have similar weight.
    scaled = {
        name: F.zeroifnull(
            (value - (metrics[f"mean_{name}"] or 0.0))
            / (2 * (metrics[f"spread_{name}"] or 1.0))
        )
        for name, value in numeric_features.items()
    }
    registered = enriched.where("registered").withColumns(
        {"traits": traits(form="organisasjonsform", division="division"), **scaled}
    )
    encoder = build_feature_pipeline("traits", list(scaled), _FEATURE_BUCKETS)
    # K-means samples initial centroids per partition, so partition and sort deterministically.
    points = (
        registered.groupBy("traits", *scaled)
        .count()
        .repartition(
            metrics["n_registered"] // _ROWS_PER_TASK + 1, F.xxhash64("traits", *scaled)
        )
    )
    points = checkpoint(points.sortWithinPartitions("traits", *scaled))
    k_means = KMeans(k=n_segments, seed=seed, weightCol="count", maxIter=20, tol=0.01)
    model = k_means.fit(encoder.transform(points))
    centroids = np.array(model.clusterCenters()).round(6)
    cluster_to_segment = (
        np.argsort(np.lexsort((-centroids[:, -1], centroids[:, -2]))) + 1
    )
    segmented = model.transform(encoder.transform(registered)).withColumn(
        "segment", F.lit(cluster_to_segment.tolist())[F.col("prediction")]
    )
    return segmented.select(*columns).union(unregistered.select(*columns))


def build_segment_profiles(segmented: DataFrame) -> DataFrame:
    """Summarise each segment's size and typical attributes for campaign planning."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_organisations"),
        F.mode("organisasjonsform", deterministic=True).alias("usual_form"),
        F.mode("division", deterministic=True).alias("usual_division"),
        F.percentile_approx("antall_ansatte", 0.5).alias("median_employees"),
        F.percentile_approx(F.year("stiftelsesdato"), 0.5).alias("median_year_founded"),
    )
