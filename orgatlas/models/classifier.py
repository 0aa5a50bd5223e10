"""Logistic regression on categorical and numeric features, and the train/holdout split."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.scratch import checkpoint, checkpoint_iteration

HOLD_OUT_ONE_IN = 5

# Feature hashing keeps every category regardless of cardinality, though rare ones may collide.
FEATURE_BUCKETS = 1 << 16
# L2 regularisation strength, expressed in rows; its effect decreases as the training set grows.
_PRIOR_ROWS = 20.0


def is_held_out(id_col: str) -> Column:
    """Return whether an organisation is held out of training for evaluation."""
    return F.col(id_col) % HOLD_OUT_ONE_IN == 0


def traits(**values: Column | str) -> Column:
    """Encode categorical features as an array of `name=value` strings. Null is also a category."""
    return F.array(
        *(F.format_string(f"{name}=%s", value) for name, value in values.items())
    )


def build_feature_pipeline(
    terms_col: str, numeric_cols: Sequence[str], n_buckets: int
) -> PipelineModel:
    """Build a pipeline that assembles `features` from hashed terms and numeric columns.

    The pipeline does not need fitting.
    """
    return PipelineModel(
        [
            HashingTF(
                inputCol=terms_col,
                outputCol="_hashed",
                numFeatures=n_buckets,
                binary=True,
            ),
            VectorAssembler(inputCols=["_hashed", *numeric_cols], outputCol="features"),
        ]
    )


def fit_and_score(
    df: DataFrame,
    columns: Sequence[str],
    categorical_features: Column,
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Train on the rows where `learn` is true and return `columns` and `score` for the others.

    `label` must be 0 or 1, and the score is the estimated probability of 1. `numeric_features` must
    be non-null. If the training set lacks either class, every score is the smoothed label mean.
    """
    required_cols = dict.fromkeys(
        [*columns, "learn", "label", "_traits", *numeric_features]
    )
    df, metrics = checkpoint_iteration(
        df.withColumns({"_traits": categorical_features, **numeric_features}).select(
            *required_cols
        ),
        n_rows=F.count_if("learn"),
        n_positive=F.expr("count_if(learn AND label = 1)"),
    )
    inference_df = df.where("NOT learn")
    if metrics["n_positive"] in (0, metrics["n_rows"]):
        smoothed_mean = (metrics["n_positive"] + 1) / (metrics["n_rows"] + 2)
        return inference_df.select(*columns, F.lit(smoothed_mean).alias("score"))
    encoder = build_feature_pipeline("_traits", list(numeric_features), FEATURE_BUCKETS)
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ROWS / metrics["n_rows"],
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    # Collapse rows with identical features and label into one weighted row before iterative fitting.
    train_df = df.where("learn").groupBy("label", "_traits", *numeric_features).count()
    model = regression.fit(encoder.transform(checkpoint(train_df)))
    # The training summary references the session, which Spark 4.1 cannot serialise with the model.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(encoder.transform(inference_df))
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"))
