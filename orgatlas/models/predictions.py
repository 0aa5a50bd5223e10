"""Predictions for organisations. Each model returns its non-training rows, with labels if known."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.text import words
from orgatlas.models.classifier import is_held_out, fit_and_score, traits
from orgatlas.plans.lookups import FOUND_STATUS, GONE_STATUSES, get_latest_responses
from orgatlas.plans.participants import deduplicate_feed, drop_null_identifiers
from orgatlas.plans.quality import identifier_error
from orgatlas.plans.reports import industry_division
from orgatlas.schemas import CAPABILITIES, CAPABLE, FLAG, LACKING, UNIT_NUMBER
from orgatlas.scratch import checkpoint_iteration

_BAD_REQUEST = 400

# Number of hash buckets for words. Each bucket has one weight per industry.
_WORD_BUCKETS = 1 << 15


def log_employees() -> Column:
    """Return the log-scaled employee count of a unit, or 0 if it is unknown."""
    return F.log1p(F.greatest("antall_ansatte", F.lit(0)))


def _decades_from_2020(date_col: str) -> Column:
    """Scale a date to decades since 2020, clamping outliers to [-10, 10]. Null becomes 0."""
    decades = (F.coalesce(F.year(date_col), F.lit(2020)) - 2020) / 10
    return F.greatest(F.least(decades, F.lit(10.0)), F.lit(-10.0))


def predict_lookup_failures(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Predict the probability that a participant is not in the register, from feed data only.

    The label comes from the latest definitive response; transient failures are ignored.
    """
    definitive = get_latest_responses(
        responses.where(
            F.col("status").isin(FOUND_STATUS, _BAD_REQUEST, *GONE_STATUSES)
        )
    )
    labels = definitive.select(
        "identifier", (F.col("status") != FOUND_STATUS).cast("int").alias("label")
    )
    df = deduplicate_feed(drop_null_identifiers(feed)).join(
        labels, "identifier", "left"
    )
    categorical_features = traits(
        provider="provider",
        flaw=identifier_error(F.col("identifier")),
        undated=F.isnull("registered_on"),
        **{capability: capability for capability in CAPABILITIES},
    )
    return fit_and_score(
        df.withColumn("learn", F.isnotnull("label") & ~is_held_out("identifier")),
        ["identifier", "label"],
        F.concat(categorical_features, words(F.coalesce("name", F.lit("")))),
        {"registered": _decades_from_2020("registered_on")},
    )


def predict_missing_capability(units: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict the probability that a unit lacks the capability, from register data only."""
    label = F.when(F.col(FLAG) == LACKING, 1).when(F.col(FLAG) == CAPABLE, 0)
    labels = deduplicate_feed(
        feed.select("identifier", "line_no", label.alias("label"))
    )
    df = units.join(labels, F.col("identifier") == F.col(UNIT_NUMBER), "left")
    categorical_features = traits(
        form="organisasjonsform",
        division=industry_division(),
        vat="mva_registrert",
        country="forretningsadresse.landkode",
        staffed=F.col("antall_ansatte") > 0,
        undated=F.isnull("stiftelsesdato"),
        independent=F.isnull("overordnet_enhet"),
    )
    return fit_and_score(
        df.withColumn("learn", F.isnotnull("label") & ~is_held_out(UNIT_NUMBER)),
        [UNIT_NUMBER, "label"],
        categorical_features,
        {"size": log_employees(), "founded": _decades_from_2020("stiftelsesdato")},
    )


def predict_industries(units: DataFrame) -> DataFrame:
    """Predict each unit's industry division with naive Bayes on the words in its name.

    Complement naive Bayes (Rennie et al., 2003) is robust to hash collisions between rare words.
    """
    named_units, metrics = checkpoint_iteration(
        units.where("navn IS NOT NULL").select(
            UNIT_NUMBER,
            industry_division().alias("division"),
            words("navn").alias("words"),
            (F.isnotnull("naeringskode") & ~is_held_out(UNIT_NUMBER)).alias("learn"),
        ),
        n_rows=F.count_if("learn"),
    )
    inference_df = named_units.where("NOT learn")
    if metrics["n_rows"] == 0:
        return inference_df.selectExpr(
            UNIT_NUMBER, "division", "string(NULL) AS predicted_division"
        )
    stages = [
        StringIndexer(inputCol="division", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(
            modelType="complement",
            smoothing=2.0,
            probabilityCol="",
            rawPredictionCol="",
        ),
    ]
    indexer, vectorizer, model = (
        Pipeline(stages=stages).fit(named_units.where("learn")).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_division",
        labels=indexer.labelsArray[0],
    )
    predictions = label_decoder.transform(
        model.transform(vectorizer.transform(inference_df))
    )
    return predictions.select(UNIT_NUMBER, "division", "predicted_division")
