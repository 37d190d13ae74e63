"""Predict the probability of a binary purchase outcome from the producer and purchase value.

The model is a logistic regression on the producer's smoothed log odds (target encoding) and the
log-scaled value. Producer counts are stored in a table and joined, so the model scales to any
number of producers. Training cases use out-of-fold counts to prevent target leakage.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    log1p,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from ledgerline.operators.skew import find_hot_keys, salted_join
from ledgerline.schemas import LONG, PURCHASE, Table, build_schema
from ledgerline.sources.scratch import materialize
from ledgerline.sources.store import Store

log = logging.getLogger(__name__)

_FOLDS = 5
# Element f of each array excludes fold f. The last element covers all folds, for scoring.
_PRODUCER_COUNTS = Table(
    "producer_counts",
    build_schema(producer_id=LONG, hits=ArrayType(LONG), misses=ArrayType(LONG)),
)
_REGRESSION = "regression"
_FEATURE_COUNT = 3
# Further digits are floating-point noise from the order in which tasks sum their gradients.
_DIGITS = 6


@dataclass(frozen=True)
class Prior:
    """Smoothing pseudo-counts added to every producer, in proportion to the overall base rate."""

    hits: float
    misses: float


@dataclass(frozen=True)
class PropensityModel:
    """A fitted propensity model. See `ledgerline.models.cases` for the input schema."""

    producer_counts: DataFrame
    prior: Prior
    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls, store: Store, train_df: DataFrame, prior_cases: float
    ) -> "PropensityModel":
        """Fit a model and write it to `store`, without committing."""
        fold = pmod(xxhash64("purchase_id"), _FOLDS).cast("int")
        label = col("label")
        fold_masks = [fold != held_out for held_out in range(_FOLDS + 1)]
        counts = train_df.groupBy("producer_id").agg(
            array(*(count_if(label & mask) for mask in fold_masks)).alias("hits"),
            array(*(count_if(~label & mask) for mask in fold_masks)).alias("misses"),
        )
        counts = store.replace(_PRODUCER_COUNTS, counts)
        (base_rate,) = train_df.agg((count_if(label) + 1) / (count("*") + 2)).first()
        prior = Prior(prior_cases * base_rate, prior_cases * (1 - base_rate))

        regression = _fit_regression(_with_features(train_df, counts, prior, fold))

        store.clear(_REGRESSION)
        regression.save(store.new_folder(_REGRESSION))
        store.properties["prior"] = asdict(prior)
        return cls(counts, prior, regression)

    @classmethod
    def load(cls, store: Store) -> "PropensityModel":
        regression = LogisticRegressionModel.load(*store.paths(_REGRESSION))
        return cls(
            store.read(_PRODUCER_COUNTS), Prior(**store.properties["prior"]), regression
        )

    def score(self, cases: DataFrame) -> DataFrame:
        """Add the probability as `chance`. Labels are ignored; unseen producers use the prior."""
        features_df = _with_features(
            cases, self.producer_counts, self.prior, lit(_FOLDS)
        )
        prob = F.round(vector_to_array(col("probability"))[1], _DIGITS)
        return self.regression.transform(features_df).select(
            *cases.columns, prob.alias("chance")
        )


def train_and_score(store: Store, cases: DataFrame, prior_cases: float) -> DataFrame:
    """Fit on the training cases and return all cases, with `chance` set for the held-out ones.

    `prior_cases` is the smoothing strength: the case count at which a producer's own rate and the
    overall rate have equal weight. The model is committed to `store` along with its evaluation
    metrics on the labelled held-out cases, available as `store.properties["quality"]`.
    """
    cases = materialize(cases, "cases")
    train_df = cases.filter("is_training")
    model = PropensityModel.fit(store, train_df, prior_cases)
    scored_df = materialize(model.score(cases.filter("NOT is_training")), "scores")
    metrics = _evaluate_predictions(scored_df.dropna(subset="label"))
    store.commit(quality=metrics)
    log.info("held-out quality: %s", metrics)
    return scored_df.unionByName(train_df, allowMissingColumns=True)


def _with_features(
    cases: DataFrame, counts: DataFrame, prior: Prior, fold: Column
) -> DataFrame:
    hits = get("hits", fold)
    misses = get("misses", fold)
    log_odds_lift = log1p(hits / prior.hits) - log1p(misses / prior.misses)
    features = array(
        zeroifnull(log_odds_lift),
        zeroifnull(asinh("purchase_total_value")),
        isnull("purchase_total_value").cast("double"),
    )
    hot_producers = find_hot_keys(cases, ["producer_id"])
    joined_df = salted_join(
        cases, counts, hot_producers, "left", spread_by=PURCHASE.key
    )
    return joined_df.withColumn("features", array_to_vector(features))


def _fit_regression(features_df: DataFrame) -> LogisticRegressionModel:
    examples = features_df.select(col("label").cast("int"), "features")
    # Add one all-zero example per class so the fit works with a missing class or empty input.
    zeros = array_to_vector(lit([0.0] * _FEATURE_COUNT))
    dummy_examples = features_df.sparkSession.range(2, numPartitions=1).select(
        "id", zeros
    )
    return LogisticRegression(regParam=1e-4, tol=1e-5).fit(
        examples.union(dummy_examples)
    )


def _evaluate_predictions(labelled_df: DataFrame) -> dict[str, float | None]:
    predictions = labelled_df.select("chance", col("label").cast("double"))
    metrics = predictions.agg(
        count("*").alias("cases"),
        count_if(col("label") == 1).alias("positives"),
        avg((col("chance") - col("label")) ** 2).alias("brier_score"),
    ).first()
    auc = None
    if 0 < metrics.positives < metrics.cases:
        auc = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(
            predictions
        )
    return {**metrics.asDict(), "area_under_roc": auc}
