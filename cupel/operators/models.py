"""MLlib customer models: churn prediction, revenue prediction and segmentation.

The two predictive models are trained at one cutoff date and evaluated at a later one, so the
reported metrics come from out-of-time validation.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cupel.frames import materialize
from cupel.operators.customers import RFM_MEASURES, total_spend

log = logging.getLogger(__name__)

_SEED = 7
_HALF_WEIGHT_DAYS = 20
_ACTIVITY_FEATURES = ("days_silent", "days_known", "active_days", "recent_active_days")


@dataclass(frozen=True)
class Backtest:
    """Backtest dates: train on outcomes from ``learn_at``, evaluate on those from ``score_at``."""

    learn_at: date
    score_at: date
    horizon_days: int = 180

    def __post_init__(self):
        if self.learn_at + timedelta(self.horizon_days) > self.score_at:
            raise ValueError(
                "the outcomes to learn from would reach past the scoring cut-off"
            )


@dataclass(frozen=True)
class PredictionResult:
    """Per-customer predictions and their evaluation metrics."""

    customers: DataFrame
    quality: dict[str, float | None]


def build_customer_features(
    purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build features and labels per cutoff date for each customer with an earlier purchase."""
    daily_spend = purchases.groupBy("customer_key", "full_date").agg(
        total_spend().alias("spend")
    )
    offset = datediff("full_date", "cut_off")
    spend = col("spend")
    is_past = offset < 0
    in_horizon = offset.between(0, horizon_days - 1)
    is_recent = offset.between(-horizon_days, -1)
    return (
        daily_spend.withColumn("cut_off", explode(lit(list(cutoffs))))
        .groupBy("customer_key", "cut_off")
        .agg(
            F.max(when(is_past, col("full_date"))).alias("last_purchase"),
            F.min(when(is_past, -offset)).alias("days_silent"),
            F.max(when(is_past, -offset)).alias("days_known"),
            count_if(is_past).alias("active_days"),
            count_if(is_recent).alias("recent_active_days"),
            total_spend(when(is_recent, spend)).alias("recent_revenue"),
            total_spend(when(is_past, spend)).alias("past_revenue"),
            total_spend(when(in_horizon, spend)).alias("actual_revenue"),
            (~bool_or(in_horizon)).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )


def predict_churn(purchases: DataFrame, backtest: Backtest) -> PredictionResult:
    """Predict each customer's probability of making no purchase within the horizon."""
    train_df, test_df = _train_test_split(purchases, backtest)
    predictions = test_df.withColumn("churn_probability", _fit_churn_model(train_df))
    metrics = _evaluate_churn_model(predictions)
    log.info("churn model at %s: %s", backtest.score_at, metrics)
    output_df = predictions.select(
        "customer_key", "days_silent", "churned", "churn_probability"
    )
    return PredictionResult(output_df, metrics)


def predict_revenue(purchases: DataFrame, backtest: Backtest) -> PredictionResult:
    """Predict each customer's expected revenue within the horizon.

    Most customers spend nothing, so this uses a two-part model: the purchase probability times a
    log-linear estimate of spend conditional on purchasing.
    """
    train_df, test_df = _train_test_split(purchases, backtest)
    expected_revenue = (1 - _fit_churn_model(train_df)) * _fit_conditional_spend_model(
        train_df
    )
    predictions = test_df.select(
        "customer_key",
        "last_purchase",
        "past_revenue",
        "actual_revenue",
        expected_revenue.alias("predicted_revenue"),
    )
    actual = col("actual_revenue").cast("double")
    predicted = col("predicted_revenue")
    metrics_df = predictions.agg(
        F.sum(actual).alias("actual_total"),
        F.sum(predicted).alias("predicted_total"),
        avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
    )
    metrics = metrics_df.collect()[0].asDict()
    log.info("revenue model at %s: %s", backtest.score_at, metrics)
    return PredictionResult(predictions, metrics)


def segment_customers(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` on the standardised logarithms of recency, frequency and spend."""
    rfm_df = materialize(rfm_df)
    log_features = [_clipped_log1p(col(name)) for name in RFM_MEASURES]
    stats = [struct(avg(x), stddev_pop(x), F.max(x) > F.min(x)) for x in log_features]
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev, varies) in zip(
            log_features, rfm_df.agg(*stats).first(), strict=True
        )
        if varies
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=_SEED, maxIter=60, tol=0.01
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _train_test_split(
    purchases: DataFrame, backtest: Backtest
) -> tuple[DataFrame, DataFrame]:
    """Build the training and test sets from a single scan of the purchases."""
    cutoffs = backtest.learn_at, backtest.score_at
    features_df = materialize(
        build_customer_features(purchases, cutoffs, backtest.horizon_days)
    )
    train_df, test_df = (
        features_df.filter(col("cut_off") == cutoff) for cutoff in cutoffs
    )
    return train_df, test_df


def _clipped_log1p(value: Column) -> Column:
    """Return ln(1 + value) to limit the influence of outliers, clipping negative inputs to 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return df.select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's linear predictor as a native expression, so scoring stays in codegen."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), lit(model.intercept))


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on activity features. Single-class data predicts that class."""
    features = [_clipped_log1p(col(name)) for name in _ACTIVITY_FEATURES]
    labeled_df = _assemble_training_data(
        train_df, features, col("churned").cast("double")
    )
    churn_rate = labeled_df.agg(avg("label")).collect()[0][0]
    if churn_rate in (None, 0.0, 1.0):
        return lit(0.5 if churn_rate is None else churn_rate)
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(labeled_df)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _fit_conditional_spend_model(train_df: DataFrame) -> Column:
    spend_per_day = col("past_revenue").cast("double") / col("active_days")
    features = [
        _clipped_log1p(value)
        for value in (*map(col, _ACTIVITY_FEATURES), spend_per_day)
    ]
    spend = col("actual_revenue").cast("double")
    buyers = train_df.filter(spend > 0)
    if buyers.isEmpty():
        return lit(0.0)
    regression = LinearRegression(regParam=1e-3, solver="normal")
    estimate = exp(
        _linear_predictor(
            regression.fit(_assemble_training_data(buyers, features, F.log(spend))),
            features,
        )
    )
    # Exponentiating a log-scale fit underestimates the mean, so apply a smearing correction.
    smearing_factor = buyers.agg(avg(spend / estimate)).collect()[0][0]
    # Very frequent buyers are rare and poorly fitted, so give their own history more weight.
    history_weight = col("recent_active_days") / (
        col("recent_active_days") + _HALF_WEIGHT_DAYS
    )
    recent_revenue = greatest(col("recent_revenue").cast("double"), lit(0.0))
    return (
        1 - history_weight
    ) * estimate * smearing_factor + history_weight * recent_revenue


def _evaluate_churn_model(predictions: DataFrame) -> dict[str, float | None]:
    """Return calibration metrics and, if both classes are present, the ROC AUC."""
    eval_df = predictions.select(
        "churn_probability", col("churned").cast("double").alias("label")
    )
    churn_rate, mean_prob = eval_df.agg(
        avg("label"), avg("churn_probability")
    ).collect()[0]
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    )
    auc = None if churn_rate in (None, 0.0, 1.0) else evaluator.evaluate(eval_df)
    return {"auc": auc, "churn_rate": churn_rate, "mean_probability": mean_prob}
