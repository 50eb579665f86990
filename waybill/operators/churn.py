"""Churn prediction: the probability that a sender sends no parcels in an upcoming month."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from waybill.functions.periods import (
    Period,
    timestamp_literal,
    truncate_to_month,
    month_start,
)
from waybill.sources.scratch import materialize

_REG_PARAM = 1e-3
# Round the weights to remove floating-point noise from parallel sums, so scores are reproducible.
_WEIGHT_DIGITS = 5


def predict_churn(parcels: DataFrame, month: datetime) -> DataFrame:
    """Score every sender active before ``month``; ``churned`` is that month's actual outcome.

    A logistic regression is trained on every earlier month that has parcels, using each sender's
    features as of the start of that month, labelled by whether they sent no parcels during it.
    """
    history = parcels.filter(col("created_at") < timestamp_literal(month_start(month)))
    training_months = (
        history.select(truncate_to_month(col("created_at"))).distinct().collect()
    )
    cutoffs = [
        month_start(month),
        *sorted(month_start(row[0]) for row in training_months),
    ]
    senders = materialize(
        parcels.filter(col("created_at") < timestamp_literal(month_start(month, 1)))
        .groupBy(col("sender_client_id").alias("client_id"))
        .agg(array(*(_features_and_label(cutoff) for cutoff in cutoffs)).alias("cases"))
    )
    training_data = senders.select(
        inline(F.slice("cases", 2, len(training_months)))
    ).filter("had_sent")
    log_odds = _fit_log_odds(training_data)
    return (
        senders.select("client_id", inline(F.slice("cases", 1, 1)))
        .filter("had_sent")
        .select(
            "client_id",
            (1 / (1 + exp(-log_odds))).alias("churn_probability"),
            "churned",
        )
    )


def _features_and_label(cutoff: datetime) -> Column:
    """Aggregate a sender's parcels into features as of ``cutoff`` and that month's churn label."""
    created_at = col("created_at")
    prior_order_date = when(
        created_at < timestamp_literal(cutoff), created_at.cast("date")
    )

    def count_orders(start_month_offset: int, end_month_offset: int) -> Column:
        period = Period(
            month_start(cutoff, start_month_offset),
            month_start(cutoff, end_month_offset),
        )
        return count_if(period.contains(created_at))

    features = [
        datediff(lit(cutoff.date()), F.max(prior_order_date)),
        datediff(lit(cutoff.date()), F.min(prior_order_date)),
        count(prior_order_date),
        count_orders(-1, 0),
        count_orders(-3, 0),
    ]
    return struct(
        (count(prior_order_date) > 0).alias("had_sent"),
        array(*(log1p(feature) for feature in features)).alias("features"),
        (count_orders(0, 1) == 0).alias("churned"),
    )


def _fit_log_odds(training_data: DataFrame) -> Column:
    """Fit the model and return the log-odds of churn as an expression over ``features``."""
    num_churned, total = training_data.agg(count_if("churned"), count("*")).first()
    if num_churned in (0, total):
        # Empty or single-class data cannot train a classifier, so use the smoothed base rate.
        return lit(math.log((num_churned + 1) / (total - num_churned + 1)))
    examples = training_data.select(
        array_to_vector("features").alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REG_PARAM).fit(examples)
    return _linear_predictor(model.intercept, model.coefficients.toArray().tolist())


def _linear_predictor(intercept: float, weights: Sequence[float]) -> Column:
    features = col("features")
    terms = [
        features[i] * round(weight, _WEIGHT_DIGITS) for i, weight in enumerate(weights)
    ]
    return sum(terms, lit(round(intercept, _WEIGHT_DIGITS)))


def evaluate_churn(scores: DataFrame) -> DataFrame:
    """Return one row with the sender count, ROC AUC, mean score and observed churn rate."""
    labelled = scores.withColumn("label", col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        labelled
    )
    has_both_classes = F.min("label") < F.max("label")
    return labelled.agg(
        count("*").alias("senders"),
        when(has_both_classes, auc).alias("area_under_roc"),
        avg("churn_probability").alias("mean_score"),
        avg("label").alias("churned_share"),
    )
