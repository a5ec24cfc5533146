"""Churn prediction: identify users who will be inactive for the next two weeks."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import materialize, materialize_with_metrics
from tunelake.functions.clock import DAY, instant, micros_between
from tunelake.functions.nulls import filled
from tunelake.plans.learning.scores import report_scores
from tunelake.schemas import columns
from tunelake.sinks.tables import TableSpec, Warehouse

HORIZON_DAYS = 14

# Number of time steps in the window used for features and training labels.
_STEPS_PER_HORIZON = 14

CHURN_SCORES = TableSpec(
    "serving",
    "churn_scores",
    columns(
        "user_id bigint, last_seen timestamp, sessions bigint, churned boolean, churn_score double"
    ),
)


def _build_user_features_as_of(
    visits: DataFrame, steps_back: int, history_steps: float
) -> DataFrame:
    """Build point-in-time features and churn labels for users known ``steps_back`` steps before the cutoff.

    Recency and session count are normalized by history length so they are comparable between training and scoring.
    """
    age = F.col("steps_back") - steps_back
    is_past = age >= 0
    history_length = max(history_steps - steps_back, 1)
    session_count = F.count_distinct(F.when(is_past, F.col("session_id")))
    features = [
        F.min(F.when(is_past, age)) / history_length,
        F.log(F.greatest(session_count, F.lit(1)) / history_length),
        F.log1p(F.count_if(is_past & (age < _STEPS_PER_HORIZON))),
    ]
    user_features = visits.groupBy("user_id").agg(
        F.max(F.when(is_past, F.col("last_seen"))).alias("last_seen"),
        session_count.alias("sessions"),
        F.bool_and(is_past).alias("churned"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )
    return user_features.filter("last_seen IS NOT NULL")


def churn_scores(page_view_events: DataFrame) -> DataFrame:
    """Return churn scores as of one horizon before the last page view, along with the actual outcomes.

    A logistic regression is trained on a snapshot taken one window earlier, so no data from after the
    cutoff leaks into its features or labels. The window is the horizon, or half of the history before
    the cutoff if that is shorter.
    """
    views = page_view_events.filter(filled("user_id", "ts"))
    min_ts, max_ts = (
        micros or 0
        for micros in views.agg(
            F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        ).first()
    )
    cutoff = max_ts - HORIZON_DAYS * DAY
    step = max(min(HORIZON_DAYS * DAY, (cutoff - min_ts) // 2) // _STEPS_PER_HORIZON, 1)
    steps_back = F.greatest(
        F.floor(micros_between("ts", instant(cutoff)) / step), F.lit(-1)
    )
    visits = materialize(
        views.groupBy("user_id", "session_id", steps_back.alias("steps_back")).agg(
            F.max("ts").alias("last_seen")
        )
    )
    train_features = _build_user_features_as_of(
        visits.filter("steps_back >= 0"), _STEPS_PER_HORIZON, (cutoff - min_ts) / step
    )
    train_data, metrics = materialize_with_metrics(
        train_features.selectExpr("features", "double(churned) AS label"),
        users=F.count("*"),
        churned=F.sum("label"),
    )
    user_count = metrics["users"] or 0
    churned_count = metrics["churned"] or 0
    scoring_features = _build_user_features_as_of(visits, 0, (cutoff - min_ts) / step)
    if 0 < churned_count < user_count:
        estimator = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_data.withColumn("features", array_to_vector("features"))
        )
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        scored = scoring_features.withColumn(
            "churn_score", 1 / (1 + F.exp(-sum(terms, model.intercept)))
        )
    else:
        logging.getLogger(__name__).warning(
            "the history lacks one outcome, so all users get the smoothed churn rate"
        )
        scored = scoring_features.withColumn(
            "churn_score", F.lit((churned_count + 1) / (user_count + 2))
        )
    return scored.select(*CHURN_SCORES.columns)


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a churned user scores higher than a retained user.

    Scores are rounded to four decimal places, and ties count as 0.5.
    """
    score_buckets = scored.groupBy(F.round("churn_score", 4).alias("score")).agg(
        F.count_if("churned").alias("gone"),
        F.count_if(~F.col("churned")).alias("loyal"),
    )
    ranked = score_buckets.withColumn(
        "beaten", F.sum("loyal").over(Window.orderBy("score")) - F.col("loyal") / 2
    )
    return ranked.selectExpr(
        "try_divide(sum(gone * beaten), double(sum(gone)) * sum(loyal)) AS area_under_roc",
        "sum(gone) AS churned_users",
        "sum(loyal) AS loyal_users",
    )


def predict_and_score(
    warehouse: Warehouse, page_view_events: DataFrame
) -> dict[str, float | None]:
    """Write the churn scores to the warehouse and report their ROC AUC."""
    table = warehouse.table(CHURN_SCORES)
    table.replace(churn_scores(page_view_events))
    return report_scores(warehouse, "churn", area_under_roc(table.read()))
