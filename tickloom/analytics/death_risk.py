"""A classifier that predicts which currently reporting nodes are about to be declared dead.

Each *example* is a (node, tick) pair with a heartbeat in the preceding period. Missed heartbeats and
parent changes tend to precede a failure, so recent counts of both feed a logistic regression.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, sqrt, when

from tickloom.operators.liveness import HEARTBEAT_COLUMNS, NODE_KEY, LivenessSweep

HORIZON = 5

_LOOKBACK_PERIODS = (4, 8, 14)
_FEATURES = tuple(
    f"{signal}_{lookback}"
    for signal in ("lost", "moves")
    for lookback in _LOOKBACK_PERIODS
)
_NODE_WINDOW_SPEC = f"PARTITION BY {', '.join(NODE_KEY)} ORDER BY period"


def build_labelled_examples(
    heartbeats: DataFrame,
    sweep: LivenessSweep = LivenessSweep(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Build examples with features from before ``tick_no``, labelled by whether the node ``dies`` within ``horizon``."""
    features = []
    for lookback in _LOOKBACK_PERIODS:
        lookback_window = f"OVER ({_NODE_WINDOW_SPEC} RANGE {lookback - 1} PRECEDING)"
        features += [
            f"least(age, {lookback}) - count(*) {lookback_window} AS lost_{lookback}",
            f"sum(moved) {lookback_window} AS moves_{lookback}",
        ]
    label_window = f"OVER ({_NODE_WINDOW_SPEC} RANGE BETWEEN CURRENT ROW AND {horizon - sweep.max_missed} FOLLOWING)"
    return (
        sweep.spans(heartbeats.select(*HEARTBEAT_COLUMNS))
        .withColumn(
            "falls_silent", coalesce(col("next_period") >= sweep.death(), lit(True))
        )
        .selectExpr(
            "*",
            f"period - first(period) OVER ({_NODE_WINDOW_SPEC}) + 1 AS age",
            f"int(NOT parent <=> lag(parent, 1, parent) OVER ({_NODE_WINDOW_SPEC})) AS moved",
        )
        .selectExpr(
            *NODE_KEY,
            "period + 1 AS tick_no",
            *features,
            f"double(max(falls_silent) {label_window}) AS dies",
        )
    )


def fit(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on distinct feature and label combinations, weighted by count. Their cardinality is bounded."""
    # A pseudo-count of 0.5 per class keeps the fit defined when the data has only one class or is empty.
    prior_df = labelled_df.sparkSession.range(2).selectExpr(
        *(f"0L AS {name}" for name in _FEATURES), "double(id) AS dies", "0.5D AS weight"
    )
    weighted_df = (
        _aggregate_to_weighted_rows(labelled_df)
        .unionByName(prior_df)
        .repartition(1)
        .sortWithinPartitions(*_FEATURES, "dies")
    )
    estimator = LogisticRegression(
        labelCol="dies", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(weighted_df))


def predict_risk(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column with each example's predicted probability of failure."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_with_feature_vector(features_df)).select(
        *features_df.columns, risk
    )


def evaluate_model(model: LogisticRegressionModel, labelled_df: DataFrame) -> DataFrame:
    """Return one row with the counts of ``cases`` and ``positives``, and the ROC AUC if both classes are present."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="dies", weightCol="weight", numBins=0
    )
    auc = evaluator.evaluate(
        predict_risk(model, _aggregate_to_weighted_rows(labelled_df))
    )
    counts = labelled_df.selectExpr(
        "count(*) AS cases", "count_if(dies = 1) AS positives"
    )
    return counts.withColumn(
        "roc_area", when(expr("positives BETWEEN 1 AND cases - 1"), auc)
    )


def _aggregate_to_weighted_rows(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy(*_FEATURES, "dies").agg(
        expr("double(count(*)) AS weight")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector, square-rooting the counts because each further event is less informative."""
    return df.withColumn("features", array_to_vector(array(*map(sqrt, _FEATURES))))
