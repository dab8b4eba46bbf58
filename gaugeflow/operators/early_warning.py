"""Predict how likely a sensor at a normal level is to exceed the threshold at its next reading.

A sensor's state after one reading is its state before the next, so a single ordered pass yields
both the examples to score and, one row later, the same examples with their labels.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import folds
from gaugeflow.operators.alerts import DEFAULT_THRESHOLD
from gaugeflow.operators.scan import add_before_after_aggregates

FEATURES = {
    "level": "level",
    "usual_level": "level_sum / seen",
    "high_share": "highs / seen",
    "seconds_since_high": "coalesce((arrival_ms - high_ms) / 1000, 1e9)",
}


def situations(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Return each reading with its sensor's running aggregates just `before` and `after` it.

    `known_ms` is the latest arrival time among the aggregated rows.
    """
    is_high = F.col("vc") > threshold
    arrival_ms = F.unix_millis("arrival_time")
    # Clip levels to the range of interest so error codes and spikes do not dominate the mean.
    clipped_level = F.greatest(F.lit(-1), F.least("vc", F.lit(2 * threshold)))
    aggregates = {
        "seen": folds.count(),
        "highs": folds.count(is_high),
        "level_sum": folds.total(clipped_level),
        "level": folds.last(clipped_level),
        "is_high": folds.last(is_high),
        "arrival_ms": folds.last(arrival_ms),
        "high_ms": folds.highest(F.when(is_high, arrival_ms)),
        "known_ms": folds.highest(arrival_ms),
    }
    valid_df = readings.dropna(subset=["id", "vc"])
    states_df = add_before_after_aggregates(valid_df, ["id"], ["seq"], aggregates)
    return states_df.select("seq", "id", "before", "after")


def select_examples(states_df: DataFrame) -> DataFrame:
    """Select the readings at a normal level from the output of `situations`."""
    return states_df.select("seq", "id", "after.*").filter("NOT is_high")


def select_labelled_examples(states_df: DataFrame) -> DataFrame:
    """Select the examples (see `select_examples`) that have a next reading, and label them.

    `label` is 1 if the next reading was high, and `label_ms` is when the label became available.
    """
    label_exprs = "DOUBLE(after.is_high) AS label", "after.known_ms AS label_ms"
    return states_df.selectExpr("before.*", *label_exprs).filter("NOT is_high")


def train(labelled_df: DataFrame) -> DecisionTreeRegressionModel:
    """Fit a regression tree that predicts the positive label rate, or 0 if the input is empty."""
    training_df = _with_features(labelled_df).select("features", "label")
    if training_df.isEmpty():
        training_df = labelled_df.sparkSession.createDataFrame(
            [(Vectors.zeros(len(FEATURES)), 0.0)], training_df.schema
        )
    tree = DecisionTreeRegressor(
        predictionCol="risk", maxDepth=5, minInstancesPerNode=100, seed=0
    )
    return tree.fit(training_df)


def score(model: DecisionTreeRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the predicted `risk`, from 0 to 1."""
    return model.transform(_with_features(examples)).select(*examples.columns, "risk")


def evaluate(model: DecisionTreeRegressionModel, labelled_df: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a mean-label baseline."""
    return score(model, labelled_df).selectExpr(
        "count(*) AS n",
        "avg(pow(risk - label, 2)) AS error",
        "var_pop(label) AS baseline_error",
    )


def _with_features(df: DataFrame) -> DataFrame:
    df = df.withColumns({name: F.expr(sql_expr) for name, sql_expr in FEATURES.items()})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
