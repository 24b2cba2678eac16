"""Predict which devices will lapse, i.e. send no events for a day and drop out of the audience."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_to_epoch_day,
    period_index,
)
from airtally.models.forecast import DEFAULT_TARGET_DATE
from airtally.operators.events import filter_viewer_events
from airtally.sources.tables import read_events
from airtally.workspace import materialize

TRAINING_DAYS = 7
REGULARISATION = 0.03
# Round coefficients for reproducibility: their last digits depend on the summation order.
_MODEL_DECIMALS = 5


def build_device_features(
    events: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Build features and a label for each epoch ``day`` in a range and each device seen before it.

    ``features`` and ``silent_share`` use only events before that day. The ``lapsed`` label is true
    if the device sent no events on that day.
    """
    active_day = F.col("active_day")
    day = F.col("day")

    def historical_col(name: str) -> Column:
        return F.when(active_day < day, F.col(name))

    tenure_days = day - F.min(historical_col("active_day"))
    idle_hours = (
        day * SECONDS_PER_DAY - F.max(historical_col("last_second"))
    ) / SECONDS_PER_HOUR
    inactive_share = (tenure_days - F.count(historical_col("active_day")) + 1) / (
        tenure_days + 2
    )
    features = F.array(
        inactive_share,
        F.log1p(idle_hours),
        (idle_hours > 24).cast("double"),
        (idle_hours > 48).cast("double"),
        F.log1p(F.sum(historical_col("events")) / tenure_days),
        F.log1p(F.sum(F.when(active_day == day - 1, F.col("events")).otherwise(0))),
    )
    return (
        filter_viewer_events(events)
        .groupBy("mac", period_index("second", SECONDS_PER_DAY).alias("active_day"))
        .agg(F.count("*").alias("events"), F.max("second").alias("last_second"))
        .repartition("mac")
        .withColumn(
            "day", F.explode(F.sequence(F.lit(first_day).cast("long"), F.lit(last_day)))
        )
        .groupBy("mac", "day")
        .agg(
            features.alias("features"),
            inactive_share.alias("silent_share"),
            (~F.bool_or(active_day == day)).alias("lapsed"),
        )
        .filter(F.col("silent_share").isNotNull())
    )


def device_lapse_risk(
    events: DataFrame, target_date: datetime.date, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return each known device's lapse probability and actual outcome for ``target_date``.

    Trains a logistic regression on the preceding ``training_days`` days, with one example per
    device and day. Features always cover a device's full history. If the training data has fewer
    than two classes, falls back to the device's smoothed share of inactive days.
    """
    target_day = date_to_epoch_day(target_date)
    device_features = materialize(
        build_device_features(events, target_day - training_days, target_day)
    )
    train_df = device_features.filter(F.col("day") < target_day)
    inference_df = device_features.filter(F.col("day") == target_day)
    if train_df.select("lapsed").distinct().count() < 2:
        return inference_df.select("mac", F.col("silent_share").alias("risk"), "lapsed")

    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION).fit(examples)
    fitted_params = (model.intercept, *model.coefficients)
    intercept, *coefficients = (
        round(float(value), _MODEL_DECIMALS) for value in fitted_params
    )
    terms = (
        F.col("features")[index] * coefficient
        for index, coefficient in enumerate(coefficients)
    )
    risk = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    return inference_df.select("mac", risk.alias("risk"), "lapsed")


def run_device_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    target_date: datetime.date = DEFAULT_TARGET_DATE,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Predict the probability that each device sends no events on the target date."""
    return device_lapse_risk(read_events(spark, data_dir), target_date, training_days)
