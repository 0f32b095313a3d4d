"""Retention model that predicts which recently active users will return."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, when

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.functions.instants import DAY, micros_between
from shoptrail.functions.numbers import floor_div, sum_or_zero
from shoptrail.models.classifier import fit_chance, score_quality
from shoptrail.models.outcome import Outcome
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize

RECENT_DAYS = 28
HORIZON_DAYS = 14


def user_return_prediction(events: DataFrame, cutoff: dt.datetime) -> Outcome:
    """Return the 14-day ``returned`` label and predicted ``score`` for users active in the 28 days before ``cutoff``.

    The model is trained on a snapshot from 14 days earlier, so no training label uses data from after the cutoff.
    """
    daily_activity = (
        events.filter(has_timestamp_and_keys("user_id"))
        .filter(
            col("event_timestamp")
            >= cutoff - dt.timedelta(days=HORIZON_DAYS + RECENT_DAYS)
        )
        .filter(col("event_timestamp") < cutoff + dt.timedelta(days=HORIZON_DAYS))
        .groupBy(
            "user_id",
            floor_div(micros_between(lit(cutoff), "event_timestamp"), DAY).alias("day"),
        )
        .agg(
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    daily_activity = materialize(daily_activity, "user-days")
    train_df = _build_user_features(daily_activity, -HORIZON_DAYS)
    test_df = _build_user_features(daily_activity, 0)
    feature_columns = [
        name for name in train_df.columns if name not in ("user_id", "returned")
    ]
    predictions = test_df.select(
        "user_id",
        "returned",
        fit_chance(train_df, feature_columns, "returned").alias("score"),
    )
    return Outcome(predictions, score_quality(predictions, "returned"))


def _build_user_features(daily_activity: DataFrame, as_of_day: int) -> DataFrame:
    """Build features and the label for users who were recently active as of the start of day offset ``as_of_day``."""
    days_ago = as_of_day - col("day")
    is_recent = days_ago.between(1, RECENT_DAYS)
    features = {
        "active_days": count_if(is_recent),
        "active_days_last_week": count_if(days_ago.between(1, 7)),
        "days_since_last": F.min(when(is_recent, days_ago)),
        "events": sum_or_zero(when(is_recent, col("events"))),
        "buying_days": count_if(is_recent & (col("purchases") > 0)),
    }
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.max(days_ago.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .filter(col("active_days") > 0)
        .withColumn("anonymous", col("user_id").startswith("anon_").cast("double"))
    )
