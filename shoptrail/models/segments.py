"""User segmentation by browsing, search and purchase behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.events import is_event_type
from shoptrail.functions.text import non_empty, null_if_empty
from shoptrail.models.outcome import Outcome
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, SEARCH
from shoptrail.sources.scratch import cached, materialize

_COUNTED_TYPES = {
    "page_views": PAGE_VIEW,
    "searches": SEARCH,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
}
_COUNT_COLUMNS = ("sessions", *_COUNTED_TYPES)


def user_segments(
    events: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> Outcome:
    """Return each user's activity counts and ``segment``, assigned by k-means on the standardized log counts.

    Many users have identical counts, so k-means runs on the distinct feature vectors, weighted by user count.
    It can converge to a poor local optimum, so the best of ``num_restarts`` runs is kept. Reports the
    within-segment share of the total variance.
    """
    user_activity = (
        events.filter(non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            count_distinct(null_if_empty("session_id")).alias("sessions"),
            *(
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in _COUNTED_TYPES.items()
            ),
        )
    )
    user_activity = materialize(user_activity, "users")
    user_count, *stddevs = user_activity.agg(
        count("*"), *(stddev_pop(log1p(name)) for name in _COUNT_COLUMNS)
    ).first()
    # Skip mean centering and drop zero-variance features, since neither affects distances.
    scaled_features = [
        log1p(name) / stddev
        for name, stddev in zip(_COUNT_COLUMNS, stddevs)
        if (stddev or 0) > 1e-9
    ]
    if not scaled_features:
        return Outcome(
            user_activity.withColumn("segment", lit(0)), {"unexplained_variance": None}
        )

    feature_vector = array_to_vector(array(*scaled_features)).alias("features")
    with cached(
        user_activity.groupBy(*_COUNT_COLUMNS).count().select(feature_vector, "count")
    ) as train_df:
        estimators = [
            KMeans(
                k=num_segments,
                weightCol="count",
                predictionCol="segment",
                maxIter=50,
                tol=0.01,
                seed=seed,
            )
            for seed in range(num_restarts)
        ]
        models = run_concurrently(
            events.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    metrics = {
        "unexplained_variance": best_model.summary.trainingCost
        / (user_count * len(scaled_features))
    }
    return Outcome(
        best_model.transform(user_activity.select("*", feature_vector)).drop(
            "features"
        ),
        metrics,
    )
