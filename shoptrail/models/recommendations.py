"""Recommendations of products that a user has not yet interacted with."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    shiftleft,
    sign,
    when,
)

from shoptrail.functions.events import is_event_type, has_timestamp_and_keys
from shoptrail.models.embeddings import train_embeddings
from shoptrail.models.outcome import Outcome
from shoptrail.operators.dedup import top_n_per_key
from shoptrail.operators.hot_keys import salted_join
from shoptrail.operators.numbering import with_row_number
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoptrail.sources.scratch import materialize

NUM_PRODUCT_CLUSTERS = 24
# Popularity prior: a global cluster of all products, weighted as if each user's history had this many of them.
_GENERAL_TASTE, _GENERAL_WEIGHT = -1, 2
_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def product_recommendations(
    events: DataFrame,
    cutoff: dt.datetime,
    top_n: int = 10,
    num_clusters: int = NUM_PRODUCT_CLUSTERS,
) -> Outcome:
    """Recommend the ``top_n`` unseen products for each user with interactions before ``cutoff``.

    Products are clustered by embeddings trained on all transitions between them. A product's score is its popularity
    share within its cluster times the number of that cluster's products in the user's history, plus a small global
    popularity term that backfills short lists. Reports the hit rate (the share of users who later interacted with
    a recommended product) of the model and of a popularity-only baseline.
    """
    interactions = events.filter(
        has_timestamp_and_keys(*_USER_PRODUCT_KEYS)
        & is_event_type(PAGE_VIEW, ADD_TO_CART, PURCHASE)
    )
    train_interactions = interactions.filter(col("event_timestamp") < cutoff)
    history = materialize(
        train_interactions.select(*_USER_PRODUCT_KEYS).distinct(), "history"
    )
    rankings = materialize(
        _rank_products_by_cluster(
            history, _cluster_products(train_interactions, num_clusters)
        ),
        "charts",
    )
    candidates = materialize(_generate_candidates(history, rankings, top_n), "offers")

    scores = candidates.groupBy(*_USER_PRODUCT_KEYS).agg(F.sum("score").alias("score"))
    top_products = top_n_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], top_n, "product_rank"
    )
    recommendations = materialize(
        top_products.select("user_id", "product_rank", "product_id", "score"), "picks"
    )
    baseline = candidates.filter(col("taste") == _GENERAL_TASTE).select(
        *_USER_PRODUCT_KEYS, "place"
    )
    new_interactions = (
        interactions.filter(col("event_timestamp") >= cutoff)
        .select(*_USER_PRODUCT_KEYS)
        .distinct()
        .join(history, _USER_PRODUCT_KEYS, "anti")
    )
    holdout = salted_join(
        new_interactions,
        rankings.select("product_id"),
        ["product_id"],
        "semi",
        salt_by="user_id",
    )
    return Outcome(
        recommendations, _compute_hit_rates(holdout, recommendations, baseline)
    )


def _cluster_products(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return each ``product_id`` with the k-means cluster of its embedding, ``taste``."""
    embeddings = materialize(
        train_embeddings(interactions, dimensions=16, iterations=6, seed=0), "vectors"
    )
    if embeddings.isEmpty():
        return embeddings.select("product_id", lit(0).alias("taste"))
    product_features = embeddings.select(
        "product_id", array_to_vector(col("embedding")).alias("features")
    )
    kmeans = KMeans(predictionCol="taste", k=num_clusters, maxIter=10, seed=0)
    return (
        kmeans.fit(product_features)
        .transform(product_features)
        .select("product_id", "taste")
    )


def _rank_products_by_cluster(
    history: DataFrame, product_clusters: DataFrame
) -> DataFrame:
    """Return each product's 1-based rank (``place``) and ``share`` by distinct users, in its own and the global cluster."""
    user_counts = (
        history.groupBy("product_id").count().join(product_clusters, "product_id")
    )
    memberships = materialize(
        user_counts.withColumn("taste", explode(array("taste", lit(_GENERAL_TASTE)))),
        "entries",
    )
    cluster_popularity_order = shiftleft(col("taste").cast("long"), 40) - col("count")
    numbered = materialize(
        with_row_number(memberships, "number", "product_id", cluster_popularity_order),
        "numbered",
    )
    cluster_totals = numbered.groupBy("taste").agg(
        F.min("number").alias("first"), F.sum("count").alias("total")
    )
    with_totals = salted_join(numbered, cluster_totals, ["taste"], salt_by="product_id")
    return with_totals.selectExpr(
        "taste", "product_id", "number - first + 1 AS place", "count / total AS share"
    )


def _generate_candidates(
    history: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most popular unseen products per user and cluster in their history, with ``place`` and ``score``.

    If a user has seen m products in a cluster, only its first m + ``top_n`` ranks need to be checked.
    """
    seen_counts = (
        salted_join(history, rankings, ["product_id"], salt_by="user_id")
        .groupBy("user_id", "taste")
        .count()
    )
    candidate_ranks = materialize(seen_counts, "known").withColumn(
        "place", explode(sequence(lit(1), col("count") + top_n))
    )
    unseen = salted_join(
        candidate_ranks, rankings, ["taste", "place"], salt_by="user_id"
    ).join(history, _USER_PRODUCT_KEYS, "left_anti")
    weight = when(col("taste") == _GENERAL_TASTE, _GENERAL_WEIGHT).otherwise(
        col("count")
    )
    top_candidates = top_n_per_key(
        unseen, ["user_id", "taste"], ["place"], top_n, "rank"
    )
    return top_candidates.select(
        *_USER_PRODUCT_KEYS, "taste", "place", (weight * col("share")).alias("score")
    )


def _compute_hit_rates(
    holdout: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> dict[str, float | None]:
    """Compute the model and baseline hit rates over users who have both recommendations and holdout interactions."""
    user_hits = (
        holdout.join(recommendations, _USER_PRODUCT_KEYS, "left")
        .join(baseline, _USER_PRODUCT_KEYS, "left")
        .groupBy("user_id")
        .agg(
            sign(count("score")).alias("hit"), sign(count("place")).alias("popular_hit")
        )
        .join(recommendations, "user_id", "left_semi")
    )
    hit_rates = user_hits.selectExpr(
        "count(*) AS users",
        "avg(hit) AS hit_rate",
        "avg(popular_hit) AS popular_hit_rate",
    )
    return hit_rates.first().asDict()
