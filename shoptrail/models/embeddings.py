"""Product embeddings in which products viewed consecutively within a session have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from shoptrail.functions.events import is_event_type
from shoptrail.functions.text import non_empty
from shoptrail.models.product_moves import count_product_transitions
from shoptrail.operators.hot_keys import salted_join
from shoptrail.operators.numbering import with_row_number
from shoptrail.schema import PAGE_VIEW
from shoptrail.sources.scratch import enable_checkpoints, materialize


def product_embeddings(
    events: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Return each viewed ``product_id`` with its in and out transition count, ``moves``, and a unit-length ``embedding``."""
    return train_embeddings(
        events.filter(is_event_type(PAGE_VIEW)), dimensions, iterations, seed
    )


def train_embeddings(
    events: DataFrame, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    """Factorize the product transition matrix with implicit-feedback alternating least squares (ALS).

    Every product gets a self-loop, so products without transitions still get an embedding. Unlike Spark's
    Word2Vec, this keeps the vectors on the executors regardless of the number of products.
    """
    spark = events.sparkSession
    self_loops = (
        events.filter(non_empty("product_id"))
        .selectExpr("product_id", "product_id", "0")
        .distinct()
    )
    transitions = materialize(
        count_product_transitions(events).union(self_loops), "moves"
    )
    totals = transitions.groupBy("product_id").agg(F.sum("moves").alias("moves"))
    products = materialize(with_row_number(totals, "id", "product_id"), "products")
    if products.isEmpty():
        return products.select(
            "product_id", "moves", lit(None).cast("array<float>").alias("embedding")
        )

    matrix_entries = salted_join(
        transitions,
        products.selectExpr("product_id", "id AS item"),
        ["product_id"],
        salt_by="neighbour",
    )
    neighbour_ids = products.selectExpr("product_id AS neighbour", "id AS user")
    matrix_entries = materialize(
        salted_join(matrix_entries, neighbour_ids, ["neighbour"], salt_by="item"),
        "cells",
    )
    enable_checkpoints(spark)
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        seed=seed,
    )
    als.setNumBlocks(spark.sparkContext.defaultParallelism)
    factors = als.fit(
        matrix_entries.withColumn("rating", log1p(greatest("moves", lit(1))))
    ).itemFactors
    unit_vector = transform(
        "features", lambda x: coalesce(try_divide(x, "length"), lit(0.0)).cast("float")
    )
    return products.join(
        factors.withColumn("length", sqrt(_dot_product("features", "features"))), "id"
    ).select("product_id", "moves", unit_vector.alias("embedding"))


def similar_products(
    embeddings: DataFrame, product_id: str, limit: int = 10
) -> DataFrame:
    """Return the nearest neighbours of ``product_id`` by cosine ``similarity``, using an exact brute-force scan."""
    query_embedding = (
        embeddings.filter(col("product_id") == product_id).select("embedding").scalar()
    )
    return (
        embeddings.filter(col("product_id") != product_id)
        .withColumn("wanted", query_embedding)
        .select("product_id", _dot_product("embedding", "wanted").alias("similarity"))
        .dropna()
        .orderBy(desc("similarity"), "product_id")
        .limit(limit)
    )


def _dot_product(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
