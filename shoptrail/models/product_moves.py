"""Product-to-product transitions within sessions, used as training data for the product models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shoptrail.functions.events import has_timestamp_and_keys
from shoptrail.operators.ordered import with_next_step


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count session transitions, ``moves``, between each ``product_id`` and ``neighbour``, in either direction.

    Only consecutive products are paired, so the cost is linear in session length.
    """
    steps = with_next_step(
        events.filter(has_timestamp_and_keys("session_id", "product_id")),
        "session_id",
        "product_id",
    )
    return (
        steps.filter(col("product_id") != col("next_product_id"))
        .selectExpr(
            "stack(2, product_id, next_product_id, next_product_id, product_id) AS (product_id, neighbour)"
        )
        .groupBy("product_id", "neighbour")
        .agg(count("*").alias("moves"))
    )
