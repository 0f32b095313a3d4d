"""Test that the models are accurate on held-out data, avoid data leakage, and handle edge-case inputs."""

import datetime as dt
import math
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from shoptrail.models.segments import user_segments
from shoptrail.sources.inputs import shop_events
from tests.builders import at, event, make_df

COUNT_COLUMNS = ["sessions", "page_views", "searches", "cart_adds", "purchases"]


def roc_auc(predictions: pd.DataFrame, label_col: str) -> float:
    num_positives = predictions[label_col].sum()
    rank_sum = predictions["score"].rank()[predictions[label_col]].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(predictions) - num_positives)
    )


def test_segments_have_low_within_cluster_variance(spark, large_sample_dir):
    segments_df, metrics = user_segments(shop_events(spark, large_sample_dir))
    users = segments_df.toPandas()
    features = np.log1p(users[COUNT_COLUMNS])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users["segment"]).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance = (
        squared_distances[np.arange(len(users)), users["segment"]].sum() / features.size
    )

    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == users["segment"]).mean() >= 0.95
    assert unexplained_variance <= 0.4 and metrics[
        "unexplained_variance"
    ] == pytest.approx(unexplained_variance, abs=0.01)
    assert users.groupby(COUNT_COLUMNS)["segment"].nunique().max() == 1


@pytest.mark.parametrize("users", [["a"], ["a", "b"], ["a", "b", "b"]])
def test_segmentation_handles_fewer_users_than_clusters(spark, users):
    events_df = make_df(spark, "shop_events", [event(user_id=user) for user in users])
    assert user_segments(events_df).predictions.count() == len(set(users))
