"""Helpers for measuring the shuffle volume of a Spark job."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

URL_BYTES = 4_096


def long_url(seed: int) -> str:
    """Return a synthetic URL that resists shuffle compression, so shuffling full rows is distinguishable from shuffling IDs."""
    return "https://shop.example/" + hashlib.shake_128(str(seed).encode()).hexdigest(
        URL_BYTES // 2
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return its total shuffle write bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
