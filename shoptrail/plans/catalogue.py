"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import (
    behaviour,
    estimates,
    health,
    loads,
    predictions,
    reports,
    streams,
    upkeep,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        reports,
        loads,
        upkeep,
        streams,
        health,
        behaviour,
        estimates,
        predictions,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
