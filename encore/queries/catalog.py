"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.queries import (
    activity,
    evaluation,
    ingest,
    jobs,
    modelling,
    panel,
    publishing,
    renewals,
    seasons,
    streams,
    tickets,
    training_data,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    jobs,
    ingest,
    tickets,
    seasons,
    activity,
    panel,
    training_data,
    modelling,
    evaluation,
    renewals,
    publishing,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
