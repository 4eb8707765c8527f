"""Spark session creation and configuration."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Memory, parallelism and the checkpoint directory come from the cluster config."""
    builder = SparkSession.builder.appName("encore").config(
        map={**_DEFAULT_CONFIG, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that the user has not set on the session.

    Applied options are reference-counted across threads and unset when the last context using them exits.
    """
    with _lock:
        applied_keys = [
            key
            for key in options
            if _ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, options[key])
            _ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _ref_counts[id(spark), key] -= 1
                if not _ref_counts[id(spark), key]:
                    del _ref_counts[id(spark), key]
                    spark.conf.unset(key)
