"""Intermediate results, persisted to the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from encore.errors import EncoreError
from encore.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise EncoreError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return TemporaryFolder(
        Location(spark, get_shared_folder(spark)), f"encore-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, but downstream steps also get column pruning, filter pushdown
    and accurate size statistics for query planning.
    """
    return _materialize(create_scratch_folder(rows.sparkSession, purpose), rows)


def _materialize(scratch_dir: Location, rows: DataFrame) -> DataFrame:
    path = str(scratch_dir / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a ``materialize`` variant whose tables are deleted on context exit, for large intermediate results."""
    with ExitStack() as cleanup:

        def materialize_scoped(rows: DataFrame, purpose: str) -> DataFrame:
            scratch_dir = create_scratch_folder(rows.sparkSession, purpose)
            cleanup.callback(scratch_dir.discard)
            return _materialize(scratch_dir, rows)

        yield materialize_scoped


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints unless a checkpoint directory is already set."""
    sc = spark.sparkContext
    shared_dir = get_shared_folder(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage while preserving partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
