"""Streaming file sources that read input tables from a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import LOADED_AT
from encore.functions.times import timestamp_literal
from encore.sources.extracts import Extracts, without_nan
from encore.sources.schemas import SCHEMAS
from encore.sources.scratch import create_scratch_folder


def read_inbox(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream ``table`` from the Parquet files in ``folder``. Any backlog is processed in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return without_nan(reader.parquet(folder))


def replay(
    extracts: Extracts,
    table: str,
    consume: Callable[[DataFrame], object],
    num_batches: int = 3,
    inbox: str | None = None,
) -> None:
    """Replay a whole table through a streaming job in load order, split into batches of roughly equal size.

    ``consume`` is called with the stream after each batch is written and must return once it has caught up, so every
    call after the first resumes from the job's checkpoint. To backfill a job, pass the ``inbox`` that it will continue
    to read from; otherwise a scratch directory is used.
    """
    remaining = extracts[table]
    inbox = inbox or str(create_scratch_folder(extracts.spark, "inbox"))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        remaining.agg(F.percentile_approx(LOADED_AT, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for cutoff in [*(cutoffs or ()), None]:
        in_batch = (
            F.lit(True)
            if cutoff is None
            else F.col(LOADED_AT) <= timestamp_literal(cutoff)
        )
        remaining.filter(in_batch).write.parquet(inbox, mode="append")
        remaining = remaining.filter(~in_batch)
        consume(read_inbox(extracts.spark, inbox, table))
