"""Stateful transformations shared by the streaming jobs.

Rows can arrive in the extracts months late and must still be counted, so no watermark is used. State therefore grows
with the number of distinct records and is kept on disk (see ``encore.streaming.job``).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import CUSTOMER_PERIOD
from encore.functions.values import all_not_null
from encore.operators.activity import ITEM, get_measure_columns


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, keeping the first occurrence of each row.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to the same task. Deduplicating within each Arrow
    batch first prevents skew when a row is redelivered many times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def deduplicate_indicators(indicators: DataFrame) -> DataFrame:
    """Deduplicate streaming activity indicators so that each item counts once per customer, period and measure."""
    measures = get_measure_columns(indicators)
    unpivoted = indicators.unpivot(
        [*CUSTOMER_PERIOD, ITEM], measures, "measure", "worth"
    ).filter(all_not_null("worth"))
    measure_columns = (
        F.when(F.col("measure") == name, F.col("worth")).alias(name)
        for name in measures
    )
    return deduplicate_stream(unpivoted).select(*CUSTOMER_PERIOD, *measure_columns)
