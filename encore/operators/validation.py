"""Validate fact tables, rejecting duplicates and rows with nulls in required columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import ACCOUNT, IDENTITY, LOADED_AT
from encore.operators.joins import Lookup, union_by_name
from encore.parallel import get_shuffle_partitions

# For each fact table, maps rejection reasons to the columns that must not be null, in order of precedence.
REQUIRED_COLUMNS = {
    "ticket_purchaser": {
        "no_customer": IDENTITY,
        "no_time": "transaction_datetime",
        "no_id": "ticket_id",
    },
    "ticket_history": {
        "no_customer": ACCOUNT,
        "no_time": "transaction_datetime",
        "no_id": "ticket_id",
    },
    "mobile_comms": {
        "no_customer": IDENTITY,
        "no_time": "datetime",
        "no_id": "communication_id",
    },
    "donor": {"no_customer": IDENTITY, "no_time": "received_date"},
    "touchpoints": {
        "no_customer": IDENTITY,
        "no_time": "create_datetime",
        "no_id": "note_id",
    },
}


def _rejection_reason(table: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.isnull(column), reason)
            for reason, column in REQUIRED_COLUMNS[table].items()
        )
    )


def deduplicate_with_counts(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate valid rows, keeping the earliest load time and counting occurrences.

    Rows that occur exactly twice also get their second load time. This is the only step that shuffles the whole
    table. Materialize the result, since both the accepted and rejected rows are derived from it.
    """
    content_cols = [name for name in df.columns if name != LOADED_AT]
    occurrences = F.count("*")
    second_load = F.when(
        (occurrences == 2) & (F.count(LOADED_AT) == 2), F.max(LOADED_AT)
    )
    grouped = df.filter(_rejection_reason(table).isNull()).groupBy(*content_cols)
    return grouped.agg(
        F.min(LOADED_AT).alias(LOADED_AT),
        occurrences.alias("_deliveries"),
        second_load.alias("_second"),
    )


def accepted_rows(deduped_df: DataFrame) -> DataFrame:
    """Return a fact table's valid rows. Among rows that differ only in load time, the earliest is kept."""
    return deduped_df.drop("_deliveries", "_second")


def rejected_rows(df: DataFrame, deduped_df: DataFrame, table: str) -> DataFrame:
    """Return all invalid and duplicate rows, with ``table_name`` and the rejection reason in ``verdict``."""
    labelled_df = df.withColumns(
        {"table_name": F.lit(table), "verdict": _rejection_reason(table)}
    )
    duplicates = _get_duplicate_rows(
        df.filter(_rejection_reason(table).isNull()), deduped_df
    )
    labelled_duplicates = duplicates.withColumns(
        {"table_name": F.lit(table), "verdict": F.lit("repeated")}
    )
    return labelled_df.filter(F.col("verdict").isNotNull()).unionByName(
        labelled_duplicates
    )


def _get_duplicate_rows(df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return every occurrence of each row except the first.

    Only rows whose content hash matches a row with more than two occurrences are reprocessed. For those, this is
    equivalent to ``exceptAll``, which is avoided because it would write all copies of a row from a single task.
    """
    content_hash = F.xxhash64(
        *(name for name in df.columns if name != LOADED_AT)
    ).alias("_hash")
    frequent_hashes = Lookup(
        deduped_df.filter(F.col("_deliveries") > 2).select(content_hash)
    )

    def filter_by_hash(input_df: DataFrame, how: str = "left_semi") -> DataFrame:
        return frequent_hashes.attach(
            input_df.select(*df.columns, content_hash), ["_hash"], how
        ).drop("_hash")

    second_occurrences = deduped_df.filter(F.col("_deliveries") == 2).withColumn(
        LOADED_AT, F.col("_second")
    )
    signed_df = union_by_name(
        filter_by_hash(side).withColumn("copies", F.lit(sign))
        for side, sign in ((df, 1), (deduped_df, -1))
    )
    duplicate_counts = (
        signed_df.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return filter_by_hash(second_occurrences, "left_anti").unionByName(
        repeat_rows(duplicate_counts, "copies")
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Replicate each row by its positive ``count_col`` value. Large counts are spread across partitions in chunks."""
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk)))
    )
    partitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    size = F.least(F.col(count_col) - F.col("_done"), F.lit(chunk))
    return partitioned.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop(
        count_col, "_done", "_copy"
    )
