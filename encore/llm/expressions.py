"""Column expressions for document text."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace. Null text has 0 words."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def text_digest() -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key. Null is treated as empty."""
    return _digest(text_or_empty())


def row_key() -> Column:
    """Return a 128-bit hash of the id and text. It is never null, and differs for equal texts with different ids."""
    return _digest(F.concat_ws("", "doc_id", F.lit(":"), "text"))


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def fold_id(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM as one JSON string and parsed once at plan time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with the associative function ``combine``.

    Appending to an array copies it, so a plain fold would be quadratic. This doubles the stride at each step instead.
    """
    steps = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values) - 1, F.lit(1)))).cast("int")
    )

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return F.aggregate(steps, values, apply_step)
