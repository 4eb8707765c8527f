"""Encode model inputs as numeric features.

Categorical columns are one-hot encoded using their training set values as levels, in code point order. The first level
is the baseline, and every other level gets a 0/1 column. Levels are saved with the model, so a score never depends on
the other rows being scored, and a level unseen in training is encoded as the baseline.

Missing numeric values are replaced with a sentinel. A rare sentinel can share a bin with real values, so each input
that has nulls in the training set also gets a 0/1 missing indicator.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    ACTIVITY_INPUTS,
    CATEGORY_INPUTS,
    MESSAGE_MEASURES,
    NUMERIC_INPUTS,
    RUNNING_INPUTS,
    TENANT,
)
from encore.model.binning import Feature
from encore.operators.joins import Dimension

FEATURES = "features"

# Spark's trees reject NaN. A sentinel below all real values lets a split separate missing values from 0.
MISSING = -1e30

_PROBE_ROWS = 5000
_NULL_PROBE_LIMIT = 10


class DesignEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds the ``features`` vector: numeric inputs, dummy variables, then missing indicators."""

    numbers = Param(
        Params._dummy(),
        "numbers",
        "the numeric input columns",
        TypeConverters.toListString,
    )
    levels = Param(
        Params._dummy(), "levels", "pairs of a category column and its sorted levels"
    )
    flagged = Param(
        Params._dummy(),
        "flagged",
        "the numeric inputs with an indicator",
        TypeConverters.toListString,
    )
    missing = Param(
        Params._dummy(),
        "missing",
        "the stand-in for a missing number",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        levels: Mapping[str, Sequence[str]] | None = None,
        numbers: Sequence[str] = NUMERIC_INPUTS,
        flagged: Sequence[str] = (),
        missing: float = MISSING,
    ):
        super().__init__()
        sorted_levels = [
            [category, sorted(vocab)] for category, vocab in (levels or {}).items()
        ]
        self._set(
            numbers=list(numbers),
            levels=sorted_levels,
            flagged=list(flagged),
            missing=missing,
        )

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numbers: Sequence[str] = NUMERIC_INPUTS,
        categorical_cols: Sequence[str] = CATEGORY_INPUTS,
    ) -> "DesignEncoder":
        """Fit an encoder with the category levels in ``df`` and indicators for its numeric columns that have nulls."""
        unpivoted = (
            df.select(*categorical_cols)
            .distinct()
            .unpivot([], list(categorical_cols), "category", "level")
        )
        levels = unpivoted.dropna().distinct().collect()
        cols_with_nulls = _find_inputs_with_missing_values(df, numbers)
        by_category = {
            name: [row.level for row in levels if row.category == name]
            for name in categorical_cols
        }
        return cls(
            by_category, numbers, [name for name in numbers if name in cols_with_nulls]
        )

    def filling(self, missing: float) -> "DesignEncoder":
        """Return a copy that fills numeric nulls with ``missing`` and has no missing indicators."""
        return self.copy({self.missing: missing, self.flagged: []})

    def indicators(self) -> dict[int, int]:
        """Map the vector index of each missing indicator to the index of its numeric feature."""
        numbers = self.getOrDefault(self.numbers)
        flagged = self.getOrDefault(self.flagged)
        return dict(
            enumerate(map(numbers.index, flagged), start=len(self.feature_names()))
        )

    def feature_names(self) -> list[str]:
        """Return the feature names, excluding missing indicators. Dummy variables are named like 'gender=M'."""
        dummies = (
            f"{category}={level}"
            for category, vocab in self.getOrDefault(self.levels)
            for level in vocab[1:]
        )
        return [*self.getOrDefault(self.numbers), *dummies]

    def values(self) -> Column:
        """Return the feature values, excluding missing indicators, as an array column without nulls."""
        missing = F.lit(self.getOrDefault(self.missing))
        numbers = F.array(
            *(F.coalesce(name, missing) for name in self.getOrDefault(self.numbers))
        )
        varying = (
            (category, vocab)
            for category, vocab in self.getOrDefault(self.levels)
            if len(vocab) > 1
        )
        return F.concat(
            numbers,
            *(
                _one_hot_encode(category, F.lit(vocab[1:]), "double")
                for category, vocab in varying
            ),
        )

    def sources(self) -> dict[str, Column]:
        """Return a non-null numeric column per input. Categories use their 1-based level index, or 0 if unseen."""
        missing = F.lit(self.getOrDefault(self.missing))
        numbers = {
            name: F.coalesce(name, missing) for name in self.getOrDefault(self.numbers)
        }
        return numbers | {
            category: F.coalesce(
                F.array_position(F.lit(vocab).cast("array<string>"), F.col(category)),
                F.lit(0),
            )
            for category, vocab in self.getOrDefault(self.levels)
        }

    def packed_sources(self) -> Column:
        """Pack ``sources`` into one array column, which Spark transfers to Python much faster than separate columns."""
        return F.array(
            *(source.cast("double") for source in self.sources().values())
        ).alias("sources")

    def entries(self) -> list[tuple[int, float | None]]:
        """Return each feature's index in ``sources`` and the value it tests for (``None`` for numeric features)."""
        num_numeric = len(self.getOrDefault(self.numbers))
        missing = self.getOrDefault(self.missing)
        categories = enumerate(self.getOrDefault(self.levels), start=num_numeric)
        return [
            *((source, None) for source in range(num_numeric)),
            *(
                (source, level_idx)
                for source, (_, vocab) in categories
                for level_idx in range(2, len(vocab) + 1)
            ),
            *((source, missing) for source in self.indicators().values()),
        ]

    def feature_groups(
        self, thresholds: Mapping[int, np.ndarray]
    ) -> list[list[Feature]]:
        """Group the features whose positions are keys of ``thresholds`` by how often their inputs change."""
        names = [
            *self.getOrDefault(self.numbers),
            *(category for category, _ in self.getOrDefault(self.levels)),
        ]
        entries, groups = self.entries(), {}
        for position, feature_thresholds in thresholds.items():
            feature = Feature(position, *entries[position], feature_thresholds)
            groups.setdefault(_change_frequency(names[feature.source]), []).append(
                feature
            )
        return list(groups.values())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbers = self.getOrDefault(self.numbers)
        flagged = self.getOrDefault(self.flagged)
        missing = F.lit(self.getOrDefault(self.missing))
        dummies = self.feature_names()[len(numbers) :]
        temp_cols = {
            "_numbers": array_to_vector(
                F.array(*(F.coalesce(name, missing) for name in numbers))
            ),
            "_levels": F.array(
                *(
                    F.concat(F.lit(f"{name}="), name)
                    for name, _ in self.getOrDefault(self.levels)
                )
            ),
            "_indicators": array_to_vector(
                F.array(*map(F.isnull, flagged)).cast("array<double>")
            ),
        }
        df = dataset.withColumns(temp_cols)
        if dummies:
            df = CountVectorizerModel.from_vocabulary(
                dummies, "_levels", "_dummies"
            ).transform(df)
        sizes = {
            "_numbers": len(numbers),
            "_dummies": len(dummies),
            "_indicators": len(flagged),
        }
        input_cols = [name for name in sizes if sizes[name]]
        for name in input_cols:
            df = VectorSizeHint(
                inputCol=name, size=sizes[name], handleInvalid="optimistic"
            ).transform(df)
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
            .transform(df)
            .drop(*temp_cols, "_dummies")
        )


def _find_inputs_with_missing_values(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the ``columns`` that contain nulls.

    Most are found by probing the first rows, then the first rows with a null in any remaining column. Only the rest
    need a full scan, using a filter that lets Parquet skip row groups whose statistics show no nulls.
    """
    cols_with_nulls = _columns_with_nulls(df.limit(_PROBE_ROWS), columns)
    for max_rows in (_NULL_PROBE_LIMIT, None):
        remaining = [name for name in columns if name not in cols_with_nulls]
        null_rows = df.filter(reduce(or_, map(F.isnull, remaining), F.lit(False)))
        if not (
            newly_found := _columns_with_nulls(
                null_rows.limit(max_rows) if max_rows else null_rows, remaining
            )
        ):
            break
        cols_with_nulls |= newly_found
    return cols_with_nulls


def _columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> set[str]:
    if not columns:
        return set()
    null_flags = df.agg(*(F.bool_or(F.isnull(name)) for name in columns)).first()
    return {name for name, has_nulls in zip(columns, null_flags) if has_nulls}


def _change_frequency(name: str) -> str:
    """Return how often an input changes across a customer's rows. Grouping by this affects only performance."""
    if name in ACTIVITY_INPUTS or name.endswith(MESSAGE_MEASURES):
        return "in active periods"
    if name in RUNNING_INPUTS:
        return "from active periods on"
    return (
        "every period"
        if name == "freq_distance_from_average_purchase_freq"
        else "every season"
    )


def _one_hot_encode(category: str, levels: Column, dtype: str) -> Column:
    """One-hot encode ``category`` as an array with 1 at the matching entry of ``levels`` and 0 elsewhere."""
    # One expression per level would make the generated method too large to JIT-compile, doubling the runtime.
    return F.transform(
        levels, lambda level: level.eqNullSafe(F.col(category)).cast(dtype)
    )


def with_dummies(df: DataFrame, training_set: DataFrame) -> DataFrame:
    """Add ``<category>_dummies`` arrays for any number of tenants, using each tenant's own training set levels.

    A tenant's collected level list is no larger than the dummy array on each of its rows.
    """
    combinations = training_set.select(TENANT, *CATEGORY_INPUTS).distinct()
    non_baseline_levels = (
        F.array_sort(F.array_remove(F.collect_set(name), F.min(name))).alias(
            f"_{name}_levels"
        )
        for name in CATEGORY_INPUTS
    )
    levels = Dimension.stored(
        combinations.groupBy(TENANT).agg(*non_baseline_levels), "levels"
    )
    dummies = {
        f"{name}_dummies": _one_hot_encode(
            name, F.coalesce(f"_{name}_levels", F.array()), "int"
        )
        for name in CATEGORY_INPUTS
    }
    return (
        levels.attach(df, [TENANT], "left")
        .withColumns(dummies)
        .select(*df.columns, *dummies)
    )
