"""Reason codes that explain an individual subscriber's low score."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import CUSTOMER, CUSTOMER_SORT_KEY, LABEL
from encore.model.encoding import MISSING
from encore.model.renewal_model import RenewalModel
from encore.model.tree_paths import compute_permuted_margins
from encore.operators.ranking import top_n_per_group

_PASSTHROUGH_COLUMNS = {**dict.fromkeys(CUSTOMER, "string"), LABEL: "int"}
_SWAP_COLUMNS = {
    "position": "long",
    "own": "double",
    "typical": "double",
    "margin": "double",
    "swapped": "double",
}


def low_score_reasons(
    model: RenewalModel, df: DataFrame, reasons: int = 3
) -> DataFrame:
    """Return the features that most reduce each customer's renewal probability. Expects one row per customer.

    ``probability_lost`` is the increase in probability if that feature alone were set to its median over ``df``,
    with missing values sorted lowest. Features that do not reduce the probability are excluded. The label is retained
    so staff can skip customers who have already renewed.
    """
    names = model.encoder.feature_names()
    trees = model.plain_trees()
    encoded_df = df.select(
        *_PASSTHROUGH_COLUMNS, model.encoder.values().alias("inputs")
    )
    medians_df = (
        encoded_df.select(F.posexplode("inputs"))
        .groupBy("pos")
        .agg(F.percentile_approx("col", 0.5))
    )
    medians = np.array([median for _, median in sorted(medians_df.collect())])

    def find_improving_swaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.vstack(
                [
                    batch["inputs"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), len(names)),
                    medians,
                ]
            )
            margin, (swapped,) = compute_permuted_margins(
                trees, inputs, np.full((1, len(inputs)), len(batch))
            )
            row, position = np.nonzero(swapped > margin[:, None])
            values = (
                position,
                inputs[row, position],
                medians[position],
                margin[row],
                swapped[row, position],
            )
            passthrough = batch.select(list(_PASSTHROUGH_COLUMNS)).take(row).columns
            yield pa.record_batch(
                [*passthrough, *values], [*_PASSTHROUGH_COLUMNS, *_SWAP_COLUMNS]
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_PASSTHROUGH_COLUMNS | _SWAP_COLUMNS).items()
    )
    baseline_prob, swapped_prob = (
        1 / (1 + F.exp(-2 * F.col(margin))) for margin in ("margin", "swapped")
    )
    candidates_df = encoded_df.mapInArrow(find_improving_swaps, schema).select(
        *_PASSTHROUGH_COLUMNS,
        baseline_prob.alias("model_probability"),
        F.get(F.lit(names), "position").alias("feature"),
        *(
            F.nullif(column, F.lit(MISSING)).alias(f"{column}_value")
            for column in ("own", "typical")
        ),
        (swapped_prob - baseline_prob).alias("probability_lost"),
    )
    order_by = [F.desc("probability_lost"), F.asc("feature")]
    return top_n_per_group(
        candidates_df, CUSTOMER_SORT_KEY, order_by, reasons, "reason_rank"
    )
