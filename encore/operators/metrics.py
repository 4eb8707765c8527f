"""Evaluation metrics for predicted renewal probabilities.

Metrics are computed from rows with a ``probability`` and a 0/1 ``target``, grouped by the ``by`` columns. Renewal is
the positive class, and counts are unweighted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import IDENTITY, PROBABILITY, TARGET
from encore.functions.values import probability_bin, ratio_or_zero
from encore.operators.ranking import with_running_totals

METRICS = ("recall", "precision", "accuracy", "auc")


def predicts_renewal() -> Column:
    """Check whether the predicted class is renewal. A probability of exactly 0.5 predicts a lapse."""
    return F.col(PROBABILITY) > 0.5


def _is_positive_label() -> Column:
    return F.col(TARGET) == 1


def classification_metrics(
    scored: DataFrame, by: Sequence[str], predicted: Column | None = None
) -> DataFrame:
    """Compute the confusion matrix, recall, precision and accuracy. Each ratio is 0 if its denominator is 0.

    ``auc`` uses the predicted classes, so it equals balanced accuracy. It is null if either target class is absent.
    """
    predicted = predicts_renewal() if predicted is None else predicted
    predictions = scored.select(*by, TARGET, predicted.alias("predicted"))
    counts = predictions.groupBy(*by).agg(
        F.count_if(F.col("predicted") & _is_positive_label()).alias("tp"),
        F.count_if(F.col("predicted") & ~_is_positive_label()).alias("fp"),
        F.count_if(~F.col("predicted") & _is_positive_label()).alias("fn"),
        F.count_if(~F.col("predicted") & ~_is_positive_label()).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "recall": ratio_or_zero(tp, tp + fn),
            "precision": ratio_or_zero(tp, tp + fp),
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
        }
    )


def with_sample_counts(metrics: DataFrame) -> DataFrame:
    """Add each confusion matrix's total (``n_rows``) and positive (``positives``) sample counts."""
    return metrics.withColumns(
        {"n_rows": F.expr("tp + fp + fn + tn"), "positives": F.expr("tp + fn")}
    )


def unpivot_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the four metrics into ``metric`` and ``value`` columns, the long format used for storage."""
    return metrics.unpivot(list(by), list(METRICS), "metric", "value")


def threshold_report(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute metrics per threshold, predicting a lapse when its probability is at least ``threshold_percent``."""
    with_thresholds = scored.withColumn(
        "threshold_percent", F.explode(F.lit(list(percents)))
    )
    predicted_renewal = F.col(PROBABILITY) > (100 - F.col("threshold_percent")) / 100
    metrics = classification_metrics(
        with_thresholds, [*by, "threshold_percent"], predicted_renewal
    )
    return metrics.select(
        *by, "threshold_percent", "tp", "fn", "fp", "tn", "precision", "accuracy"
    )


def _count_by_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows by class for each distinct probability, with cumulative ``tp`` and ``fp`` counts at or above it."""
    counts = scored.groupBy(*by, PROBABILITY).agg(
        F.count_if(_is_positive_label()).alias("positives"),
        F.count_if(~_is_positive_label()).alias("negatives"),
    )
    return with_running_totals(
        counts,
        by,
        [F.desc(PROBABILITY)],
        {"tp": F.col("positives"), "fp": F.col("negatives")},
    )


def roc_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves. Tied probabilities share one point."""
    return _count_by_threshold(scored, by).select(
        *by,
        F.col(PROBABILITY).alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_overall").alias("recall"),
        F.try_divide("fp", "fp_overall").alias("false_positive_rate"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def probability_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score.

    The Mann-Whitney U statistic avoids a pairwise join: each negative contributes the number of positives ranked
    above it, plus half of those tied with it.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    probability = F.col(PROBABILITY)
    u_statistic = F.sum(negatives * (F.col("tp") - positives / 2))
    squared_error = F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    )
    return (
        _count_by_threshold(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            (squared_error / F.sum(positives + negatives)).alias("brier"),
        )
    )


def calibration(scored: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and the observed renewal rate in equal-width probability bins."""
    return scored.groupBy(
        *by, probability_bin(F.col(PROBABILITY), bins).alias("score_bin")
    ).agg(
        F.count("*").alias("subscribers"),
        F.count_if(_is_positive_label()).alias("renewed"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.avg(TARGET).alias("renewal_rate"),
    )


def decile_lift(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute lapse counts, lift and cumulative capture per decile, in ascending order of renewal probability."""
    ranked = with_running_totals(
        scored, by, [F.asc(PROBABILITY), F.asc(IDENTITY)], {"place": F.lit(1)}
    )
    decile = F.expr("int(10 * (place - 1) div place_overall) + 1")
    deciles = ranked.groupBy(*by, decile.alias("decile")).agg(
        F.count("*").alias("subscribers"),
        F.count_if(~_is_positive_label()).alias("lapsed"),
    )
    window = Window.partitionBy(*by)
    total_lapsed = F.sum("lapsed").over(window)
    total_subscribers = F.sum("subscribers").over(window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("lapsed") / F.col("subscribers"), total_lapsed / total_subscribers
            ),
            "cumulative_capture": F.try_divide(
                F.sum("lapsed").over(window.orderBy("decile")), total_lapsed
            ),
        }
    )
