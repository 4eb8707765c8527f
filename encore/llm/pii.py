"""PII detection and redaction using only Spark SQL expressions.

High-recall patterns generate overlapping candidate spans (see ``pii_candidates``). Candidates that pass a base rule
are always accepted. The rest are scored by gradient-boosted trees on format and context features, then filtered by
per-kind thresholds calibrated on held-out examples. The fitted trees compile to a column expression, so inference
needs no shuffle.
"""

import codecs
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.values import deterministic_uniform
from encore.llm.expressions import let, prefix_scan, text_or_empty
from encore.llm.pii_candidates import KINDS, find_candidates, features
from encore.model.tree_paths import Split, Tree, extract_trees
from encore.sources.scratch import checkpoint, working_tables

_HELD_OUT_SHARE = 0.25
_THRESHOLDS = [step / 20 for step in range(1, 20)]
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted trees over ``pii_candidates.features``, with a probability threshold for each of ``KINDS``."""

    trees: list[Tree]
    thresholds: list[float]

    def chance(self, feature_values: Column) -> Column:
        """Return the predicted probability that a candidate with these features is PII."""

        def compile_node(tree: Tree, node: Split | int) -> Column:
            if not isinstance(node, Split):
                return F.lit(float(tree.leaves[node]))
            is_low = feature_values[node.feature] <= node.threshold
            return F.when(is_low, compile_node(tree, node.low)).otherwise(
                compile_node(tree, node.high)
            )

        return 1 / (
            1
            + F.exp(
                -2
                * sum(
                    (compile_node(tree, tree.root) for tree in self.trees), F.lit(0.0)
                )
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``pii`` column with each row's detected ``spans``. Document ids are not used."""
        return docs.withColumn("pii", self.spans())

    def spans(self) -> Column:
        """Return the PII spans in the full ``text``, sorted by kind (in ``KINDS`` order) and then by start offset.

        Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``base`` flag marking
        base-rule matches. Spans nested in another span are dropped unless they match a base rule. Null or empty text
        has no spans.
        """

        def is_accepted(span: Column) -> Column:
            return span.certain | (
                let(features(span), self.chance)
                >= F.get(F.lit(self.thresholds), span.kind)
            )

        accepted = F.filter(find_candidates(text_or_empty()), is_accepted)
        return F.transform(
            F.sort_array(_drop_nested_spans(accepted)),
            lambda span: span.withField("kind", _kind_name(span)),
        )


def fit_pii(
    examples: DataFrame,
    trees: int = 16,
    depth: int = 6,
    miss_cost: float = 2.0,
    seed: int = 0,
) -> PiiModel:
    """Train a PII model on ``text`` with ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span. Each kind's threshold minimises the
    cost on a 25% holdout of the texts, where a false negative costs ``miss_cost`` times as much as a false positive.
    Ties go to the threshold closest to 0.5. With no training candidates, the model accepts only base-rule spans.
    """
    span = F.col("span")
    span_key = F.struct(
        _kind_name(span).alias("kind"), span.start.alias("start"), span.end.alias("end")
    )
    candidates = examples.withColumn(
        "span", F.explode_outer(find_candidates(text_or_empty()))
    ).filter(~span.certain)
    features_df = candidates.select(
        F.coalesce(F.array_contains("spans", span_key), F.lit(False))
        .cast("int")
        .alias("label"),
        array_to_vector(features(span)).alias("features"),
        deterministic_uniform(["text"], "calibration", seed).alias("place"),
    )
    with working_tables() as store:
        features_df, is_held_out = (
            store(features_df, "pii"),
            F.col("place") < _HELD_OUT_SHARE,
        )
        train_df = features_df.filter(~is_held_out)
        if not (count := train_df.count()):
            return PiiModel([], [1.0] * len(KINDS))
        train_df = train_df.repartition(
            count // _EXAMPLES_PER_TASK + 1
        ).sortWithinPartitions("place", "features")
        model = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed
        ).fit(checkpoint(train_df))
        thresholds = _select_thresholds(
            model.transform(features_df.filter(is_held_out)), miss_cost
        )
    return PiiModel(extract_trees(model), thresholds)


def _kind_name(span: Column) -> Column:
    return F.get(F.lit(list(KINDS)), span.kind)


def _select_thresholds(predictions: DataFrame, miss_cost: float) -> list[float]:
    # The feature vector starts with a one-hot encoding of the kind.
    kind = F.array_position(vector_to_array(F.col("features")), 1.0) - 1
    is_accepted = vector_to_array(F.col("probability"))[1] >= F.col("threshold")
    is_pii = F.col("label") == 1
    best_thresholds = (
        predictions.withColumn("threshold", F.explode(F.lit(_THRESHOLDS)))
        .groupBy(kind.alias("kind"), "threshold")
        .agg(
            (
                miss_cost * F.count_if(is_pii & ~is_accepted)
                + F.count_if(~is_pii & is_accepted)
            ).alias("cost")
        )
        .groupBy("kind")
        .agg(
            F.min_by(
                "threshold",
                F.struct("cost", F.abs(F.col("threshold") - 0.5), "threshold"),
            )
        )
    )
    threshold_by_kind = dict(best_thresholds.collect())
    return [threshold_by_kind.get(index, 0.5) for index in range(len(KINDS))]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop nested spans unless they match a base rule, returning ``kind``, ``start``, ``end`` and ``base``."""

    def with_sort_key(span: Column) -> Column:
        payload = F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            span.certain.alias("base"),
        )
        return F.struct(span.start, -span.end, ~span.certain, payload.alias("span"))

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: span.base | (span.end > max_ends[i])
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda arr: let(
            _running_max_end(arr), lambda max_ends: drop_nested(arr, max_ends)
        ),
    )


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)


def redact_spans(spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders such as '[EMAIL]'.

    Overlapping spans are merged and use the first span's placeholder. Text without spans, including null, is unchanged.
    """

    # Indexing UTF-8 by code point requires a scan from the start, so slice fixed-width UTF-32 instead.
    def rebuild(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            span = F.get(sorted_spans, index)
            size = F.coalesce(4 * (span.start - start), F.length(utf32))
            gap = F.decode(
                F.concat(
                    F.lit(codecs.BOM_UTF32_BE), F.substring(utf32, 4 * start + 1, size)
                ),
                "UTF-32",
            )
            return F.when(
                size >= 0,
                F.concat_ws(
                    "", gap, F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
                ),
            )

        return F.array_join(F.transform(max_ends, build_segment), "")

    def redact(sorted_spans: Column) -> Column:
        utf32 = F.encode(F.make_valid_utf8("text"), "UTF-32")
        text = let(
            utf32,
            lambda data: let(
                _running_max_end(sorted_spans),
                lambda ends: rebuild(data, sorted_spans, ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, text).otherwise(F.col("text"))

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
    )
    return let(F.sort_array(keyed_spans)["span"], redact)
