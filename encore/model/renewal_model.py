"""Scoring and persistence for a fitted renewal model."""

import json
from functools import cached_property

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import PROBABILITY
from encore.errors import MissingInputError
from encore.model.binning import as_matrix
from encore.model.encoding import MISSING, DesignEncoder
from encore.model.tree_paths import Forest, Split, Tree, extract_trees
from encore.sources.files import Location

_COMPLETE_FILE = "_COMPLETE"


class RenewalModel:
    """Gradient-boosted trees and the encoder they were fitted with.

    ``validated`` indicates whether the number of trees was chosen on a validation set of customers. ``trees_at`` is
    the directory the trees were loaded from, if any.
    """

    def __init__(
        self,
        encoder: DesignEncoder,
        trees: GBTClassificationModel,
        validated: bool = True,
        trees_at: Location | None = None,
    ):
        self.encoder = encoder
        self.trees = trees
        self.validated = validated
        self._trees_at = trees_at

    @cached_property
    def _read_trees(self) -> list[Tree]:
        return extract_trees(self.trees, self._trees_at)

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add each row's renewal probability as ``output_col``.

        Matches the probability from ``trees.transform``, without the cost of assembling a feature vector per row.
        """
        forest = Forest(self._read_trees)
        groups = self.encoder.feature_groups(forest.thresholds)

        @F.arrow_udf("double")
        def compute_margin(sources: pa.Array) -> pa.Array:
            return pa.array(forest.margins(as_matrix(sources), groups))

        return df.withColumn(
            output_col,
            1 - 1 / (1 + F.exp(2 * compute_margin(self.encoder.packed_sources()))),
        )

    def plain_trees(self) -> list[Tree]:
        """Return the trees expressed over ``encoder.values()``.

        A split on a missing indicator is rewritten as the equivalent split on its numeric feature.
        """
        indicator_to_feature = self.encoder.indicators()

        def rewrite_node(node: Split | int) -> Split | int:
            if not isinstance(node, Split):
                return node
            if node.feature in indicator_to_feature:
                return Split(
                    indicator_to_feature[node.feature],
                    MISSING,
                    rewrite_node(node.high),
                    rewrite_node(node.low),
                )
            return node._replace(
                low=rewrite_node(node.low), high=rewrite_node(node.high)
            )

        return [Tree(rewrite_node(tree.root), tree.leaves) for tree in self._read_trees]

    def save(self, model_dir: Location) -> None:
        """Save a new version as a standard ``PipelineModel``. The previous one is used until the write completes."""
        version = model_dir.next_version("model")
        PipelineModel([self.encoder, self.trees]).save(str(version))
        (version / _COMPLETE_FILE).create(json.dumps({"validated": self.validated}))

    @classmethod
    def load(cls, model_dir: Location) -> "RenewalModel":
        """Load the latest complete version from ``model_dir``."""
        for version in model_dir.versions():
            if (version / _COMPLETE_FILE).exists():
                metadata = json.loads((version / _COMPLETE_FILE).read_text() or "{}")
                (encoder, trees), stages_dir = (
                    PipelineModel.load(str(version)).stages,
                    version / "stages",
                )
                trees_dir = next(
                    (
                        stages_dir / name
                        for name in stages_dir.names()
                        if name.endswith(trees.uid)
                    ),
                    None,
                )
                return cls(encoder, trees, **metadata, trees_at=trees_dir)
        raise MissingInputError(
            f"no model has been saved at {model_dir}; run the train stage first"
        )
