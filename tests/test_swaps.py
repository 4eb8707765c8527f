"""Tests for permuted margins on synthetic trees and rows, checked against brute-force tree traversal."""

import numpy as np
import pytest

from encore.model.tree_paths import Split, Tree, compute_permuted_margins

ROWS, WIDTH = 30, 6


def generate_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    """Generate an unbalanced tree that never splits on the last feature and may have unreachable leaves."""
    leaves = []

    def build_node(level: int) -> Split | np.int16:
        if level == depth or level > 1 and rng.random() < 0.1:
            leaves.append(rng.normal())
            return np.int16(len(leaves) - 1)
        return Split(
            int(rng.integers(WIDTH - 1)),
            float(rng.integers(9)),
            build_node(level + 1),
            build_node(level + 1),
        )

    return Tree(build_node(0), np.array(leaves))


def walked(row: np.ndarray, trees: list[Tree]) -> float:
    margin = 0.0
    for node, leaves in trees:
        while isinstance(node, Split):
            node = node.high if row[node.feature] > node.threshold else node.low
        margin += leaves[node]
    return margin


@pytest.mark.parametrize("depths", [[0], [1], [5] * 10, [0, 8, 1, 7, 3]])
def test_permuted_margins_match_tree_traversal_and_are_exact_when_unchanged(depths):
    rng = np.random.default_rng(0)
    trees = [generate_random_tree(rng, depth) for depth in depths]
    features = rng.integers(10, size=(ROWS, WIDTH))
    source_indices = rng.integers(ROWS, size=(3, ROWS))
    permuted_features = np.where(
        np.eye(WIDTH, dtype=bool),
        features[source_indices][:, :, None, :],
        features[None, :, None, :],
    )
    expected = np.apply_along_axis(walked, -1, permuted_features, trees)
    margins, permuted_margins = compute_permuted_margins(
        trees, features, source_indices
    )
    np.testing.assert_allclose(permuted_margins, expected, atol=1e-13, rtol=0)
    np.testing.assert_array_equal(
        permuted_margins == margins[:, None], expected == expected[..., -1:]
    )


def test_leaf_visits_do_not_grow_with_repeat_count(monkeypatch):
    rng = np.random.default_rng(0)
    original_bitwise_count = np.bitwise_count
    trees = [generate_random_tree(rng, 5) for _ in range(10)]
    features = rng.integers(10, size=(ROWS, WIDTH))

    def count_leaf_visits(repeats: int) -> int:
        sizes = []
        monkeypatch.setattr(
            np,
            "bitwise_count",
            lambda bitmasks: sizes.append(bitmasks.size)
            or original_bitwise_count(bitmasks),
        )
        compute_permuted_margins(
            trees, features, rng.integers(ROWS, size=(repeats, ROWS))
        )
        return sum(sizes)

    assert count_leaf_visits(20) == count_leaf_visits(1) > 0
