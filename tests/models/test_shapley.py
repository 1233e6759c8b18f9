import math
from itertools import permutations

import numpy as np
import pytest

from tallyhouse.models import shapley
from tallyhouse.models.shapley import PathCondition, Leaf, base_value, contributions

FEATURE_COUNT = 5


def make_random_leaves(rng, depth, path):
    if depth == 0:
        return [Leaf(rng.normal(), path)]
    feature = int(rng.integers(FEATURE_COUNT))
    left_share = rng.uniform(0.1, 0.9)
    lower, upper, share = path.get(feature, PathCondition())
    threshold = rng.uniform(max(lower, 0), min(upper, 1))
    branches = (
        PathCondition(lower, threshold, share * left_share),
        PathCondition(threshold, upper, share * (1 - left_share)),
    )
    return [
        leaf
        for branch in branches
        for leaf in make_random_leaves(rng, depth - 1, path | {feature: branch})
    ]


def conditional_expectation(leaves, row, known_features):
    def condition_probability(feature, condition):
        return (
            condition.above < row[feature] <= condition.up_to
            if feature in known_features
            else condition.share
        )

    return sum(
        leaf.value
        * math.prod(condition_probability(*item) for item in leaf.conditions.items())
        for leaf in leaves
    )


def test_shapley_values_equal_mean_marginal_contribution_over_permutations():
    rng = np.random.default_rng(1)
    leaves = [
        leaf for depth in (0, 1, 3, 6) for leaf in make_random_leaves(rng, depth, {})
    ]
    rows = rng.random((3, FEATURE_COUNT))
    for row, actual in zip(rows, contributions(leaves, rows)):
        marginal_sums = np.zeros(FEATURE_COUNT)
        for order in permutations(range(FEATURE_COUNT)):
            marginal_sums[list(order)] += np.diff(
                [
                    conditional_expectation(leaves, row, order[:size])
                    for size in range(len(order) + 1)
                ]
            )
        assert actual == pytest.approx(marginal_sums / math.factorial(FEATURE_COUNT))
        assert base_value(leaves) == pytest.approx(
            conditional_expectation(leaves, row, ())
        )


def test_threshold_shared_by_leaves_is_evaluated_once():
    comparisons = []

    class SpyThreshold(float):
        __array_ufunc__ = None

        def __lt__(self, values):
            comparisons.append(self)
            return values > float(self)

    leaves = [Leaf(1.0, {0: PathCondition(above=SpyThreshold(0.5), share=0.25)})] * 10
    assert contributions(leaves, np.array([[0.0], [1.0]])).ravel() == pytest.approx(
        [-2.5, 7.5]
    )
    assert len(comparisons) == 1


def test_leaves_with_same_features_share_one_lookup_table():
    leaves = [
        Leaf(
            1.0 + lower * upper,
            {
                3: PathCondition(lower, lower + 2, 0.2),
                1: PathCondition(up_to=upper, share=0.1 + upper / 10),
            },
        )
        for lower in range(8)
        for upper in range(8)
    ]
    rows = np.random.default_rng(2).integers(-1, 11, (200, FEATURE_COUNT)).astype(float)
    tables = shapley.build_shapley_tables(leaves * 2)
    actual = shapley.look_up_contributions(tables, rows) / 2
    assert len(tables) == 1
    assert actual == pytest.approx(sum(contributions([leaf], rows) for leaf in leaves))
    assert actual.sum(axis=1) + base_value(leaves) == pytest.approx(
        [conditional_expectation(leaves, row, (1, 3)) for row in rows]
    )


def test_lookup_tables_stay_within_size_limits_with_many_thresholds():
    rng = np.random.default_rng(3)
    leaves = [leaf for _ in range(20) for leaf in make_random_leaves(rng, 5, {})]
    rows = rng.random((50, FEATURE_COUNT))
    tables = shapley.build_shapley_tables(leaves)
    cell_counts = [payoffs.shape[1] for _, _, payoffs in tables]
    assert max(cell_counts) <= shapley.TABLE_CELLS and sum(
        cell_counts
    ) <= shapley.CELLS_PER_GAME * len(leaves)
    assert shapley.look_up_contributions(tables, rows) == pytest.approx(
        sum(contributions([leaf], rows) for leaf in leaves)
    )
