"""Exact Shapley values for an additive tree ensemble, computed per batch of rows within a task.

An unknown feature is marginalized by weighting both branches by their training row counts, as in
Lundberg, Erion and Lee, "Consistent individualized feature attribution for tree ensembles" (2018). Each leaf is
then a cooperative game whose payoff is a product over the features on its path. Its Shapley value is the
integral of a polynomial (Owen, "Multilinear extensions of games", 1972), which quadrature computes exactly.

Leaves with the same features are pre-aggregated into lookup tables, so one lookup per row covers all of them.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Limits on shared tables: each should fit in the CPU cache, and their total size should stay proportional to the model.
TABLE_CELLS, CELLS_PER_GAME = 8192, 128

# A path's (``above``, ``up_to``) bounds per feature, and the summed Shapley values of all leaves with that path.
LeafGame = tuple[tuple[tuple[float, float], ...], np.ndarray]
# Feature indices, their thresholds, and the Shapley values of a group of leaves by feature and threshold grid cell.
ShapleyTable = tuple[tuple[int, ...], list[list[float]], np.ndarray]


class PathCondition(NamedTuple):
    """A path's condition ``above < value <= up_to`` on one feature, and the ``share`` of rows that pass its splits."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A tree leaf. ``value`` includes the tree's weight; ``conditions`` are keyed by feature index."""

    value: float
    conditions: dict[int, PathCondition]


def base_value(leaves: Iterable[Leaf]) -> float:
    """Return the expected prediction when no feature is known."""
    return float(
        sum(
            leaf.value * np.prod([c.share for c in leaf.conditions.values()])
            for leaf in leaves
        )
    )


def _unit_leaf_shapley_values(
    shares: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1, indexed by path feature and bitmask of satisfied conditions."""
    satisfied = (np.arange(2 ** len(shares)) >> np.arange(len(shares))[:, None]) & 1
    gains = satisfied - shares[:, None]
    factors = shares[:, None] + points[:, None, None] * gains
    return gains * np.tensordot(
        weights, factors.prod(axis=1, keepdims=True) / factors, axes=1
    )


def _iter_shapley_tables(
    features: tuple[int, ...], games: Sequence[LeafGame]
) -> Iterator[ShapleyTable]:
    """Yield lookup tables for the games, splitting them recursively when the grid exceeds the size limits."""
    ranges_by_feature = zip(*(ranges for ranges, _ in games))
    thresholds = [
        sorted(set().union(*ranges) - {-np.inf, np.inf}, key=float)
        for ranges in ranges_by_feature
    ]
    cell_count = math.prod(
        len(feature_thresholds) + 1 for feature_thresholds in thresholds
    )
    if len(games) > 1 and cell_count > min(TABLE_CELLS, CELLS_PER_GAME * len(games)):
        yield from _iter_shapley_tables(features, games[: len(games) // 2])
        yield from _iter_shapley_tables(features, games[len(games) // 2 :])
        return
    upper_bounds = np.ix_(
        *([*feature_thresholds, np.inf] for feature_thresholds in thresholds)
    )
    totals = np.zeros((len(features), cell_count))
    for ranges, shapley_values in games:
        masks = (
            (above < upper) & (upper <= up_to)
            for upper, (above, up_to) in zip(upper_bounds, np.array(ranges))
        )
        totals += shapley_values.take(
            sum(mask << bit for bit, mask in enumerate(masks)).ravel(), axis=1
        )
    yield features, thresholds, totals


def build_shapley_tables(leaves: Sequence[Leaf]) -> list[ShapleyTable]:
    """Precompute Shapley value lookup tables that cover any input row. Their size depends only on the model."""
    max_path_features = max(len(leaf.conditions) for leaf in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_path_features // 2 + 1)
    points, weights = (points + 1) / 2, weights / 2
    # Sort by the most frequent feature first so that adjacent games share most of their thresholds.
    feature_counts = Counter(feature for leaf in leaves for feature in leaf.conditions)
    games_by_features = defaultdict(lambda: defaultdict(float))
    for value, conditions in leaves:
        if features := tuple(
            sorted(conditions, key=lambda feature: (-feature_counts[feature], feature))
        ):
            above, up_to, shares = zip(*(conditions[feature] for feature in features))
            games_by_features[features][
                tuple(zip(above, up_to))
            ] += value * _unit_leaf_shapley_values(np.array(shares), points, weights)
    return [
        table
        for features, games in games_by_features.items()
        for table in _iter_shapley_tables(features, sorted(games.items()))
    ]


def look_up_contributions(
    tables: Iterable[ShapleyTable], rows: np.ndarray
) -> np.ndarray:
    """Return each row's feature contributions. Together with the base value, they sum to the row's prediction."""
    columns = np.ascontiguousarray(rows.T)
    totals = np.zeros_like(columns)
    buffer = np.empty(len(rows))

    @cache
    def exceeds(feature: int, threshold: float) -> np.ndarray:
        """Return a mask of rows above the threshold. Cached because all trees split on the same few bin edges."""
        return (columns[feature] > threshold).view(np.uint8)

    for features, thresholds, shapley_values in tables:
        # Build cell indices in the smallest dtype for SIMD throughput, then upcast once for the lookups.
        cell_indices = np.zeros(len(rows), np.min_scalar_type(shapley_values.shape[1]))
        for feature, feature_thresholds in zip(features, thresholds):
            bin_indices = np.zeros(
                len(rows), np.min_scalar_type(len(feature_thresholds))
            )
            for threshold in feature_thresholds:
                bin_indices += exceeds(feature, threshold)
            cell_indices *= len(feature_thresholds) + 1
            cell_indices += bin_indices
        cell_indices = cell_indices.astype(np.intp)
        for feature, values_by_cell in zip(features, shapley_values):
            totals[feature] += values_by_cell.take(
                cell_indices, out=buffer, mode="clip"
            )
    return totals.T


def contributions(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Compute feature contributions for a single batch of rows.

    For multiple batches, call ``build_shapley_tables`` once and ``look_up_contributions`` per batch.
    """
    return look_up_contributions(build_shapley_tables(leaves), rows)
