"""Gradient-boosted decision trees for binary classification, with training and inference in Spark SQL.

Features are binned by quantile. Each tree level takes one aggregation, which sums the gradient and Hessian of the
logistic loss by leaf, feature and bin. Only these histograms are collected to the driver, and each fitted tree
compiles to a single CASE expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.session import cached

_ROWS_PER_TASK = 100_000


class BoostingConfig(NamedTuple):
    """Hyperparameters. Training stops early once the mean prediction variance, p * (1 - p), is below ``tolerance``."""

    trees: int = 30
    depth: int = 3
    rate: float = 0.7
    bins: int = 32
    ridge: float = 1.0
    min_gain: float = 1.0
    tolerance: float = 0.01


class Split(NamedTuple):
    """A decision node. Rows with ``feature <= cut`` go to ``low``; all others, including nulls, go to ``high``."""

    feature: str
    cut: float
    low: "Split | float"
    high: "Split | float"


class BoostedTrees(NamedTuple):
    """A fitted ensemble. The predicted log odds are ``base`` plus one leaf value from each tree."""

    base: float
    trees: list[Split | float]

    def probability(self) -> Column:
        log_odds = " + ".join(map(_tree_to_sql, [self.base, *self.trees]))
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a classifier on the numeric ``features`` and boolean ``label`` of a materialised DataFrame.

    If there are no labelled rows, the model predicts a probability of 0.5.
    """
    df = df.filter(F.isnotnull(label))
    quantile_levels = [index / config.bins for index in range(config.bins)]
    quantile_exprs = [
        F.percentile_approx(F.col(feature).cast("double"), quantile_levels)
        for feature in features
    ]
    n_rows, n_positive, *quantiles = df.agg(
        F.count("*"), F.count_if(label), *quantile_exprs
    ).first()
    bin_edges = {
        feature: sorted(set(values or []))
        for feature, values in zip(features, quantiles, strict=True)
    }
    bin_exprs = [
        " + ".join(
            ["0", *(_tree_to_sql(Split(name, edge, 0.0, 1.0)) for edge in edges)]
        )
        for name, edges in bin_edges.items()
    ]
    labels = F.col(label).cast("int").alias("_label")
    binned_df = df.select(
        *features, labels, F.array(*map(F.expr, bin_exprs)).alias("_bins")
    )

    model = BoostedTrees(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)), [])
    if 0 < n_positive < n_rows:
        with cached(binned_df.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))) as train_df:
            for _ in range(config.trees):
                tree, total_variance = _grow_tree(
                    train_df.withColumn("_chance", model.probability()),
                    bin_edges,
                    config,
                )
                model.trees.append(tree)
                if (
                    not isinstance(tree, Split)
                    or total_variance < config.tolerance * n_rows
                ):
                    break
    return model


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{float(tree)!r}D"
    return f"CASE WHEN `{tree.feature}` <= {tree.cut!r}D THEN {_tree_to_sql(tree.low)} ELSE {_tree_to_sql(tree.high)} END"


def _grow_tree(
    df: DataFrame, bin_edges: dict[str, list[float]], config: BoostingConfig
) -> tuple[Split | float, float]:
    """Grow one tree and return it with the Hessian summed over all rows.

    The root is node 1, and the children of node n are 2n and 2n + 1.
    """
    splits = {}
    node_sums = {}
    features = list(bin_edges)

    def build_tree(leaf_value, node: int = 1) -> Split | float:
        if node not in splits:
            return leaf_value(node)
        return Split(
            *splits[node],
            build_tree(leaf_value, 2 * node),
            build_tree(leaf_value, 2 * node + 1),
        )

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + config.ridge)

    for level in range(config.depth):
        best_gains = {}
        for (node, feature_index), bins in _compute_histograms(
            df, build_tree(float), 2**level
        ).items():
            feature = features[feature_index]
            *candidates, (_, *parent_sums) = accumulate(
                bins, lambda acc, x: (x[0], acc[1] + x[1], acc[2] + x[2])
            )
            node_sums[node] = parent_sums
            for split_bin, *left_sums in candidates:
                right_sums = [
                    total - left
                    for total, left in zip(parent_sums, left_sums, strict=True)
                ]
                gain = round(
                    score_leaf(*left_sums)
                    + score_leaf(*right_sums)
                    - score_leaf(*parent_sums),
                    6,
                )
                if gain > best_gains.get(node, config.min_gain):
                    best_gains[node], splits[node] = gain, (
                        feature,
                        bin_edges[feature][split_bin],
                    )
                    node_sums[2 * node], node_sums[2 * node + 1] = left_sums, right_sums
        if not best_gains:
            break
    return (
        build_tree(
            lambda node: -config.rate
            * node_sums[node][0]
            / (node_sums[node][1] + config.ridge)
        ),
        node_sums[1][1],
    )


def _compute_histograms(
    df: DataFrame, node_id_tree: Split | float, first_node: int
) -> dict[tuple[int, int], list[tuple]]:
    """Return sorted (bin, gradient, Hessian) tuples keyed by (node, feature index), for nodes >= ``first_node``."""
    assigned_df = df.withColumn("_node", F.expr(_tree_to_sql(node_id_tree))).filter(
        F.col("_node") >= first_node
    )
    exploded_df = assigned_df.select(
        "_node", "_chance", "_label", F.posexplode("_bins").alias("_feature", "_bin")
    )
    sums_df = exploded_df.groupBy("_node", "_feature", "_bin").agg(
        F.sum(F.expr("_chance - _label")), F.sum(F.expr("_chance * (1 - _chance)"))
    )
    histograms = defaultdict(list)
    for node, feature_index, bin_index, gradient, hessian in sorted(sums_df.collect()):
        histograms[int(node), feature_index].append((int(bin_index), gradient, hessian))
    return histograms
