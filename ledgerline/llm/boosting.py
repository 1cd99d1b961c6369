"""Gradient-boosted trees, trained by Spark ML and scored as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (feature, threshold, left, right) or a leaf's value
Tree = tuple[int, float, "Tree", "Tree"] | float


def _read_tree(node) -> Tree:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return (split.featureIndex(), split.threshold(), _read_tree(node.leftChild()),
            _read_tree(node.rightChild()))


def _expression(tree: Tree, features: Sequence[Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, left, right = tree
    return F.when(features[feature] <= threshold, _expression(left, features)).otherwise(
        _expression(right, features))


class BoostedTrees:
    """A fitted model; without trees it gives one probability for all rows."""

    def __init__(self, trees: list[tuple[float, Tree]], share: float) -> None:
        self.trees = trees
        self.share = share

    def probability(self, features: Sequence[Column]) -> Column:
        """Probability of label 1 from feature columns in the order of training."""
        if not self.trees:
            return F.lit(self.share)
        margin = reduce(Column.__add__, (_expression(tree, features) * weight
                                         for weight, tree in self.trees))
        return 1 / (1 + F.exp(-2 * margin))


def fit_trees(rows: DataFrame, features: Sequence[str], label: str = "label",
              rounds: int = 20, depth: int = 3) -> BoostedTrees:
    """Fit trees on ``rows``, a sample that the caller has bounded.

    With no rows or a single label value the model is the share of label 1.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(F.col(label).cast("int")).count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return BoostedTrees([], float(bool(counts.get(1))))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows.select(*features, F.col(label).cast("double").alias("label")))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7,
                          cacheNodeIds=False).fit(vectors.select("features", "label"))
    trees = [(weight, _read_tree(tree._java_obj.rootNode()))
             for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
    return BoostedTrees(trees, 0.0)
