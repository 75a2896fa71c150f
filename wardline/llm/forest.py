"""A random forest that MLlib grows and that plain SQL expressions evaluate."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, lit, when

from wardline.functions.columns import let
from wardline.llm.spans import nested_literal

_NODES_TYPE = (
    "array<struct<feature: int, limit: double, low: int, high: int, chance: double>>"
)


@dataclass(frozen=True)
class Forest:
    """All trees as one list of nodes. A node leads to ``low`` or ``high``, and a leaf leads to itself."""

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int

    def chance(self, features: Column) -> Column:
        """The mean, over the trees, of the share of positive examples in the leaf that ``features`` reach."""

        def mean_of_leaves(nodes: Column, values: Column) -> Column:
            def descend(at: Column, _: Column) -> Column:
                node = nodes[at]
                return when(
                    values[node["feature"]] <= node["limit"], node["low"]
                ).otherwise(node["high"])

            def add_tree(total: Column, root: Column) -> Column:
                return (
                    total
                    + nodes[aggregate(array_repeat(lit(0), self.depth), root, descend)][
                        "chance"
                    ]
                )

            return aggregate(
                nested_literal(list(self.roots), "array<int>"), lit(0.0), add_tree
            ) / len(self.roots)

        return let(
            nested_literal(list(self.nodes), _NODES_TYPE),
            lambda nodes: let(features, lambda values: mean_of_leaves(nodes, values)),
        )


def fit_forest(examples: DataFrame, trees: int, depth: int) -> Forest:
    """Fit ``label`` (0 or 1) from the array ``features``. Without examples, every chance is one half.

    On such labels a regression tree splits just as by Gini impurity, and its leaves hold probabilities.
    """
    if examples.isEmpty():
        return Forest([_make_leaf(0, 0.5)], [0], 0)
    learner = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="onethird",
        minInstancesPerNode=2,
        seed=0,
    )
    model = learner.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )

    # The description lists each tree in preorder: a test, its low branch, "Else", its high branch.
    nodes, roots, open_tests = [], [], []
    for line in map(str.strip, model.toDebugString.splitlines()):
        if line.startswith("Tree "):
            roots.append(len(nodes))
        elif test := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
            nodes.append(
                {
                    "feature": int(test[1]),
                    "limit": float(test[2]),
                    "low": len(nodes) + 1,
                    "chance": 0.0,
                }
            )
            open_tests.append(nodes[-1])
        elif line.startswith("Else "):
            open_tests.pop()["high"] = len(nodes)
        elif line.startswith("Predict: "):
            nodes.append(_make_leaf(len(nodes), float(line.removeprefix("Predict: "))))
    return Forest(nodes, roots, depth)


def _make_leaf(number: int, chance: float) -> dict:
    return {"feature": 0, "limit": 0.0, "low": number, "high": number, "chance": chance}
