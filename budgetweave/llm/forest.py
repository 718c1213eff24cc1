"""A random forest trained with Spark ML and evaluated as a native column expression.

An expression can score array elements in place, which avoids exploding a document's findings for
scoring and then shuffling to regroup them.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, col, lit, sequence, when

from budgetweave.llm.expressions import bind, nested_literal
from budgetweave.sources.workspace import scratch_folder

_NODES_SCHEMA = (
    "array<struct<feature int, threshold double, low int, high int, chance double>>"
)


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat, JSON-serializable node list. Leaves point to themselves."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def chance(self, features: Column) -> Column:
        """Predict the probability of label 1 for a feature array, averaged over all trees."""

        def predict(nodes: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = values[node["feature"]] <= node["threshold"]
                return nodes[when(go_left, node["low"]).otherwise(node["high"])]

            def add_tree_probability(acc: Column, root: Column) -> Column:
                levels = sequence(lit(1), lit(self.depth))
                return acc + aggregate(levels, nodes[root], descend)["chance"]

            roots = nested_literal(self.roots, "array<int>")
            return aggregate(roots, lit(0.0), add_tree_probability) / len(self.roots)

        nodes = nested_literal(self.nodes, _NODES_SCHEMA)
        return bind(
            nodes, lambda bound: bind(features, lambda values: predict(bound, values))
        )


def fit_forest(examples: DataFrame, num_trees: int, max_depth: int) -> Forest:
    """Train a random forest on rows with a ``features`` array and a boolean ``label``."""
    spark = examples.sparkSession
    train_df = examples.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    path = f"{scratch_folder(spark, 'forest')}/model"
    RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0).fit(
        train_df
    ).save(path)
    node_rows = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    node_indices = {
        (node.treeID, node.id): index for index, node in enumerate(node_rows)
    }

    def to_dict(node: Row) -> dict:
        node_index = node_indices[node.treeID, node.id]
        return {
            "feature": max(node.split.featureIndex, 0),
            "threshold": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            "low": node_indices.get((node.treeID, node.leftChild), node_index),
            "high": node_indices.get((node.treeID, node.rightChild), node_index),
            "chance": (
                1 - node.impurityStats[0] / sum(node.impurityStats)
                if node.rawCount
                else 0.5
            ),
        }

    return Forest(
        [to_dict(node) for node in node_rows],
        [node_indices[tree, 0] for tree in range(num_trees)],
        max_depth,
    )
