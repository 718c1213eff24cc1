"""Tests comparing subtree sums, connected components and fuzzy matching with brute force."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from budgetweave.operators.graphs import connected_components, subtree_sums
from budgetweave.operators.similarity import find_nearest_labels
from tests.comparing import assert_same_rows


def _shuffled_range(count, seed):
    return Random(seed).sample(range(count), count)


def _chain(nodes, last_parent):
    return dict(zip(nodes, [*nodes[1:], last_parent], strict=True))


HIERARCHIES = {
    "deep chain": _chain(_shuffled_range(150, 1), None),
    "long cycle": _chain(_shuffled_range(37, 2), _shuffled_range(37, 2)[0]),
    "long tail on a short cycle": _chain(list(range(40)), 38) | {40: 40, 41: None},
    "random": {node: Random(node).choice([None, *range(120)]) for node in range(120)},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_sums(spark, shape):
    parents = HIERARCHIES[shape]
    paths = {}
    for node in parents:
        path = paths[node] = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    expected = [
        (
            node,
            *((path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)),
            sum(descendant + 1 for descendant in parents if node in paths[descendant]),
        )
        for node, path in paths.items()
    ]
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node int, parent int, weight long")
    assert_same_rows(subtree_sums(nodes_df, ["weight"]), expected)


def test_connected_components_of_long_path_star_and_triangle(spark):
    path = _shuffled_range(200, 4)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 1100)),
        *[(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)],
    ]
    connected_nodes = [*path, *range(1000, 1100), 1500, 2000, 2001, 2002]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert_same_rows(
        components_df, [(node, node // 1000 * 1000) for node in connected_nodes]
    )


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def test_find_nearest_labels_matches_brute_force(spark):
    rng = Random(9)

    def generate_labels(count):
        return {
            "".join(rng.choices("abÁ📎", k=rng.randint(0, 12))) for _ in range(count)
        }

    def make_labels_df(labels):
        df = spark.createDataFrame([(label,) for label in labels], "label string")
        return df.withColumn("flow", lit("despesa"))

    queries = generate_labels(300)
    candidates = generate_labels(60)
    nearest = {a: min((_edit_distance(a, b), b) for b in candidates) for a in queries}
    expected = [
        ("despesa", query, candidate, d)
        for query, (d, candidate) in nearest.items()
        if d <= 3
    ]
    assert 0 < len(expected) < len(queries)
    assert_same_rows(
        find_nearest_labels(
            make_labels_df(queries), make_labels_df(candidates), "label", ["flow"], 3
        ),
        expected,
    )
