import random

from fundrecon.operators.graph import connected_components


def components(spark, n, edges):
    nodes = spark.range(n).withColumnRenamed("id", "node")
    return {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}


def test_a_long_shuffled_chain_is_one_component(spark):
    order = list(range(5000))
    random.Random(4).shuffle(order)
    assert set(components(spark, 5000, list(zip(order, order[1:]))).values()) == {0}


def test_random_graphs_match_a_union_find(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    root = list(range(700))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    assert components(spark, 700, edges) == {x: find(x) for x in range(700)}


def test_nodes_without_edges_are_their_own_component(spark):
    assert components(spark, 3, []) == {0: 0, 1: 1, 2: 2}
