import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.linking import connect_within_groups

BLOCK_SIZE = 50


@pytest.mark.parametrize("n_strays", [0, 12])
def test_connects_clique_and_attached_chain_with_linear_comparison_count(
    spark, n_strays
):
    """The graph is a clique plus a chain of `n_strays` nodes, each attached by one edge to the preceding node."""
    clique_size = 10_000
    n_nodes = clique_size + n_strays
    n_comparisons = spark.sparkContext.accumulator(0)

    def compare(tile, left, right):
        left_nodes = tile["node"].to_numpy()[left, None]
        right_nodes = tile["node"].to_numpy()[right]
        n_comparisons.add(len(left) * len(right))
        return (np.maximum(left_nodes, right_nodes) < clique_size) | (
            abs(left_nodes - right_nodes) == 1
        )

    members = spark.range(n_nodes).selectExpr(
        "id as node", "1L as copies", "0 as pivot"
    )
    members = members.withColumn("n_blocks", lit(n_nodes // BLOCK_SIZE))
    components = connect_within_groups(members, "pivot", compare, lit(1 / BLOCK_SIZE))
    assert sorted(components.collect()) == [(node, 0) for node in range(n_nodes)]
    assert n_comparisons.value < 1.1 * (BLOCK_SIZE + n_strays) * n_nodes
