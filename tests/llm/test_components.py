import random
from itertools import pairwise

from tallyhouse.llm.components import connected_components


def test_finds_components_of_shuffled_chain_cycle_and_star_with_max_id_hub(spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(5000, n) for n in range(1000, 3000)]
    edges = [
        *pairwise(chain_nodes),
        *pairwise([400, 402, 401, 403, 400]),
        *star_edges,
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected_members = {
        0: range(1, 300),
        400: range(401, 404),
        1000: [*range(1001, 3000), 5000],
    }
    assert sorted(components_df.collect()) == [
        (node, root) for root, nodes in expected_members.items() for node in nodes
    ]
