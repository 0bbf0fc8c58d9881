import random

import pytest

from slotlens.llm.components import connected_components
from slotlens.settings import ROWS_PER_TASK_KEY
from tests.builders import rows
from tests.llm.corpus import brute_force_components, table


@pytest.mark.parametrize(
    "rows_per_task", [20, 100_000], ids=["in several passes", "in one pass"]
)
def test_labels_chains_stars_and_loops_with_min_node_id(
    spark, configure, rows_per_task
):
    configure({ROWS_PER_TASK_KEY: rows_per_task})
    rng = random.Random(0)
    chain_edges = [(i, i + 1) for i in range(-150, 150)]
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), *star_edges]
    result_df = connected_components(table(spark, "left long, right long", edges))
    nodes = list({node for edge in edges for node in edge})
    assert sorted(rows(result_df)) == [
        (node, component_id)
        for node, _, component_id, _ in brute_force_components(nodes, edges)
    ]
