import random
import re
from itertools import pairwise

import pytest

from tablewash.errors import DataQualityError
from tablewash.jobs.duplicate_customers import customer_identity_clusters
from tablewash.operators import graph
from tests.support import assert_rows, reference_components, read_parquet_rows


def test_components_match_reference_with_small_edge_chunks(frame):
    rng = random.Random(3)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(2**63 - 1, node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)
    ]
    edges = rng.sample([*chain, *star, *random_edges, (5000, 5000)], 520)

    result_df = graph.connected_components(
        frame("a long, b long", edges), edges_per_chunk=16
    )

    assert_rows(
        result_df,
        [
            (node, min(members), len(members))
            for node, members in reference_components(edges).items()
        ],
    )


def test_long_id_chains_resolve_to_final_id(frame):
    id_map_df = frame(
        "old_id long, new_id long", [*pairwise(range(20, -1, -1)), (50, 10), (60, 61)]
    )
    expected = [(node, 0, node) for node in range(1, 21)] + [(50, 0, 11), (60, 61, 1)]
    assert_rows(graph.resolve_id_chains(id_map_df), expected)


def test_cyclic_id_chain_raises(frame):
    with pytest.raises(DataQualityError, match="cycle"):
        graph.resolve_id_chains(frame("old_id long, new_id long", [(1, 2), (2, 1)]))


@pytest.mark.parametrize(
    "delivery", ["medium_delivery", "awkward_delivery", "empty_delivery"]
)
def test_identity_clusters_match_reference_on_shared_email_or_phone(
    request, spark, delivery
):
    data_dir = request.getfixturevalue(delivery)
    edges = []
    for row in read_parquet_rows(data_dir, "raw_customers"):
        email = (row["email"] or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", row["phone"] or "")
        edges.append(
            (row["customer_id"], ("email", email) if email else row["customer_id"])
        )
        if len(digits) >= 9:
            edges.append((row["customer_id"], ("phone", digits[-9:])))
    clusters = {
        node: [member for member in members if isinstance(member, int)]
        for node, members in reference_components(edges).items()
        if isinstance(node, int)
    }

    assert_rows(
        customer_identity_clusters(spark, data_dir),
        [
            (customer_id, min(members), len(members))
            for customer_id, members in clusters.items()
        ],
    )
