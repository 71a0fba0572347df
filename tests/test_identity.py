import random
from collections import defaultdict
from itertools import pairwise

import pytest

from smeltery.operators.components import connected_components
from smeltery.queries.quality import contact_identity_groups
from smeltery.tables import load_table
from tests.comparing import to_multiset


def _merge_overlapping_groups(groups):
    """Merge groups that share a member and return the resulting disjoint sets."""
    result = []
    for group in map(set, groups):
        result = [other for other in result if not other & group] + [
            group.union(*(o for o in result if o & group))
        ]
    return result


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids_by_match_key = defaultdict(set)
    for contact in (
        load_table(spark, data_dir, "crm_contacts").filter("id IS NOT NULL").collect()
    ):
        match_keys = {
            "id": str(contact.id),
            "email": (contact.email or "").lower(),
            "phone": contact.phone or "",
        }
        for key_type, value in match_keys.items():
            if value.strip(" "):
                ids_by_match_key[key_type, value.strip(" ")].add(contact.id)
    expected = [
        (member, min(group), len(group))
        for group in _merge_overlapping_groups(ids_by_match_key.values())
        for member in group
    ]
    assert to_multiset(contact_identity_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_connected_components_handles_chain_star_and_random_graphs(frame):
    rng = random.Random(7)
    edges = [
        *pairwise(range(100)),
        *((500, leaf) for leaf in range(400, 480)),
        (600, 601),
        (601, 600),
    ]
    edges += [tuple(rng.sample(range(1000, 1080), 2)) for _ in range(50)]
    components = defaultdict(set)
    for node, component in connected_components(
        frame("a bigint, b bigint", *edges)
    ).collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, _merge_overlapping_groups(edges))
    )
