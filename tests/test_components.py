"""Connected components and the people they link."""

import random

from studiobook.operators.components import connected_components
from studiobook.operators.customers import link_customer_identities


def test_components_match_a_plain_union_on_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    rows = connected_components(
        spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in rows} == {
        n: find(n) for a, b in edges if a != b for n in (a, b)}
    assert len(rows) == len({r["node"] for r in rows})


def test_a_chain_of_300_accounts_is_one_person(spark):
    """Each made-up account shares its email or phone with the next one."""
    rows = [(i, f"person{i // 2}@example.com", f"555{(i + 1) // 2:07d}") for i in range(300)]
    people = link_customer_identities(
        spark.createDataFrame(rows, "customer_id long, email string, phone string"))
    assert {(r["person_id"], r["group_size"]) for r in people.collect()} == {(0, 300)}
