"""Similar packages and frequent bundles on made-up bookings, against plain Python."""

import itertools
import random

import pytest

from studiobook.operators import affinity


@pytest.mark.parametrize("slice_items", [3, 64])
def test_similar_packages_with_a_customer_of_every_package(spark, slice_items):
    rng = random.Random(3)
    rated = {(c, f"P{p:02d}"): float(rng.randint(1, 5)) for c in range(40) for p in rng.sample(range(30), 4)}
    rated |= {(99, f"P{p:02d}"): 1.0 for p in range(30)}
    by = {}
    for (c, p), r in rated.items():
        by.setdefault(p, {})[c] = r
    expected = set()
    for p in by:
        scores = []
        for q in by:
            common = by[p].keys() & by[q].keys()
            if p != q and common:
                dot = sum(by[p][c] * by[q][c] for c in common)
                size = sum(r * r for r in by[p].values()) * sum(r * r for r in by[q].values())
                scores.append((-round(dot / size ** 0.5, 9), q, len(common)))
        expected |= {(p, i + 1, q, -s, n) for i, (s, q, n) in enumerate(sorted(scores)[:10])}
    rows = spark.createDataFrame([(c, p, r) for (c, p), r in rated.items()],
                                 "customer_id long, package_id string, rating double")
    assert {tuple(r) for r in affinity.similar_packages(rows, 10, slice_items).collect()} == expected


def test_a_bundle_exactly_at_the_bound_is_frequent(spark):
    """10 of 100 baskets are one in ten; 9 are not."""
    baskets = [{"a", "b", "c"}] * 10 + [{"a", "d"}] * 9 + [{"b"}] * 40 + [{"e"}] * 41
    rows = [(i, a) for i, basket in enumerate(baskets) for a in basket]
    details = spark.createDataFrame(rows, "booking_id long, addon_id string")
    found = {r["bundle"]: r for r in affinity.frequent_bundles(details, 10).collect()}
    assert set(found) == {"a+b", "a+c", "b+c", "a+b+c"}
    assert all(r["n_bookings"] == 10 and r["support"] == 0.1 for r in found.values())
    assert found["a+b+c"]["lift"] == pytest.approx(0.1 / (0.19 * 0.5 * 0.1))


def test_every_subset_of_a_bundle_is_a_bundle(spark, small_root):
    from studiobook.plans.summaries import frequent_addon_bundles
    found = {tuple(r["bundle"].split("+")): r["n_bookings"] for r in frequent_addon_bundles(spark, small_root).collect()}
    assert found
    for items, n in found.items():
        for part in itertools.combinations(items, len(items) - 1):
            assert len(part) < 2 or found[part] >= n
