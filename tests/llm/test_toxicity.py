"""The toxicity network on made-up texts with invented insults."""

import random

import numpy as np
import pytest

from studiobook.llm import toxicity


def _texts(rng, count):
    """Invented texts; toxic ones hold forms of two invented insults."""
    out = []
    for i in range(count):
        words = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 8)))
                 for _ in range(rng.randint(5, 300))]
        toxic = int(i % 4 == 0)
        for _ in range(toxic * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words) + 1),
                         rng.choice(["zogru", "vlurp"]) + "".join(rng.choice("abcde") for _ in range(3)))
        out.append((i, " ".join(words), toxic))
    return out


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(4)
    rows = _texts(rng, 700)
    odd = [(1000, None, None), (1001, "", None), (1002, " \n ", None), (1003, "abc " * 60_000, None),
           (1004, "abc " * 60_000 + "zogruabc vlurpdea zogrucab", None), (1005, rows[0][1], None)]
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t, _ in rows + odd],
                                 "doc_id long, text string, score double, toxic string").repartition(6)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(5000, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(rows) + len(odd)
    return rows, {r["doc_id"]: r for r in found}


def test_unseen_forms_of_insults_are_found_in_held_out_texts(scored):
    rows, found = scored
    held = [(y, found[i]["predicted"]) for i, _, y in rows if i % 5 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_texts(scored):
    _, found = scored
    assert [found[i]["score"] for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert found[1004]["predicted"] == 1 and found[1003]["score"] < found[1004]["score"]
    assert found[1005]["score"] == pytest.approx(found[0]["score"], abs=1e-5)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, nothing) is None
    assert toxicity.score_toxicity(docs, None).collect()[0]["predicted"] == 0
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in toxicity.new_network(rng).items()}
    real = np.ones((7, 5, 1))
    real[5:, 2] = 0
    x, marks = rng.standard_normal((7, 5, toxicity.INPUTS)) * real, np.array([0, 1, 1, 0, 1.0])
    exact = toxicity.gradients(net, x, real, marks)[1]
    for name, values in net.items():
        at = tuple(rng.integers(0, size) for size in values.shape)
        values[at] += 1e-5
        above = toxicity.gradients(net, x, real, marks)[0]
        values[at] -= 2e-5
        below = toxicity.gradients(net, x, real, marks)[0]
        values[at] += 1e-5
        assert exact[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-7)
