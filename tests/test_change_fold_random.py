"""The change fold against a plain sequential application on random feeds."""

import datetime as dt
import random
from decimal import Decimal

from studiobook.operators.changes import FIELDS, apply_changes
from studiobook.schemas import BOOKING_CHANGES, BOOKING_STATE


def sequential(stored, changes):
    """Apply changes one by one per booking in (changed_at, change_id) order."""
    rows = {r[0]: dict(zip(("booking_id", *FIELDS, "last_change_id"), r)) for r in stored}
    seen = {}
    for c in changes:
        seen[c[0]] = c
    for c in sorted(seen.values(), key=lambda c: (c[3], c[0])):
        cid, bid, op = c[0], c[1], c[2]
        vals = dict(zip(FIELDS, (c[5], c[6], c[7], c[8], c[9])))
        if op == "insert":
            rows[bid] = {"booking_id": bid, **vals, "last_change_id": cid}
        elif op == "delete":
            rows.pop(bid, None)
        elif bid in rows:
            for f, v in vals.items():
                if v is not None:
                    rows[bid][f] = v
            rows[bid]["last_change_id"] = cid
    return sorted(tuple(r[k] for k in ("booking_id", *FIELDS, "last_change_id"))
                  for r in rows.values())


def random_case(rnd, base_id):
    day = dt.datetime(2025, 1, 1)
    stored, changes = [], []
    for b in range(base_id, base_id + 5):
        if rnd.random() < 0.6:
            stored.append((b, rnd.randint(1, 3), f"P{rnd.randint(1, 3)}", day, "s0",
                           Decimal(rnd.randint(1, 9)), None))
    for i in range(rnd.randint(0, 25)):
        b = base_id + rnd.randint(0, 5)
        op = rnd.choice(["insert", "update", "update", "delete"])
        at = day + dt.timedelta(hours=rnd.randint(0, 6))  # few distinct times: many ties
        both = op == "insert" or rnd.random() < 0.5
        change = (base_id * 100 + i, b, op, at, at + dt.timedelta(days=rnd.randint(0, 3)),
                  rnd.randint(1, 3) if both else None,
                  f"P{rnd.randint(1, 3)}" if op == "insert" or rnd.random() < 0.5 else None,
                  at + dt.timedelta(days=1) if both else None,
                  rnd.choice(["a", "b", None]) if op != "delete" else None,
                  Decimal(rnd.randint(1, 9)) if op != "delete" and rnd.random() < 0.7 else None,
                  "api")
        if op == "delete":
            change = change[:5] + (None,) * 5 + ("api",)
        changes.append(change)
        if rnd.random() < 0.2:
            changes.append(change)
    return stored, changes


def test_fold_matches_sequential_on_random_feeds(spark):
    rnd = random.Random(2024)
    stored, changes, expected = [], [], []
    for case in range(200):
        s, c = random_case(rnd, case * 10)
        stored += s
        changes += c
        expected += sequential(s, c)
    rnd.shuffle(changes)
    got = apply_changes(spark.createDataFrame(stored, BOOKING_STATE).repartition(3),
                        spark.createDataFrame(changes, BOOKING_CHANGES).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
