"""Conversation repair and prefix trie against brute-force versions on made-up turns."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from studiobook.llm import conversation_repair, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, code int, depth long, path string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: short conversations with every fault, nulls, copies and odd roles."""
    rng = random.Random(5)
    rows = []
    for conv in range(1, 150):
        for turn in range(rng.randint(1, 6)):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["Yes.", "No!", "cut off", "", None, " \n", "Why?", "So it is.\n", "é 漢 fine."])
            rows.append((conv, turn if rng.random() < 0.95 else None, role, text, 1, 2, "x"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def _ordered(rows):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append(
            (-1 if turn is None else turn, role or "", text or ""))
    return {c: sorted(t) for c, t in convs.items()}


def _cheapest(turns):
    """Cost and least audit by trying every state, without any stored table."""
    seen, coded = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\r\x0b\f")
        gone = not body or (role, text) in seen
        seen.add((role, text))
        coded.append((role[:1], gone, bool(body) and body[-1] not in ".!?"))
    best = {("", 0): (0, "")}  # role initials so far as a state, inserts in a row
    nexts = {"": "u", "s": "u", "u": "a", "a": "u"}

    def grown(level):
        out = dict(level)
        for _ in range(3):
            for (state, n), (cost, audit) in list(out.items()):
                key, value = (nexts[state], n + 1), (cost + 3, audit + "I")
                if n < 3 and (key not in out or value < out[key]):
                    out[key] = value
        return out

    for initial, gone, cut in coded:
        after = {}
        for (state, _), (cost, audit) in grown(best).items():
            options = [(state, cost + 4, audit + "D")]
            if not gone:
                options.append((nexts[state], cost + 3 + 3 * cut, audit + "R"))
                if initial == nexts[state] or initial == "s" and state == "":
                    options.append((initial, cost + 3 * cut, audit + "K"))
            for to, c, a in options:
                if (to, 0) not in after or (c, a) < after[(to, 0)]:
                    after[(to, 0)] = (c, a)
        best = after
    return min(v for (state, _), v in grown(best).items() if state in ("", "a"))


def test_repairs_are_the_cheapest_and_sound(spark, turns):
    edits = conversation_repair.repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(7))
    found = {r["conv_id"]: r for r in conversation_repair.summarise_repairs(edits).collect()}
    repaired = {}
    for r in sorted(edits.collect(), key=lambda r: (r["conv_id"], r["step"])):
        repaired.setdefault(r["conv_id"], [])
        if r["edit"] != "D":
            repaired[r["conv_id"]].append((r["role"], r["text"]))
    expected = _ordered(turns)
    assert set(found) == set(expected)
    for conv, rows in expected.items():
        assert (found[conv]["cost"], found[conv]["audit"]) == _cheapest(rows), conv
        kept = repaired[conv]
        assert SOUND.match("".join(role[:1] for role, _ in kept))
        lines = "\n".join(f"{role}:{text}" for role, text in kept)
        assert found[conv]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        known = {t for t, _, _ in rows if t >= 0}
        assert found[conv]["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = itertools.pairwise(role[:1] for _, role, _ in rows)
        assert found[conv]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in pairs)


def test_long_conversation_is_repaired_block_by_block():
    rng = random.Random(3)
    codes = bytes(rng.choice([1, 2, 3, 2, 3, 6, 11]) for _ in range(50_000))
    edits = list(conversation_repair.tight_edits(codes))
    assert len(edits) == len(codes) + 1
    short = [e for part in conversation_repair.tight_edits(codes[:2000]) for e in part]
    roles = "".join({1: "s", 2: "u", 3: "a"}[state] for letter, state in short if letter != "D")
    assert SOUND.match(roles)


def _trie(rows, members=()):
    """All nodes of the trie by listing every beginning of every conversation."""
    convs = {c: [(role, text) for _, role, text in t] for c, t in _ordered(rows).items()}
    convs |= {c: [] for c in members if c not in convs}
    nodes = {}
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            nodes.setdefault(tuple(said[:depth]), []).append(conv)
    out = {}
    for path, convs_here in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        ends = sorted(c for c in convs_here if len(convs[c]) == len(path))
        out[(min(convs_here), len(path))] = (
            min(nodes[path[:-1]]) if path else None, len(convs_here), len(children),
            sum(all(q[:len(p)] != p or q == p for q in below) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


@pytest.mark.parametrize("shards", [None, 1, 5, 40])
def test_prefix_trie_lists_every_beginning(spark, shards):
    rng = random.Random(9)
    rows = []  # made-up turns of few kinds, so that many conversations begin alike
    for conv in range(200):
        for turn in range(rng.choice([0, 1, 3, 3, 5, 8])):
            text = rng.choice(["a", "é", "long text", None] if turn > 2 else ["a", "bb"])
            rows.append((conv, turn or None, "user" if turn % 2 else None, text, 1, 2, "x"))
    members = spark.range(205).select("id").withColumnRenamed("id", "conv_id")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), members, shards).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == _trie(rows, range(205))
    assert len(found) == len(_trie(rows, range(205)))


def test_parentheses_close_over_many_blocks():
    rng = random.Random(1)
    opens, depth = [True], 1
    while depth or len(opens) < 3000:
        opens.append(depth == 0 or len(opens) < 3000 and rng.random() < 0.55)
        depth += 1 if opens[-1] else -1
    tree = conversation_trie.Parentheses(np.array(opens))
    stack = []
    for i, is_open in enumerate(opens):
        if is_open:
            stack.append(i)
        else:
            assert tree.find_close(stack.pop()) == i


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(nothing).count() == 0
    edits = conversation_repair.repair_conversations(nothing)
    assert conversation_repair.summarise_repairs(edits).count() == 0
