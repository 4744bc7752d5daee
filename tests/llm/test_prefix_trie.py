"""The prefix tree of conversations against brute force, on small conversations made up here."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from edumart.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected_nodes(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)

    def below(node):
        return [m for m in members if m[: len(node)] == node]

    def childless(node):
        return not any(m[:-1] == node for m in members if m)

    out = Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        words = {m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0 for m in below(node)}
        out[
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(m[:-1] == node for m in members if m), sum(map(childless, below(node))),
            sum((len(members[m]) - 1) * w for m, w in words.items()), hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    return out


@pytest.mark.parametrize("stretch", [1, 40])
def test_nodes_match_brute_force(spark, stretch):
    rng = np.random.default_rng(stretch)
    says = ["", "one", "one two", "é x\ty", "a b c d"]
    conversations = {}
    for c in range(-5, 160):
        turns = [("user" if i % 2 else "", says[rng.integers(0, len(says)) if i else 1]) for i in range(rng.integers(0, 7))]
        conversations[int(c)] = turns
    conversations |= {1000 + i: conversations[3] for i in range(40)} | {5000: [("user", "long")] * 60, 9000: []}
    # A NULL turn number comes first; NULL texts and roles are empty.
    rows = [(c, i or None, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], TURNS + ", depth int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, ids, stretch)
    assert Counter(map(tuple, found.collect())) == expected_nodes(conversations)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_double_array_finds_only_what_it_holds():
    rng = np.random.default_rng(0)
    held = sorted({tuple(rng.integers(0, 300, rng.integers(1, 5)).tolist()) for _ in range(2000)})
    flat = lambda s: (np.concatenate(s).astype(np.int64), np.append(0, np.cumsum([len(x) for x in s])))
    trie = prefix_trie.DoubleArray(*flat(held))
    known = {s[:d] for s in held for d in range(len(s) + 1)}
    asked = held + [tuple(rng.integers(0, 300, 2).tolist()) for _ in range(500)]
    reached = dict.fromkeys(range(len(asked)), 0)
    for depth, (rows, _) in enumerate(trie.walk(*flat(asked)), 1):
        reached |= dict.fromkeys(rows.tolist(), depth)
    assert reached == {i: max(d for d in range(len(s) + 1) if s[:d] in known) for i, s in enumerate(asked)}
    assert len(set(np.concatenate(trie.levels).tolist())) == len(known) and trie.size < 3 * len(known)
