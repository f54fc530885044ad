"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from voltstack.llm import conversation_trie, digests


def expected(conversations):
    """Nodes by their turns; ``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()
    )


def found(nodes):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(tuple(-1 if x is None else x for x in r) for r in nodes.select(columns).collect())


def test_equals_a_trie_built_turn_by_turn(spark):
    pick = random.Random(2)
    conversations = {i: [(pick.choice("ua"), pick.choice(["yes", "no way", ""])) for _ in range(pick.randint(0, 6))] for i in range(300)}
    conversations |= {i: [("u", "hello there")] * 3 for i in range(300, 500)}  # many equal ones
    conversations |= {i: [("u", f"{k % 7} x") for k in range(100 + i % 3)] for i in range(500, 504)}
    rows = [(i, k, role, text or None, 0) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    nodes, ends = conversation_trie.prefix_trie(turns, conversations=ids)
    assert found(nodes) == expected(conversations)
    assert {r["conv_id"] for r in ends.collect()} == set(conversations)


def test_null_turns_come_first_and_conversations_without_id_are_left_out(spark):
    rows = [(1, 0, "u", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "u", "b"), (2, 5, "u", "b"), (None, 0, "u", "c")]
    nodes, _ = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert found(nodes) == expected({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})


def test_no_conversations(spark):
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.collect() == ends.collect() == []


def test_digest_of_sorted_ids(spark):
    rows = [("a", i) for i in range(5000, -1, -1)] + [("b", 7)]
    found = digests.digest_of_ids(spark.createDataFrame(rows, "k string, i long"), "k", "i", "d").collect()
    wanted = {"a": ",".join(map(str, range(5001))), "b": "7"}
    assert {r["k"]: r["d"] for r in found} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in wanted.items()}
