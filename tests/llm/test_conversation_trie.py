"""The trie of conversations against a plain one built in Python. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from pitlane.llm.conversation_trie import conversation_trie, identify_turns, prefix_trie


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[child][0] for child in children[node]) if children[node] else 1
        saved = sum(below[child][1] for child in children[node])
        below[node] = leaves, saved + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    rows = []
    for node, own in members.items():
        ends = ",".join(str(one) for one in sorted(own) if len(conversations[one]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(trie):
    return sorted((tuple(row) for row in trie.collect()), key=str)


@pytest.fixture(scope="module")
def turns():
    """Many copies and shared openings, some long conversations, nulls and repeated turns."""
    chance = random.Random(3)
    rows = []
    for conv_id in range(90):
        for turn in range(chance.choice([1, 2, 3, 4, 6, 7, 30 if conv_id < 4 else 5])):
            text = "same" if conv_id < 20 and turn < 20 else chance.choice(["x", "größer", None, ""])
            rows.append((conv_id, turn, "user" if turn < 9 else None, text))
    rows += [(91, None, "user", "same"), (91, 0, "user", "same"), (91, 0, "user", "same"), (92, 5, "user", "same " * 50_000)]
    return rows


def grouped(turns):
    rows = defaultdict(list)
    for conv_id, turn, role, text in turns:
        rows[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv_id: [turn[1:] for turn in sorted(own, key=lambda turn: turn[0])] for conv_id, own in rows.items()}


@pytest.mark.parametrize("length, shard", [(32, 1 << 16), (3, 1 << 16), (32, 7), (1, 11)])
def test_equals_plain_trie(spark, turns, length, shard):
    """However the conversations are cut into segments and dealt to tasks."""
    table = spark.createDataFrame([(*row, 1) for row in turns], "conv_id long, turn long, role string, text string, depth int")
    assert found(prefix_trie(identify_turns(table), length, shard)) == plain_trie(grouped(turns))


def test_conversations_without_turns_or_ids(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    turns = identify_turns(table)
    assert found(prefix_trie(turns)) == plain_trie({1: [("user", "a")]})
    exists = spark.createDataFrame([(0, None, None, None, None), (1, None, None, None, None)], "conv_id long, turn long, a long, b long, n_bytes long")
    assert found(prefix_trie(turns.union(exists))) == plain_trie({0: [], 1: [("user", "a")]})
    assert conversation_trie(table.limit(0)).count() == 0
