"""The trie against one built from all openings in plain Python, cut into many ranges."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = sum(leaves[x] for x in children[opening]) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved[opening] = own + sum(saved[x] for x in children[opening])
    return sorted((min(keys), len(o), min(members[o[:-1]]) if o else None, len(keys), len(children[o]), leaves[o], saved[o],
                   hashlib.sha256(",".join(map(str, sorted(ends[o]))).encode()).hexdigest()) for o, keys in members.items())


def built(spark, conversations, **options):
    rows = [(key, turn, role, text, 1, "x") for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string").repartition(4)
    known = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(turns, known, **options).collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("range_bytes", [1 << 23, 3000])
def test_made_up_conversations(spark, range_bytes):
    """Invented turns: few distinct ones, so that openings and whole conversations repeat; one is long."""
    chance = random.Random(range_bytes)
    turn = lambda: (chance.choice(["user", "assistant", None]), chance.choice(["hi", "", None, "größe", "well"]))
    conversations = {key * 7 - 50: [turn() for _ in range(chance.choice([0, 1, 2, 3, 6]))] for key in range(300)}
    conversations |= {key: [("user", "same"), ("assistant", "answer")] for key in range(10_000, 10_400)}
    conversations[5000] = [("user", str(k % 7)) for k in range(3000)]
    conversations[5001] = conversations[5000][:2000] + [("user", "end")]
    assert built(spark, conversations, range_bytes=range_bytes) == plain_trie(conversations)


def test_odd_rows(spark):
    """No turns at all, NULL ids and turns, and repeated rows; all made up for the test."""
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, "user", "a"), (None, 0, "user", "a"), (2, 0, None, None), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    found = sorted((tuple(r) for r in prefix_trie(turns).collect()), key=lambda r: (r[0], r[1]))
    assert found == plain_trie({1: [("user", "a"), ("user", "b")], 2: [("", ""), ("", "")]})
    assert prefix_trie(turns.limit(0)).count() == 0
