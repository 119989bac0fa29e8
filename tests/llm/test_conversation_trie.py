"""The prefix trie against a plain walk over all prefixes.  All conversations are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from cardwatch.llm.components import Scratch
from cardwatch.llm.conversation_trie import NODE_COLUMNS, build_trie

TURNS = "conv_id long, turn long, role string, text string, at string, path string"


def brute_force(conversations: dict) -> set:
    """Every node's row from all prefixes of ``conversations`` (id -> list of (role, text))."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1,
                        (len(members[node]) - 1) * words + sum(totals[c][1] for c in children[node]))
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, ids in members.items()}


def rows_of(conversations: dict) -> list:
    return [(c, k, role or None, text or None, "clash", "clash")
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def check(spark, conversations: dict) -> None:
    turns = spark.createDataFrame(rows_of(conversations), TURNS).repartition(3)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_trie(turns, Scratch(spark, "test"), members)
    assert trie.columns == NODE_COLUMNS
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(conversations)


def test_random_conversations(spark):
    rng = random.Random(3)
    texts = ["", "one", "two words", "a b  c\n", "é ü"]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 6))] for c in range(150)}
    check(spark, conversations | {c: [("user", "same start"), ("bot", "same end")] for c in range(3000, 9000, 2)})


def test_long_conversations(spark):
    """Chains below the last shared turn need no rounds, shared ones do."""
    long = [("user", f"turn {k}") for k in range(300)]
    check(spark, {1: long, 2: long[:5] + [("user", "other")] * 90, 3: long, 4: long[:5], 5: []})


def test_turn_order_and_empty_table(spark):
    rows = [(7, None, "user", "first", "", ""), (7, 2, "user", "third", "", ""), (7, 1, "bot", "second", "", ""),
            (None, 1, "user", "nobody's", "", ""), (8, 0, "user", "first", "", ""), (8, 1, "bot", "second", "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in build_trie(turns, Scratch(spark, "test")).collect()}
    assert got == {(7, 0): 2, (7, 1): 2, (7, 2): 2, (7, 3): 1}
    assert build_trie(turns.limit(0), Scratch(spark, "test")).count() == 0
