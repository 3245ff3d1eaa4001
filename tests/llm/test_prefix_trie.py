"""The conversation trie against a plain one, on turns that the test makes up."""

import hashlib
import random
from collections import defaultdict

import pytest

from paysift.llm.prefix_trie import conversation_trie

TURNS = "extra string, conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    nodes, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    ends = {p: ",".join(str(c) for c in sorted(m) if conversations[c] == p) for p, m in nodes.items()}
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in nodes.items())


@pytest.mark.parametrize("shard_bytes", [32 << 20, 2000])
def test_like_a_plain_trie(spark, shard_bytes):
    draw = random.Random(shard_bytes)
    made_up = {c: tuple((draw.choice(["user", "", "bot"]), draw.choice(["", "hi", "né 你好", "x" * 50])) for _ in range(draw.choice([0, 1, 2, 3, 5])))
               for c in range(-3, 200)}
    long = tuple(("user", str(k % 7)) for k in range(45))  # more turns than one matrix holds
    made_up |= {300: long, 301: long, 302: long[:20], 303: long[:33] + (("bot", "end"),), 1 << 40: ()}
    rows = [("e", c, None if k == 0 else k, role or None, text or None) for c, turns in made_up.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, ("e", None, 1, "user", "left out")], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    found = sorted((tuple(r) for r in conversation_trie(turns, ids, shard_bytes).collect()), key=lambda r: (r[0], r[1], r[2] or 0, r[7]))
    assert found == sorted(plain_trie(made_up), key=lambda r: (r[0], r[1], r[2] or 0, r[7]))


def test_odd_tables(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    repeated = spark.createDataFrame([("e", 1, 1, "user", "a"), ("e", 1, 1, "user", "a")], TURNS)
    assert sorted(r.depth for r in conversation_trie(repeated).collect()) == [0, 1, 2]
    alone = conversation_trie(repeated.limit(0), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in alone] == [(4, 0, 1, 1)]
