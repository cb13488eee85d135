"""The conversation trie against a plain-Python trie, on small made-up chats with odd rows."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from mesura.llm import conversation_trie as trie

SCHEMA = "conv long, turns array<struct<role: string, text: string>>, id string, path string, words int"


def brute_force(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for id_, turns in rows:
        if id_ is not None:
            path = tuple((role or "", text or "") for role, text in turns or ())
            for depth in range(len(path) + 1):
                members[path[:depth]].append(id_)
            ends[path].append(id_)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            below[path[:depth]][0] += path not in children
            below[path[:depth]][1] += (len(ids) - 1) * words
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), children.get(path, 0), *below[path],
                   len(ends[path]), hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
                  for path, ids in members.items())


def made_up_chats():
    rng = random.Random(8)
    texts = ["hello there", "", None, "a  b\tc\nd", "é x", "tell me more about it"]
    rows = []
    for i in range(300):
        length = rng.choice([0, 1, 2, 3, 5])
        rows.append((i, [(rng.choice(["user", "assistant", None]), rng.choice(texts[:3] if k < 2 else texts)) for k in range(length)]))
    rows += [(1000 + i, [("user", "hello there"), ("assistant", "yes")]) for i in range(400)]  # one large group of copies
    rows += [(5000, [("user", "on and on")] * 300), (5001, [("user", "on and on")] * 299 + [("user", "stop")])]
    rows += [(None, [("user", "no id")]), (6000, None), (2**53 + 1, [("user", "hello there")]), *rows[:5]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns, piece", [(trie.SHARD_TURNS, trie.PIECE), (30, 7)])
def test_equals_plain_python(spark, monkeypatch, shard_turns, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    rows = made_up_chats()
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)
    got = trie.conversation_trie(df, "conv", "turns", shard_turns).collect()
    assert sorted((r.id, r.depth, -1 if r.parent_id is None else r.parent_id, *r[3:]) for r in got) == brute_force(rows)


def test_few_rows(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA), "conv", "turns").count() == 0
    one = trie.conversation_trie(spark.createDataFrame([(4, None, "", "", 0)], SCHEMA), "conv", "turns").collect()
    assert [tuple(r)[:8] for r in one] == [(4, 0, None, 1, 0, 1, 0, 1)]
