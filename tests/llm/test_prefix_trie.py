"""The trie of conversations against one built turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from rentscope.llm import prefix_trie
from rentscope.llm.prefix_trie import conversation_trie
from rentscope.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [x[1:] for x in sorted(turns)] for c, turns in own.items()}
    members, rebuilt = defaultdict(list), {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(
        (
            min(cs), len(node), min(members[node[:-1]]) if node else -1, len(cs), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(cs) if rebuilt[c] == node).encode()).hexdigest(),
        )
        for node, cs in members.items()
    )


def _found(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


@pytest.mark.parametrize("block", [1024, 2])
def test_equals_plain_trie(spark, monkeypatch, block):
    """Made-up chats with few different turns, so that many begin alike."""
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rnd = random.Random(3)
    rows = []
    for c in range(330):
        if c == 200:
            continue  # a group without its first conversation
        for turn in range(rnd.choice([1, 2, 3, 5, 8, 19])):
            rows.append((c, turn, rnd.choice(["user", "assistant"]) if rnd.random() < 0.1 else "user", rnd.choice(["yes", "yes", "yes", "nö 😀", None])))
    rows += [(5, None, None, "first"), (5, 0, "user", "again"), (5, 0, "user", "again")]
    rnd.shuffle(rows)
    assert _found(conversation_trie(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))) == _expected(rows)


def test_no_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_tables(spark, small, odd):
    for folder in (small, odd):
        table = read_table(spark, folder, "conversations")
        rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
        assert _found(conversation_trie(table)) == _expected(rows)
