"""The prefix trie against a dictionary of all prefixes.  All turns are made up."""

import hashlib
import random

import pytest

from wardline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name1 string, depth int"


def expected(rows, others=()):
    talks = {conv_id: [] for conv_id in others}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv_id)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    result = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(talks[i]) == len(node)))
        result.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children.get(node, 0),
                       leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def found(turns, others=None):
    nodes, ends = prefix_trie.prefix_trie(turns, others)
    digests = {(r.name1, r.name2): r.ends_sha256 for r in prefix_trie.digest_ends(ends).collect()}
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved,
                    digests.get((r.name1, r.name2), hashlib.sha256().hexdigest())) for r in nodes.collect()), key=str)


@pytest.mark.parametrize("width", [256, 4])
def test_nodes_equal_all_prefixes(spark, monkeypatch, width):
    monkeypatch.setattr(prefix_trie, "WIDTH", width)
    monkeypatch.setattr(prefix_trie, "STRIDE", 3)
    monkeypatch.setattr(prefix_trie, "JOINED", 6)
    draw, rows = random.Random(width), []
    for conv_id in range(60):
        length = 37 if conv_id in (20, 21) else draw.randrange(1, 8)
        rows += [(conv_id * 7 - 50, turn * 2, "user", "same" if conv_id in (20, 21) and turn < 30 else draw.choice("ab") * 3, "x", 1)
                 for turn in range(length)]
    draw.shuffle(rows)
    others = [(1000,), (-1000,), (-50,)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert found(turns, spark.createDataFrame(others, "conv_id long")) == expected(rows, [c for c, in others])


def test_odd_turns(spark):
    rows = [(1, None, None, None, "x", 1), (1, 0, "user", "", "x", 1), (2, None, "", "", "x", 1), (2, 5, "user", None, "x", 1),
            (3, 1, "user", "é🙂", "x", 1), (3, 1, "user", "é🙂", "x", 1), (None, 1, "user", "lost", None, None), (4, 1, "user", "é🙂", "x", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)
    assert found(spark.createDataFrame([], SCHEMA)) == []
