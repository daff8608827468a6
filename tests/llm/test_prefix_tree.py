"""The tree of shared openings against a plain one."""

import hashlib
import random

from barflow.llm import prefix_tree as tree_module
from barflow.llm.prefix_tree import list_places, prefix_tree


def plain(conversations):
    """Expected rows; ``conversations`` maps an id to its list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: 0 for n in members}
    leaves, saved = {n: 0 for n in members}, {n: 0 for n in members}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def built(seed=1):
    """Made-up conversations: shared openings, copies, a long one, one without turns."""
    rng = random.Random(seed)
    talks = {c: [(rng.choice("ab"), rng.choice(["", "é", "hello", "x" * 30])) for _ in range(rng.randrange(6))]
             for c in range(60)}
    talks |= {c: [("a", "same"), ("b", "same")] for c in range(100, 160)}
    talks[200] = [("a", "same")] + [("b", str(k)) for k in range(700)]
    talks[201] = []
    return talks


def test_tree_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(tree_module, "REST", 50)
    monkeypatch.setattr(tree_module, "JOINED_IDS", 7)
    talks = built()
    turns = [(c, k, r, t, "x") for c, all_turns in talks.items() for k, (r, t) in enumerate(all_turns)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_tree(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == plain(talks)


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, "first"), (1, 5, "a", None), (1, 5, "a", None), (2, 0, "", "first")]
    got = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(
        {1: [("", "first"), ("a", ""), ("a", "")], 2: [("", "first")]})
    assert not prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count()


def test_list_of_many_arcs(spark, monkeypatch):
    monkeypatch.setattr(tree_module, "REST", 10)
    order = random.Random(2).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    assert {r.arc: r.place for r in list_places(links).collect()} == {a: k for k, a in enumerate(order)}
