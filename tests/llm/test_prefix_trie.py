"""The trie equals one built node by node in plain Python, whatever the sketch lets through."""

import hashlib
import random

import pytest

from tidemark.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(convs):
    """convs: id to its turns (role, text), in order."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs_here in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.append((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


def frames(spark, convs):
    # The further columns bear the names of results, made up for the test.
    rows = [(c, t, role, text, 7, b"x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node binary"),
            spark.createDataFrame([(c,) for c in convs], "conv_id long"))


@pytest.mark.parametrize("width", [trie.BLOCK, 8])
def test_equals_plain_trie(spark, monkeypatch, width):
    """A sketch of 8 counters takes nearly every prefix for shared."""
    monkeypatch.setattr(trie, "BLOCK", width)
    monkeypatch.setattr(trie, "MOST_WIDTH", width)
    draw = random.Random(4)
    said = ["hello", "hello there", "two  words", ""]
    convs = {c: [(draw.choice("ua"), draw.choice(said)) for _ in range(draw.randrange(6))] for c in range(-5, 150)}
    convs |= {1000 + c: [("u", "same"), ("a", "old answer")] for c in range(300)}  # very many copies
    convs |= {5000 + c: [("u", "same"), ("a", f"answer {c}"), ("u", "bye"), ("a", "bye")] for c in range(50)}
    assert found(trie.prefix_trie(*frames(spark, convs))) == plain_trie(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a b"), (2, 0, "", ""), (2, 1, "u", "a b"), (3, 5, "u", "x"), (3, 5, "u", "x"),
            (None, 0, "u", "lost"), (4, 0, "u", "long " * 100_000), (5, 2, "u", "b"), (5, 2, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    convs = {1: [("", ""), ("u", "a b")], 2: [("", ""), ("u", "a b")], 3: [("u", "x"), ("u", "x")], 4: [("u", "long " * 100_000)],
             5: [("u", "a"), ("u", "b")]}
    assert found(trie.prefix_trie(turns)) == plain_trie(convs)


def test_no_turns_and_no_conversations(spark):
    turns, ids = frames(spark, {1: [("u", "a")], 2: []})
    assert found(trie.prefix_trie(turns.limit(0), ids)) == plain_trie({1: [], 2: []})
    assert trie.prefix_trie(turns.limit(0)).count() == 0
