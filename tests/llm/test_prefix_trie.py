"""The conversation trie against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from clickgem.llm import prefix_trie as pt

SCHEMA = "text string, turn int, conv_id long, extra int, role string, node string"


def plain_trie(turns: list[tuple], also: list[int] = ()) -> dict[tuple[int, int], tuple]:
    """(smallest member, depth) -> the other columns."""
    said: dict[int, list] = {c: [] for c in also}
    for text, turn, conv, _, role, _ in turns:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv in sorted(said):
        path = tuple((role, text) for _, _, role, text in sorted(said[conv]))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
        said[conv] = path
    found = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in own if said[c] == node)
        parent = members[node[:-1]][0] if node else None
        found[own[0], len(node)] = (parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def trie(spark, turns, also=None):
    rows = pt.prefix_trie(spark.createDataFrame(turns, SCHEMA), also and spark.createDataFrame([(c,) for c in also], "conv_id long")).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_small_conversations(spark):
    """Turns are made up: few texts, so that conversations share openings; some are odd."""
    pick = random.Random(3)
    turns = [(pick.choice(["a", "bb", "", None]), turn, conv, 1, pick.choice(["user", "user", None]), "x")
             for conv in range(60) for turn in range(pick.randrange(1, 6))]
    turns += turns[:20]  # repeated rows
    turns += [("first", None, 7, 1, "user", "x"), ("lost", 1, None, 1, "user", "x")]
    assert trie(spark, turns, also=[3, 500, 501]) == plain_trie(turns, also=[3, 500, 501])


def test_bands_of_bands(spark):
    """Conversations more than a band of bands long, which part at several depths."""
    turns = [(str(turn if turn < cut else (turn, conv)), turn, conv, 1, "user", "x")
             for conv, cut in enumerate([0, 3, 7, 8, 8, 9, 63, 64, 65, 99]) for turn in range(pt.HEIGHT ** 2 + 6)]
    assert trie(spark, turns) == plain_trie(turns)


def test_many_ends_at_one_node(spark):
    """More conversations than are hashed as one piece."""
    n = 2 * pt.IDS + 5
    turns = [("same", 0, conv, 1, "user", "x") for conv in range(n)]
    assert trie(spark, turns) == {
        (0, 0): (None, n, 1, 1, (n - 1) * 4, hashlib.sha256().hexdigest()),
        (0, 1): (0, n, 0, 1, (n - 1) * 4, hashlib.sha256(",".join(map(str, range(n))).encode()).hexdigest())}


@pytest.mark.parametrize("also", [None, [5]])
def test_no_turns(spark, also):
    assert trie(spark, [], also) == plain_trie([], also or [])
