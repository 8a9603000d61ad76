"""The prefix trie against one built of plain dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from roadlens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals(node),
             sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, m in members.items()}


def made_up_conversations(n=120):
    """Invented chat turns; many conversations begin alike, some are copies, one is long and one has no turns."""
    rnd = random.Random(31)
    made = {k: tuple((rnd.choice(["user", "assistant", ""]), rnd.choice(["", "hé🎉", "yes"])) for _ in range(rnd.randint(0, 7))) for k in range(n)}
    made[n] = tuple(("user", f"{k}") for k in range(14))
    made[n + 1] = made[n][:9] + (("user", "other"),) * 9
    return made


@pytest.mark.parametrize("height", [3, 32])
def test_trie_against_dictionaries(spark, height):
    made = made_up_conversations()
    rows = [(c, k or None, role or None, text or None, "clash") for c, turns in made.items() for k, (role, text) in enumerate(turns)] + [(None, 1, "user", "no id", "")]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(c,) for c, turns in made.items() if not turns], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), silent, height=height).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(made)


def test_many_conversations_that_end_alike(spark):
    rows = spark.range(5000).selectExpr("id * 3 as conv_id", "1 as turn", "'user' as role", "'same' as text")
    ids = ",".join(str(3 * k) for k in range(5000))
    root, same = sorted(map(tuple, prefix_trie(rows).collect()), key=lambda r: r[1])
    assert root == (0, 0, None, 5000, 1, 1, 4999 * 4, sha256().hexdigest())
    assert same == (0, 1, 0, 5000, 0, 1, 4999 * 4, sha256(ids.encode()).hexdigest())


def test_conversations_without_turns_and_empty_tables(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    assert [r[:7] for r in prefix_trie(empty, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()] == [(5, 0, None, 2, 0, 1, 0)]
