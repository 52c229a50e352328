import os
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tidepool.llm.prefix_trie import prefix_trie
from tidepool.session import run_dir

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(rows, silent=()):
    """Every node by walking all prefixes of all conversations."""
    said = defaultdict(list, {c: [] for c in silent if c is not None})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [x[2:] for x in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    children, own = defaultdict(int), {}
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
        own[node] = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += own[node]
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
               leaves[node], saved[node], sha256(ends.encode()).hexdigest())


def check(spark, rows, silent=(), **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    if silent:
        options["conversations"] = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    found = prefix_trie(turns, run_dir(spark, "trie"), **options)
    assert sorted(map(tuple, found.collect())) == sorted(plain_trie(rows, silent))


# Made-up turns, short enough that conversations share openings.
SAYS = ["hello there", "hello  there", "", "what\tis it?", "a b c d"]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_nodes_equal_a_plain_walk(spark, width):
    rows = [(c * 700 - 900, t, "user" if t % 2 else None, SAYS[c // 3 ** t % 3], "x", 0)
            for c in range(40) for t in range(c % 7)]
    check(spark, rows, [5, -900, 7, None], width=width)


def test_odd_conversations(spark):
    rows = [(1, None, None, None, "", 0), (1, 3, "user", "x y", "", 0), (1, 4, "user", "x y", "", 0), (2, None, "", "", "", 0),
            (None, 1, "user", "of nobody", "", 0), (3, 1, "user", "long " * 50_000, "", 0), (4, 7, "user", "long " * 50_000, "", 0)]
    rows += [(9, i, "user", "same", "", 0) for i in range(100)] + [(8, i, "user", "same", "", 0) for i in range(61)]
    rows += [(c, 1, "user", "x", "", 0) for c in range(100, 2500)]
    check(spark, rows)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turns, run_dir(spark, "trie")).count() == 0
    alone = prefix_trie(turns, run_dir(spark, "trie"), spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]


def test_stored_conversations(spark, sf001):
    turns = spark.read.parquet(os.path.join(sf001, "conversations.parquet"))
    rows = [(r.conv_id, r.turn, r.role, r.text, "", 0) for r in turns.collect()]
    check(spark, rows)
