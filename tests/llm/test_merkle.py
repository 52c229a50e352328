from hashlib import sha256

import pytest

from tidepool.llm import merkle
from tidepool.session import run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, root string, slot int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes, paths):
    """Plain reduction of (digest, members) nodes; adds each member's siblings to ``paths``."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for k, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((h("".join(d for d, _ in run)), [m for _, ms in run for m in ms]))
        nodes = above
    return nodes[0]


def plain_manifest(rows):
    paths, subroots, trees = {i: [] for i in range(len(rows))}, {}, []
    leaves = [leaf(*r[:5]) for r in rows]
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == source),
                     key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i]))
        trees.append(grow([(leaves[i], [i]) for i in own], paths))
        subroots |= dict.fromkeys(own, trees[-1][0])
    root = grow(trees, paths)[0]
    for i, r in enumerate(rows):
        folded = leaf(*r[:4], r[5])
        for before, after in paths[i]:
            folded = h(before + folded + after)
        yield (r[0], leaves[i], subroots[i], root, h("".join(a + b for a, b in paths[i])), folded, folded == root)


def made_up_rows():
    sizes = {None: 4, "a": 1, "b": 30, "é": 2, "": 10, "hot": 200}
    rows = [(i * 7 - 50, s, None if i % 5 == 0 else "en", i, f"line {i}\nmore", f"line {i}\nmore" if i % 3 else f"line {i}more", "x", 1)
            for s, n in sizes.items() for i in range(n)]
    odd = [(None, "b", None, None, None, None, "x", 1), (3, "b", "en", 0, "", "", "x", 1), (2**60 + 1, "b", "en", 9, "z" * 200_000, "z" * 200_000, "x", 1)]
    return rows + odd + odd[1:2]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, height):
    rows = made_up_rows() if height > 1 else made_up_rows()[:60]
    found = merkle.document_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), run_dir(spark, "proofs"), height)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_manifest(rows), key=repr)


def test_one_row_and_none(spark):
    rows = [(1, "a", "en", 1, "x", "y", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, merkle.document_proofs(docs, run_dir(spark, "proofs")).collect())) == list(plain_manifest(rows))
    assert merkle.document_proofs(docs.limit(0), run_dir(spark, "proofs")).count() == 0
