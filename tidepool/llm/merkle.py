"""A manifest that proves each row's place in a dataset with a few hundred bytes.

Every row is a leaf of a hash tree: one subtree per group of rows (a source,
for example), one tree over all groups.  A proof lists a leaf's siblings up to
the root; whoever holds a row, its proof and the root can tell whether the row
is the one that was published.

Trees are reduced in blocks of consecutive nodes.  Blocks are small tables of
digests, so the tree grows upwards in a few steps, whatever its size.  Then
proofs grow downwards: the nodes of a block meet the siblings outside of it in
one cogrouped task, which finishes the reduction, joins both parts of the
proofs and folds them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.ordering import numbered, stored
from tidepool.operators.positions import with_position

#: Nodes that share a parent.
FAN = 3
#: Levels that one task reduces, from up to 2,187 nodes.
LEVELS = 7

NODE = "tree string, slot bigint, digest string"
PATH = "before array<string>, after array<string>, subroot string, root string"


def field(column: Column) -> Column:
    """A value as its UTF-8 length, a colon and its text; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the given columns' values, as lowercase hex."""
    return F.sha2(F.concat(*[field(F.col(c)) for c in columns]), 256)


def join_digests(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(digests: list[str], block: int, height: int) -> list[list[str]]:
    """The levels of one block from its nodes upwards.

    A block that holds its whole tree stops at one node; any other goes up
    ``height`` levels, so that its top stands beside the tops of its neighbours.
    """
    levels = [digests]
    whole_tree = block == 0 and len(digests) < FAN ** height
    while len(levels[-1]) > 1 if whole_tree else len(levels) <= height:
        last = levels[-1]
        levels.append([join_digests("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """Per level, the joined digests that stand before and after node ``i``'s branch under the same parent."""
    before, after = [], []
    for level in levels[:-1]:
        start = i - i % FAN
        before.append("".join(level[start:i]))
        after.append("".join(level[i + 1:start + FAN]))
        i //= FAN
    return before, after


def fold(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a leaf digest and its siblings lead to."""
    for left, right in zip(before, after, strict=True):
        digest = join_digests(left + digest + right)
    return digest


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"slot div {FAN ** height}"))


def _levels_above(nodes: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """Tables of block tops, each over the one before, until every tree has a single node."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        last = reduce_block(rows.sort_values("slot")["digest"].tolist(), key[1], height)[-1]
        return pd.DataFrame({"tree": [key[0]], "slot": [key[1]], "digest": last})

    found = []
    while not found or not found[-1].filter("slot > 0").isEmpty():
        below = found[-1] if found else nodes.select("tree", "slot", "digest")
        tops = _in_blocks(below, height).groupBy("tree", "block").applyInPandas(top, NODE)
        found.append(stored(tops, f"{folder}/{len(found)}"))
    return found


def _paths_below(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Siblings of every node up to the root, from those of the block tops above."""
    def join(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("slot"), above.iloc[0]
        levels = reduce_block(rows["digest"].tolist(), key[1], height)
        found = [siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "slot": rows["slot"],
                             "before": [[*b, *top["before"]] for b, _ in found],
                             "after": [[*a, *top["after"]] for _, a in found],
                             "subroot": top["subroot"], "root": top["root"]})

    return _in_blocks(nodes.select("tree", "slot", "digest"), height).groupBy("tree", "block").cogroup(
        outer.groupBy("tree", "slot")).applyInPandas(join, f"tree string, slot bigint, {PATH}")


def _verified_leaves(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Every leaf's proof, and the root that the received row leads to."""
    def finish(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("slot"), above.iloc[0]
        levels = reduce_block(rows["digest"].tolist(), key[1], height)
        found = [siblings(levels, i) for i in range(len(rows))]
        before = [[*b, *top["before"]] for b, _ in found]
        after = [[*a, *top["after"]] for _, a in found]
        folded = [fold(*x) for x in zip(rows["received"], before, after, strict=True)]
        return pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "before": before, "after": after,
                             "subroot": top["subroot"], "root": top["root"], "folded_root": folded})

    return _in_blocks(leaves, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "slot")).applyInPandas(
        finish, f"id string, leaf string, {PATH}, folded_root string")


def manifest(rows: DataFrame, folder: str, columns: Sequence[str], group: str, order: str,
             received: Mapping[str, str] | None = None, height: int = LEVELS) -> DataFrame:
    """Prove every row, and check the values that a reader received against the proofs.

    ``columns`` enter a row's digest; other columns are ignored.  ``group``
    names the column with one subtree per value, null first, and ``order`` the
    one that orders its leaves, nulls first.  Rows that are equal there are
    ordered by digest, and repeated rows are leaves of their own.  ``received``
    maps some of ``columns`` to the columns that hold what a reader got; without
    it rows are checked against themselves.  One task reduces ``height`` levels.
    Tables are written below ``folder``.

    Returns ``order``'s column and ``leaf``, ``before`` and ``after`` (siblings
    on both sides by level, from the leaf to the root), ``subroot``, ``root``,
    ``folded_root`` and ``verified``.  An empty table has no root and no rows.
    """
    read = [(received or {}).get(c, c) for c in columns]
    leaves = stored(rows.select(
        F.col(group).alias("source"), F.col(order).alias("position"), row_digest(columns).alias("digest"),
        row_digest(read).alias("received")), f"{folder}/leaves")
    leaves = numbered(leaves.select("*", field(F.col("source")).alias("tree"), F.col("position").cast("string").alias("id")),
                      "tree", ["source", "position", "digest"], f"{folder}/placed")
    groups = with_position(leaves.groupBy("tree").agg(F.min("place").alias("first")), [], ["first"],
                           F.shiftright("first", 33), "rank")

    subtrees = _levels_above(leaves, height, f"{folder}/subtrees")
    subroots = stored(subtrees[-1].join(groups, "tree").select(
        F.lit("").alias("tree"), (F.col("rank") - 1).alias("slot"), "digest", F.col("tree").alias("name")), f"{folder}/subroots")
    tops = _levels_above(subroots, height, f"{folder}/tops")

    none = F.array().cast("array<string>")
    outer = tops[-1].select("tree", "slot", none.alias("before"), none.alias("after"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in [*tops[-2::-1], subroots]:
        outer = _paths_below(nodes, outer, height)
    outer = outer.drop("tree", "subroot").join(subroots.drop("tree"), "slot").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("slot"), "before", "after", F.col("digest").alias("subroot"), "root")
    for nodes in subtrees[-2::-1]:
        outer = _paths_below(nodes, outer, height)

    return _verified_leaves(leaves, stored(outer, f"{folder}/outer"), height).select(
        F.col("id").cast(rows.schema[order].dataType).alias(order), "leaf", "before", "after", "subroot", "root",
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest() -> Column:
    """SHA-256 of all siblings of a manifest row, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), ""), 256)


def document_proofs(docs: DataFrame, folder: str, height: int = LEVELS) -> DataFrame:
    """Prove all documents and check ``received_text``, what a reader got as each one's text."""
    return manifest(docs, folder, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id",
                    {"text": "received_text"}, height).select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", "verified")
