"""A trie of conversations: which openings they share, and what sharing them would save.

A node is a sequence of first turns that some conversation has.  Every turn
gets an id, and ids stand in columns by position, eight to a block, so that one
SQL ROLLUP counts the conversations under every prefix.  Longer conversations
go on in further blocks, which are grouped under the node where the block
before ended.

Sums over subtrees need no walk over the trie.  The conversation with the
smallest number among a node's members owns the node; from its first own node
on, it owns all nodes down to its last turn.  Thus the tokens repeated below a
node are those that its members hold before their own parts, a plain sum over
members, which a second ROLLUP takes together with the number of leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.ordering import numbered, stored

#: Turns that stand in columns of one row.
WIDTH = 8
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBERS = sha256(b"").hexdigest()

#: Nodes below each block's start: the start itself (no turn), then one turn more at a time.
ROLLED_UP = """
SELECT start, block, words_before, array_compact(array({turns})) AS path, {width} - bit_count(grouping_id()) AS length, {sums}
FROM {{blocks}}
GROUP BY start, block, words_before, ROLLUP ({turns})
"""


def _joined(ids: Column, turns: Column) -> Column:
    """The id of the node that ``turns`` lead to from node ``ids``."""
    return F.aggregate(turns, F.struct(ids["a"].alias("a"), ids["b"].alias("b")), lambda node, turn: F.struct(
        node["a"].bitwiseXOR(turn["a"]).alias("a"), node["b"].bitwiseXOR(turn["b"]).alias("b")))


def _prefixes(blocks: DataFrame, sums: str, width: int) -> DataFrame:
    """One row per node with ``sums`` over its members."""
    turns = ", ".join(f"turn_{i}" for i in range(width))
    found = blocks.sparkSession.sql(ROLLED_UP.format(turns=turns, width=width, sums=sums), blocks=blocks)
    # A conversation that ended leaves nulls in later columns; later blocks start at a node that is known already.
    found = found.filter((F.size("path") == F.col("length")) & ((F.col("length") > 0) | (F.col("block") == 0)))
    before = F.slice("path", 1, F.greatest(F.col("length") - 1, F.lit(0)))
    return found.withColumns({
        "node": _joined(F.col("start"), F.col("path")),
        "parent": F.when((F.col("block") > 0) | (F.col("length") > 0), _joined(F.col("start"), before)),
        "depth": (F.col("block") * width + F.col("length")).cast("bigint"),
        "words_above": F.col("words_before") + F.aggregate(before, F.lit(0).cast("bigint"), lambda n, turn: n + turn["words"]),
    }).drop("start", "block", "words_before", "path", "length")


def _digests(ends: DataFrame) -> DataFrame:
    """Per node, the digest of the numbers of conversations that end there.

    Numbers are joined in ranges of up to 1,024, then ranges are hashed one by
    one in order, so no task holds all conversations of a node.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", 10).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == open_node:
                    state.update(b",")
                else:
                    if state:
                        done.append((*open_node, state.hexdigest()))
                    open_node, state = (a, b), sha256()
                state.update(ids.encode())
            yield _rows(done)
        if state:
            yield _rows([(*open_node, state.hexdigest())])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        a, b, text = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                          ["a", "b", "ends_sha256"])

    return (ranges.repartition("node").sortWithinPartitions("node", "range").select("node.a", "node.b", "ids")
            .mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored.  Turns are ordered by ``turn``, nulls first, and those of equal
    number by their ids; repeated rows are turns of their own.  A null role or
    text counts as empty.  Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name more by ``conv_id``, which have no turns.  Two
    turns are the same if role and text are; 128 bits of hashes decide.
    Tables are written below ``folder``.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` of
    the subtree, and ``ends_sha256`` over members that have no further turn.
    Without conversations there are no nodes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    # Ids depend on positions, so that a prefix is known by combining them in any order.
    said = stored(numbered(said, "conv_id", ["conv_id", "turn", "a", "b"], f"{folder}/placed").withColumns(
        {c: F.xxhash64("slot", c) for c in ("a", "b")}), f"{folder}/turns")

    pairs = F.struct(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    ends = said.groupBy("conv_id").agg(pairs.alias("node"), F.sum("words").alias("all_words"))
    blocks = said.groupBy("conv_id", F.expr(f"slot div {width}").alias("block")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"),
        *[F.max(F.when(F.col("slot") % width == i, F.struct("a", "b", "words"))).alias(f"turn_{i}") for i in range(width)])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    blocks = blocks.select(
        "conv_id", "block", *[f"turn_{i}" for i in range(width)], F.coalesce(F.sum("words").over(earlier), none).alias("words_before"),
        F.struct(*[F.coalesce(F.bit_xor(c).over(earlier), none).alias(c) for c in ("a", "b")]).alias("start"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter(
            "conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        root = F.struct(none.alias("a"), none.alias("b"))
        ends = ends.unionByName(silent.select("conv_id", root.alias("node"), none.alias("all_words")))
        blocks = blocks.unionByName(silent.select("conv_id", none.alias("block"), none.alias("words_before"),
                                                  root.alias("start")), allowMissingColumns=True)
    blocks, ends = stored(blocks, f"{folder}/blocks"), stored(ends, f"{folder}/ends")

    nodes = stored(_prefixes(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs", width), f"{folder}/nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    owners = nodes.groupBy("conv_id").agg(F.min_by("words_above", "depth").alias("repeated"),
                                          F.max((F.col("n_children") == 0).cast("bigint")).alias("leaf"))
    shares = ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("repeated", "all_words").alias("repeated"), F.coalesce("leaf", none).alias("leaf"))
    subtrees = _prefixes(blocks.join(shares, "conv_id"),
                         "sum(repeated) - min_by(repeated, conv_id) AS repeated, sum(leaf) AS n_leaves", width)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtrees.select("node", "repeated", "n_leaves"), "node").join(_digests(ends), "node", "left")
            .join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("repeated") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))
