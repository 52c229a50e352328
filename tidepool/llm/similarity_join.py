"""All pairs of documents whose sets of five-word shingles are at least 0.8 alike.

Texts with equal words are one text with a number of copies.  MinHash bands
propose groups of texts.  Inside a group MinHash values are compared a few at a
time, and a pair is dropped as soon as the chance that it reaches the threshold,
given the matches so far, is below a tolerance.  Texts that stay connected are
gathered once with their shingles and every pair among them is verified exactly.
Large groups are cut into blocks, and blocks meet pairwise, so no task holds a
whole group; links are counted where they are found and never listed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.text import mix, pieces, runs, shingles, text_bytes
from tidepool.session import read_table, run_dir

THRESHOLD, TOLERANCE = 0.8, 1e-4
BANDS, ROWS, STEP = 24, 6, 16
#: Texts of a block, when hashes are compared and when shingles are.
BLOCK, SHINGLE_BLOCK = 4096, 512
#: Row keys that are broadcast, at most: about 100 MB.
BROADCAST_KEYS = 4_000_000

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_ADDED = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64)


#: Scripts whose words are not set apart: each character counts as a word.
NO_BLANKS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


@functools.cache
def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After each step, the matches below which a pair is dropped.

    The likeness has a uniform prior.  One byte of a MinHash value is compared,
    which also matches by chance once in 256.
    """
    grid = np.linspace(0, 1, 2001)
    match = grid + (1 - grid) / 256
    least = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(match) + (n - m) * np.log(np.maximum(1 - match, 1e-300))
            chance = np.exp(log - log.max())
            if chance[grid >= threshold].sum() >= tolerance * chance.sum():
                break
        least.append(m)
    return tuple(least)


def separated(texts: pa.Array) -> pa.Array:
    """Texts with blanks around characters of scripts without blanks, and in place of dashes, quotes and other marks.

    All these have three bytes or more in UTF-8; the rest of a text stays as it is.
    """
    data, _ = text_bytes(texts)
    if not (data >= 0xE0).any():
        return texts
    texts = pc.replace_substring_regex(texts, NO_BLANKS, r" \1 ")
    return pc.replace_substring_regex(texts, r"[^\x00-\x{7FF}\pL\pM\pN]+", " ")


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of (row key, id, text): both keys with the text's key, MinHash bytes and band keys (null without words)."""
    names = ["row_key", "id", "text_key", "hashes", "bands"]
    for batch in batches:
        for row, data, bounds in pieces(separated(batch.column(2))):
            _, words, share = runs(data, bounds)
            grams, ends = shingles(words, share)
            full, empty = np.flatnonzero(np.diff(ends)), np.flatnonzero(np.diff(ends) == 0)
            if len(empty):
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(empty + row)) for c in batch.columns[:2]), *(
                    pa.nulls(len(empty), t) for t in (pa.int64(), pa.binary(), pa.list_(pa.int64())))], names)
            if not len(full):
                continue
            least = np.stack([np.minimum.reduceat(grams * a + b, ends[full]) for a, b in zip(_FACTORS, _ADDED, strict=True)], axis=1)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + least[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
            place = np.arange(len(words)) - np.repeat(share[:-1], np.diff(share))
            keys = np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), share[full])
            yield pa.RecordBatch.from_arrays([
                *(c.take(pa.array(full + row)) for c in batch.columns[:2]), pa.array(keys.view(np.int64)),
                pa.array([x.tobytes() for x in (least & np.uint64(255)).astype(np.uint8)], pa.binary()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))], names)


def in_blocks(members: DataFrame, size: int) -> DataFrame:
    """Copy members to cells so that every two of a group meet in one: adds ``cell`` and ``block``.

    Each member has the size ``n`` of its group.  A group of up to ``size``
    members is a single cell; cell (i, j) of a larger one holds its blocks i and j.
    """
    return (members.withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.least("block", "_other") * F.col("blocks") + F.greatest("block", "_other"))
            .drop("_other", "blocks", "n"))


def by_group(members: DataFrame, group: str, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on the rows of each (group, cell): rows come as lists of columns, results leave as rows.

    Groups are read one after another from sorted partitions, which costs far
    less than a call from Spark for each of very many small groups.
    """
    names = [c for c in members.columns if c not in (group, "cell")]
    kinds = [p.split()[0] for p in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, out = None, [], []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for row in zip(*columns, strict=True):
                if row[:2] != key:
                    if len(held) > 1:
                        out += work(*zip(*held, strict=True))
                    key, held = row[:2], []
                held.append(row[2:])
                if len(out) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], kinds)
                    out = []
        if len(held) > 1:
            out += work(*zip(*held, strict=True))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], kinds)

    return (members.select(group, "cell", *names).repartition(group, "cell").sortWithinPartitions(group, "cell")
            .mapInArrow(run, schema))


def _connected(n: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Components of 0..n-1; ``partners`` says which of the given others an element is linked to.

    Elements that are connected already are not compared again.
    """
    label = np.arange(n)
    for i in range(n - 1):
        others = np.flatnonzero(label != label[i])
        others = others[others > i]
        if len(others):
            for old in np.unique(label[others[partners(i, others)]]):
                label[label == old] = label[i]
    return label


def prune(keys: tuple, hashes: tuple, blocks: tuple) -> list[tuple[int, int]]:
    """Links (text, root) among texts of a bucket that may reach the threshold."""
    table = np.frombuffer(b"".join(hashes), np.uint8).reshape(len(keys), -1)

    def partners(i: int, others: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
        for step, least in enumerate(fewest_matches()):
            part = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (table[others[alive], part] == table[i, part]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
            if not len(alive):
                break
        return alive

    return _to_roots(keys, _connected(len(keys), partners))


def _to_roots(keys: tuple, label: np.ndarray) -> list[tuple[int, int]]:
    roots: dict[int, int] = {}
    for key, own in zip(keys, label.tolist(), strict=True):
        roots[own] = min(key, roots.get(own, key))
    return [(key, roots[own]) for key, own in zip(keys, label.tolist(), strict=True) if key != roots[own]]


def verify(keys: tuple, copies: tuple, grams: tuple, blocks: tuple) -> list[tuple[int, int, int]]:
    """Exact links among texts with their shingles: (text, root, number of linked documents)."""
    sets = [np.frombuffer(g, np.uint32) for g in grams]
    sizes = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at) > 1
    number = np.cumsum(shared) - 1
    at, owner = number[at[shared[at]]], owner[shared[at]]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 4_000_000 // len(sets))
    for first in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(at, (first, first + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], at[low:high] - first] = 1
        common += part @ part.T
    linked = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    label = _connected(len(sets), lambda i, others: np.flatnonzero(linked[i, others]))
    block = np.array(blocks)
    counted = linked & (block[:, None] != block) if len(set(blocks)) > 1 else linked
    links = counted @ np.array(copies, np.int64)
    roots = dict(_to_roots(keys, label))
    return [(k, roots.get(k, k), int(n)) for k, n in zip(keys, links, strict=True) if n or k in roots]


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node connected to it, for every node of ``edges`` (``a``, ``b``).

    In each round a link's lower end moves to that end's own least neighbour,
    and a node links all its lower neighbours to the least of them.  The rounds
    end when nothing moves: then every link leads to a root.  Each round is a
    table in ``folder``.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    lower = Window.partitionBy("a")
    for turn in range(60):
        met = links.withColumn("m", F.min("b").over(lower))
        links = met.select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b"), F.lit(False).alias("moved")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b"), F.lit(True).alias("moved"))))).filter("a <> b")
        links.groupBy("a", "b").agg(F.max("moved").alias("moved")).write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        jumped = links.join(least.withColumnRenamed("a", "b"), "b", "left")
        if not jumped.filter("moved or m is not null").take(1):
            break
        links = jumped.select("a", F.coalesce("m", "b").alias("b"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in pieces(separated(batch.column(batch.num_columns - 1))):
            _, words, share = runs(data, bounds)
            grams, ends = shingles(words, share)
            sets = [np.unique((grams[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            kept = batch.slice(row, len(sets))
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(sets, pa.binary())], ["part", "n", "text_key", "copies", "grams"])


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.xxhash64(id_col, text_col)


def similar_documents(docs: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: ``row_key``, ``id_col``, ``class_id`` and ``links``.

    ``class_id`` is the least id among the documents that links connect; a
    document without links has its own.  ``links`` counts the other documents at
    0.8 or more, equal ones included.  Words are runs of letters and digits, in
    lower case, and single characters in scripts without blanks; a text of fewer than five has one shingle.  A text without words
    (null, empty, only marks) is alone.  Repeated rows are documents of their
    own.  ``folder`` is a new shared folder for tables in between.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = docs.select(row_key(id_col).alias("row_key"), F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    signed = stored(keyed.mapInArrow(signatures, f"row_key bigint, id {dict(keyed.dtypes)['id']}, text_key bigint, "
                                                 "hashes binary, bands array<bigint>"), "signatures")
    texts = stored(signed.filter("text_key is not null").groupBy("text_key").agg(
        F.min("row_key").alias("row_key"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("hashes").alias("hashes"), F.any_value("bands").alias("bands")), "texts")

    # Buckets with the same texts are looked at once.
    banded = texts.select("text_key", F.explode("bands").alias("bucket"))
    buckets = stored(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("texts"))
                     .filter("n > 1").groupBy("n", "texts").agg(F.min("bucket").alias("bucket")), "buckets")
    members = banded.join(buckets.select("bucket", "n"), "bucket").join(texts.select("text_key", "hashes"), "text_key")
    near = by_group(in_blocks(members, BLOCK), "bucket", prune, "a bigint, b bigint")
    parts = stored(components(near, f"{folder}/near").withColumnsRenamed({"node": "text_key", "root": "part"}), "parts")

    wanted = stored(parts.join(parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "part")
                    .join(texts.select("text_key", "row_key", "copies"), "text_key"), "wanted")
    sources = keyed.select("row_key", "text")
    if wanted.count() <= BROADCAST_KEYS:  # then other texts are not shuffled; beyond that, all of them are
        sources = sources.join(F.broadcast(wanted.select("row_key")), "row_key", "left_semi")
    sets = (sources.join(wanted, "row_key").dropDuplicates(["text_key"])
            .select("part", "n", "text_key", "copies", "text")
            .mapInArrow(_shingle_sets, "part bigint, n bigint, text_key bigint, copies bigint, grams binary"))
    links = stored(by_group(in_blocks(sets, SHINGLE_BLOCK), "part", verify, "text_key bigint, root bigint, links bigint"), "links")
    classes = components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")), f"{folder}/exact")

    linked = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    rooted = stored(texts.select("text_key", "id", "copies").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                    .join(linked, "text_key", "left")
                    .select("text_key", F.coalesce("root", "text_key").alias("root"), "id",
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "rooted")
    found = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("text_key", "class_id", "links")
    return (signed.select("row_key", "id", "text_key").join(found, "text_key", "left")
            .select("row_key", F.col("id").alias(id_col), F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))


def one_of_each(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id, and of equal rows one."""
    found = similar_documents(docs, folder)
    dropped = found.filter(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("row_key").alias("_dropped"))
    kept = docs.join(dropped, row_key() == F.col("_dropped"), "left_anti")
    again = found.groupBy("row_key").agg(F.count(F.lit(1)).alias("n"), F.max("links").alias("l")).filter("n > 1 and l > 0").select("row_key")
    again.write.parquet(f"{folder}/repeated")
    again = docs.sparkSession.read.parquet(f"{folder}/repeated").select(F.col("row_key").alias("_again"))
    return kept.join(again, row_key() == F.col("_again"), "left_anti").unionByName(
        kept.join(again, row_key() == F.col("_again"), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document and its number of links."""
    return similar_documents(read_table(spark, base, "documents"), run_dir(spark, "similar")).drop("row_key")
