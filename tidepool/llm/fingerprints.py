"""Similarity digests of texts from their least probable byte windows.

Each window of 16 bytes has a collision entropy: few equal bytes mean much
information.  How often each entropy level occurs in the corpus makes a ranking
from rare to common.  Within every neighbourhood the rarest window is a feature
of the text; features fill a chain of Bloom filters, a new one whenever one is
full.  Texts that share passages share features, wherever the passages stand,
and so share bits.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.text import mix, pieces

WINDOW, RADIUS = 16, 8
LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
#: Windows with this many pairs of equal bytes say little ("......", "ha ha ha") and rank last.
DULL = 28
#: Shorter texts have every run of four bytes as a feature.
SHORT = 64
FILTER_BYTES, FEATURES, BITS = 256, 128, 5
#: Share of overlapping bits beyond chance that counts as none.
NOISE = 0.1


def _padded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with zeros after each one, so that no window or neighbourhood reaches into the next."""
    pad, sizes = WINDOW + RADIUS + 1, np.diff(bounds)
    starts = bounds[:-1] + pad * np.arange(len(sizes)) + pad
    out = np.zeros(len(data) + pad * (len(sizes) + 2), np.uint8)
    out[np.arange(len(data)) + np.repeat(starts - bounds[:-1], sizes)] = data
    return out, starts, sizes


def _equal_pairs(data: np.ndarray) -> np.ndarray:
    """Pairs of equal bytes in the window at each place but the last ones."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    first = sum(int((data[lag:WINDOW] == data[:WINDOW - lag]).sum()) for lag in range(1, WINDOW))
    steps = behind[WINDOW:].astype(np.int32) - ahead[:-WINDOW]
    return np.concatenate(([first], first + np.cumsum(steps)))


def _inside(starts: np.ndarray, sizes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Places where a window lies in one text; a text shorter than a window has one, at its start."""
    change = np.zeros(length + 1, np.int32)
    full = sizes > 0
    np.add.at(change, starts[full], 1)
    np.add.at(change, (starts + np.maximum(sizes - width, 0) + 1)[full], -1)
    return np.cumsum(change[:-1]) > 0


def level_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many windows of the whole corpus have each number of equal pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, data, bounds in pieces(batch.column(0), lower=False):
                padded, starts, sizes = _padded(data, bounds)
                pairs = _equal_pairs(padded)
                total += np.bincount(pairs[_inside(starts, sizes, WINDOW, len(pairs))], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": total})

    rows = (texts.select(F.col(text_col).cast("string")).mapInArrow(run, "level bigint, n bigint")
            .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(LEVELS, np.int64)
    for r in rows:
        counts[r.level] = r.n
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level, rarest first; dull levels follow all others."""
    levels = np.arange(LEVELS)
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((levels, counts, levels >= DULL))] = levels
    return ranks


def digests(column: pa.Array, ranks: np.ndarray) -> Iterator[str]:
    """The fingerprint of each text: its Bloom filters, in base64; an empty text has an empty one."""
    for _, data, bounds in pieces(column, lower=False):
        padded, starts, sizes = _padded(data, bounds)
        pairs = _equal_pairs(padded)
        hashes, width, factor = padded.astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
        while width < WINDOW:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
            if width == 4:
                short = hashes
        hashes = mix(hashes)
        key = (ranks[pairs].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
        key[~_inside(starts, sizes, WINDOW, len(key))] = np.uint64(2**64 - 1)
        least = key
        for step in (1, 2, 4, 8):
            least = np.minimum(least[:-step], least[step:])
        around = np.minimum(least[:-1], least[1:])
        middle = key[RADIUS:RADIUS + len(around)]
        chosen = np.flatnonzero((middle == around) & (middle != np.uint64(2**64 - 1))) + RADIUS
        row = np.searchsorted(starts, chosen, "right") - 1
        chosen, row = chosen[sizes[row] >= SHORT], row[sizes[row] >= SHORT]
        few = np.flatnonzero(_inside(starts, np.where(sizes < SHORT, sizes, 0), 4, len(short)))
        features = np.concatenate((hashes[chosen], mix(short[few])))
        row = np.concatenate((row, np.searchsorted(starts, few, "right") - 1))

        order = np.lexsort((np.arange(len(row)), features, row))
        again = np.zeros(len(row), bool)
        again[order[1:]] = (np.diff(row[order]) == 0) & (features[order[1:]] == features[order[:-1]])
        order = np.flatnonzero(~again)
        order = order[np.argsort(row[order], kind="stable")]
        row, features = row[order], features[order]
        counts = np.bincount(row, minlength=len(sizes))
        filters = -(-counts // FEATURES)
        first = np.concatenate(([0], np.cumsum(filters)))
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        target = (first[row] + place // FEATURES) * FILTER_BYTES * 8
        bits = np.zeros(first[-1] * FILTER_BYTES * 8, bool)
        for i in range(BITS):
            bits[target + ((features >> np.uint64(11 * i)) & np.uint64(2047)).astype(np.int64)] = True
        packed = np.packbits(bits).tobytes()
        for a, b in zip(first[:-1] * FILTER_BYTES, first[1:] * FILTER_BYTES, strict=True):
            yield base64.b64encode(packed[a:b]).decode()


def likeness(one: str, other: str) -> float:
    """Normalised bit overlap of two fingerprints, from 0 to 1.

    Each filter of the shorter chain is held against its best match in the
    other.  Two empty texts are alike, an empty and another one are not.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BYTES) for x in (one, other))
    ones_a, ones_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    common = np.stack([np.bitwise_count(x & b).sum(1, dtype=np.int64) for x in a])
    chance = np.outer(ones_a, ones_b) / (8 * FILTER_BYTES)
    most = np.minimum.outer(ones_a, ones_b)
    share = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    share = np.clip((share - NOISE) / (1 - NOISE), 0, 1)
    ways = [(share.max(1) * ones_a).sum() / ones_a.sum(), (share.max(0) * ones_b).sum() / ones_b.sum()]
    return float(ways[0] if len(a) < len(b) else ways[1] if len(b) < len(a) else sum(ways) / 2)


def fingerprint(text: str | Column, ranks: np.ndarray) -> Column:
    """Fingerprints of a text column; null counts as empty."""
    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(digests(column, ranks), pa.string())

    return run(text)


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness of two columns of fingerprints; null if either is null."""
    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y)
                         for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    return run(one, other)


def compare_versions(versions: DataFrame, part: str, order: Sequence[str | Column]) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they and the next text are.

    ``versions`` has ``text`` and ``edited_text``, which are not returned; null
    counts as empty.  The next text is the one that follows in ``order`` within
    ``part``; the last one has no likeness to it.  All rows of a part must lie
    in one partition, as they do after a window over it, so that one pass over
    sorted rows is enough.  Columns of the same names as new ones are replaced.
    """
    ranks = rarity_ranks(level_counts(versions))
    added = {"fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    rows = versions.drop(*added).withColumns({
        "n_chars": F.length(F.coalesce("text", F.lit(""))).cast("bigint"),
        "edited_sha256": F.sha2(F.coalesce("edited_text", F.lit("")), 256)}).sortWithinPartitions(part, *order)
    kept = [c for c in rows.columns if c not in ("text", "edited_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(batch: pa.RecordBatch, following: list[float | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(following, pa.float64())], [*kept, *added])

        waiting, last = None, None  # a batch's last row waits for the text after it
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                made, edited = (list(digests(batch.column(c), ranks)) for c in ("text", "edited_text"))
                parts = batch.column(part).to_pylist()
                if waiting:
                    yield finished(waiting, [likeness(last[1], made[0]) if last[0] == parts[0] else None])
                out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(made), pa.array(edited), pa.array(
                    [likeness(a, b) for a, b in zip(made, edited, strict=True)], pa.float64())], [*kept, *list(added)[:3]])
                yield finished(out.slice(0, len(out) - 1), [
                    likeness(made[i], made[i + 1]) if parts[i] == parts[i + 1] else None for i in range(len(out) - 1)])
                waiting, last = out.slice(len(out) - 1), (parts[-1], made[-1])
        if waiting:
            yield finished(waiting, [None])

    fields = ", ".join(f"{c} {'double' if t == pa.float64() else 'string'}" for c, t in added.items())
    return rows.mapInArrow(run, T.StructType([*rows.select(*kept).schema, *T.StructType.fromDDL(fields)]))
