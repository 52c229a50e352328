"""Text quality from word vectors: random indexing, pooling and a small network.

Every word has a fixed random index vector.  A word's own vector is the sum of
its neighbours' index vectors over the whole corpus, so that words used alike
point the same way.  Words share 2,048 numbered places by hash; runs of
symbols, words in capitals and repeated words have places of their own.  A
document is the mean and spread of its words' vectors.  A two-layer network
turns that into a probability, and a temperature fitted on rows it has not seen
keeps the probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labels import held_out, labelled_sample
from tidepool.llm.text import pieces, row_sums, runs
from tidepool.session import read_table

PLACES, DIMENSIONS = 2048, 32
SYMBOLS, CAPITALS, AGAIN = 0, 256, PLACES - 1
SAMPLE_ROWS = 20_000
THRESHOLD = 0.7


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word or run of symbols, and each row's share of them."""
    starts, hashes, share = runs(data, bounds, symbols=True)
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)] if len(data) else starts
    letter = (first >= 128) | ((first | 32) >= 97) & ((first | 32) <= 122) | (first >= 48) & (first <= 57) | (first == 95)
    capitals = (first >= 65) & (first <= 90) & (second >= 65) & (second <= 90)
    place = (hashes % np.uint64(PLACES - 513)).astype(np.int64) + 512
    place = np.where(capitals, CAPITALS + (hashes % np.uint64(256)).astype(np.int64), place)
    place = np.where(letter, place, SYMBOLS + (hashes % np.uint64(256)).astype(np.int64))
    same = np.zeros(len(place), bool)
    for back in (1, 2):
        same[back:] |= hashes[back:] == hashes[:-back]
    return np.where(same & letter, AGAIN, place), share


def index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same in every process."""
    return np.random.default_rng(7).choice([-1.0, 0, 0, 0, 1], (PLACES, DIMENSIONS))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all places from the whole corpus: unit length, or zero where a place has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(PLACES * PLACES, np.int64), [], 0
        for batch in batches:
            for _, data, bounds in pieces(batch.column(0), lower=False):
                place, share = word_places(data, bounds)
                row = np.repeat(np.arange(len(share) - 1), np.diff(share))
                for apart in (1, 2):
                    near = row[apart:] == row[:-apart]
                    waiting.append((place[:-apart] * PLACES + place[apart:])[near])
                    size += len(waiting[-1])
                if size > 4_000_000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting, size = [], 0
        if size:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        square = counts.reshape(PLACES, PLACES)
        sums = ((square + square.T) @ index_vectors()).ravel()
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": sums[cells]})

    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "cell bigint, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    vectors = np.zeros(PLACES * DIMENSIONS)
    vectors[rows["cell"].to_numpy(np.int64)] = rows["value"]
    vectors = vectors.reshape(PLACES, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors, and the logarithm of its length."""
    out = [np.zeros((0, 2 * DIMENSIONS + 1))]
    for _, data, bounds in pieces(column, lower=False):
        place, share = word_places(data, bounds)
        own, n = vectors[place], np.diff(share)
        mean = row_sums(own, share) / np.maximum(n, 1)[:, None]
        square = row_sums(own * own, share) / np.maximum(n, 1)[:, None]
        out.append(np.column_stack((mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(n) / 10)))
    return np.concatenate(out)


class Network:
    """Two layers: a hidden one of rectified units and a logistic output with a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-3, 1.0
        order = rng.permutation(len(x))
        check, train = order[:len(x) // 5], order[len(x) // 5:]
        inputs = (x - self.mean) / self.scale
        self.weights = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in "12")
        for step in range(1, steps + 1):
            part = rng.choice(train, min(256, len(train)))
            h = np.maximum(inputs[part] @ self.weights[0] + self.weights[1], 0)
            wrong = (_logistic(h @ self.weights[2] + self.weights[3]) - y[part]) / len(part)
            back = np.outer(wrong, self.weights[2]) * (h > 0)
            slopes = [inputs[part].T @ back + 1e-4 * self.weights[0], back.sum(0), h.T @ wrong, wrong.sum(keepdims=True)]
            for w, m, v, g in zip(self.weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(check):
            logits = self.logits(x[check])
            self.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: -np.log(np.clip(
                np.where(y[check] == 1, _logistic(logits / t), 1 - _logistic(logits / t)), 1e-9, 1)).mean())

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum((x - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return h @ self.weights[2] + self.weights[3]

    def chances(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(x) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, Network | None]:
    """Word vectors from all ``docs`` and a network from at most ``rows`` labelled ones.

    Without labels there is no network, and every text scores one half.
    """
    vectors = word_vectors(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(0), vectors).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary()), batch.column(1)], ["x", "y"])

    found = labelled_sample(docs, labels, label, rows).mapInArrow(run, "x binary, y int").collect()
    if not found:
        return vectors, None
    return vectors, Network(np.stack([np.frombuffer(r.x, np.float32) for r in found]).astype(float), np.array([r.y for r in found]))


def quality_score(text: str | Column, model: tuple[np.ndarray, Network | None]) -> Column:
    """Probability that a text is good; null counts as empty."""
    vectors, network = model

    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        x = pooled(column, vectors)
        return pa.array(network.chances(x) if network else np.full(len(x), 0.5), pa.float64())

    return run(F.col(text) if isinstance(text, str) else text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, base, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
