"""Toxic texts by weak supervision.

Many voters look at a text: each entry of a lexicon of insulting words and word
beginnings, and patterns of how many such words there are and how densely they
stand.  A given label is one more vote, from an annotator who is mostly right.  A
generative model of the votes estimates how accurate each voter is and which of
them repeat one another.  Its posterior labels train a linear classifier.  The lexicon starts from common insults and
grows by word beginnings that labelled toxic texts use far more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labels import held_out, labelled_sample
from tidepool.llm.text import _POWERS, mix, pieces, row_sums, runs
from tidepool.session import read_table

#: Common insults in English, German, French and Spanish.
INSULTS = ("asshole bastard bitch clown coward cretin disgusting dumbass filthy freak garbage idiot imbecile jerk loser lunatic "
           "moron pathetic pervert pig retard scum stupid trash ugly vermin worthless "
           "arschloch depp dummkopf hurensohn idiotin schlampe trottel vollidiot wichser "
           "abruti connard connasse enfoiré imbécile ordure salaud salope "
           "cabrón estúpido gilipollas imbécil pendejo puta").split()
#: Bytes of a word's beginning that an entry may have.
LENGTHS = range(4, 11)
ENTRIES = 64
SAMPLE_ROWS = 12_000
#: How much denser a beginning must be in toxic texts, and in how many of them it must occur.
DENSER, LEAST_TEXTS, LEAST_SHARE = 8.0, 4, 0.03
COUNTS, DENSITIES = (1, 2, 3, 5), (0.002, 0.004, 0.008, 0.016)
#: Accuracy of given labels.
ANNOTATOR = 0.99
THRESHOLD = 0.3


def beginnings(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Hashes of the first bytes of every word by number of bytes (zero: the word is shorter)."""
    starts, _, share = runs(data, bounds)
    padded = np.concatenate((data, np.zeros(max(LENGTHS), np.uint8)))
    word = (padded >= 128) | (padded >= 48) & (padded <= 57) | (padded >= 97) & (padded <= 122) | (padded == 95)
    ends = np.searchsorted(bounds, starts, "right")
    limit = bounds[np.minimum(ends, len(bounds) - 1)]
    inside, total, out = np.ones(len(starts), bool), np.zeros(len(starts), np.uint64), {}
    for k in range(max(LENGTHS)):
        inside &= word[starts + k] & (starts + k < limit)
        total = total + (padded[starts + k].astype(np.uint64) + np.uint64(1)) * _POWERS[k]
        if k + 1 in LENGTHS:
            out[k + 1] = np.where(inside, mix(total), np.uint64(0))
    return out, share


def entry_hash(beginning: str) -> tuple[int, int]:
    """Length in bytes and hash of a lexicon entry; entries are cut to ten bytes."""
    data = np.frombuffer(beginning.lower().encode()[:max(LENGTHS)], np.uint8)
    return len(data), int(beginnings(data, np.array([0, len(data)]))[0][len(data)][0])


def learn_lexicon(sample: DataFrame) -> list[tuple[int, int]]:
    """Entries that are much denser in toxic texts of ``sample`` (``text``, ``label``) than in others, strongest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column(1)) == 1
            for row, data, bounds in pieces(batch.column(0)):
                found, share = beginnings(data, bounds)
                text = np.repeat(np.arange(row, row + len(share) - 1), np.diff(share))
                for length, hashes in found.items():
                    keys, at = np.unique(hashes, return_inverse=True)
                    bad = toxic[text]
                    texts = np.unique(at * len(toxic) + text)
                    in_toxic = np.bincount(texts // len(toxic), toxic[texts % len(toxic)], len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length)), pa.array(keys.view(np.int64)),
                                                      pa.array(np.bincount(at, bad, len(keys)).astype(np.int64)),
                                                      pa.array(np.bincount(at, ~bad, len(keys)).astype(np.int64)), pa.array(in_toxic)],
                                                     ["length", "hash", "bad", "good", "texts"])

    counts = (sample.mapInArrow(run, "length bigint, hash bigint, bad bigint, good bigint, texts bigint")
              .groupBy("length", "hash").agg(*(F.sum(c).alias(c) for c in ("bad", "good", "texts"))))
    total = counts.filter(F.col("length") == min(LENGTHS)).agg(F.sum("bad"), F.sum("good")).first()
    if not total[0]:
        return []
    least_texts = max(LEAST_TEXTS, LEAST_SHARE * sample.filter("label = 1").count())
    denser = (F.col("bad") / total[0]) / ((F.col("good") + 1) / (total[1] + 1))
    rows = (counts.filter((F.col("hash") != 0) & (F.col("texts") >= least_texts) & (denser >= DENSER))
            .orderBy(F.desc(F.col("texts") * F.log(denser)), "length", "hash").limit(ENTRIES).collect())
    return [(r.length, r.hash % (1 << 64)) for r in rows]


def hits(column: pa.Array, lexicon: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: how often each entry occurs, how many words match any entry, and the number of words."""
    each, matched, words = [np.zeros((0, len(lexicon)))], [np.zeros(0)], [np.zeros(0)]
    for _, data, bounds in pieces(column):
        found, share = beginnings(data, bounds)
        text, n = np.repeat(np.arange(len(share) - 1), np.diff(share)), len(share) - 1
        counts, any_hit = np.zeros((n, len(lexicon))), np.zeros(len(text), bool)
        for length in {a for a, _ in lexicon}:
            own = [(h, i) for i, (a, h) in enumerate(lexicon) if a == length]
            hashed = np.array([h for h, _ in own], np.uint64)
            here = np.flatnonzero(np.isin(found[length], hashed))
            any_hit[here] = True
            for h, i in own:
                counts[:, i] = np.bincount(text[here[found[length][here] == np.uint64(h)]], minlength=n)
        each.append(counts)
        matched.append(row_sums(any_hit.astype(np.int64), share))
        words.append(np.diff(share))
    return np.concatenate(each), np.concatenate(matched), np.concatenate(words)


def votes(each: np.ndarray, matched: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One column per voter: 1 toxic, -1 not toxic, 0 no opinion."""
    density = matched / np.maximum(words, 1)
    patterns = [np.where(matched >= c, 1, -1) for c in COUNTS] + [np.where(density >= d, 1, -1) for d in DENSITIES]
    return np.column_stack([(each >= 2).astype(int), *patterns])


def posterior_labels(vote: np.ndarray, label: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Chance that each text is toxic, from the votes and an annotator's label.

    Expectation maximisation for a hidden label and each voter's chances of
    voting either way given that label; the annotator's accuracy is fixed.
    Voters that agree beyond what the label explains count less, by the number
    of voters they agree with.
    """
    options = np.stack([vote == v for v in (-1, 0, 1)]).astype(float)
    told = np.where(label == 1, 1, -1) * np.log(ANNOTATOR / (1 - ANNOTATOR))
    chance, weight = np.where(label == 1, ANNOTATOR, 1 - ANNOTATOR), np.full(vote.shape[1], 1 / vote.shape[1])
    for step in range(rounds):
        prior = np.clip(chance.mean(), 0.01, 0.6)
        given = [(options * side[None, :, None]).sum(1) + 0.5 for side in (1 - chance, chance)]
        given = [g / g.sum(0) for g in given]
        if step in (1, rounds // 2):
            expected = np.outer(chance, given[1][2] - given[1][0]) + np.outer(1 - chance, given[0][2] - given[0][0])
            rest = vote - expected
            spread = np.sqrt((rest * rest).mean(0)) + 1e-6
            weight = 1 / np.maximum(1, np.clip(np.abs((rest.T @ rest) / len(rest) / np.outer(spread, spread)), 0, 1).sum(1))
        evidence = np.einsum("ovj,oj->vj", options, np.log(given[1]) - np.log(given[0])) @ weight
        chance = 1 / (1 + np.exp(-np.clip(evidence + told + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def inputs(each: np.ndarray, matched: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the linear classifier sees."""
    density = matched / np.maximum(words, 1)
    return np.column_stack([np.log1p(each), votes(each, matched, words)[:, each.shape[1]:], np.log1p(matched),
                            np.log(density + 1e-3), np.ones(len(words))])


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on probabilities ``y`` by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


Model = tuple[list[tuple[int, int]], np.ndarray]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> Model:
    """A lexicon and the weights of the linear classifier, from at most ``rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label, rows)
    lexicon = list(dict.fromkeys([*learn_lexicon(sample), *(entry_hash(w) for w in INSULTS if len(w.encode()) >= min(LENGTHS))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each, matched, words = hits(batch.column(0), lexicon)
            x = np.column_stack((each, matched, words)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary()), batch.column(1)], ["x", "y"])

    found = sample.mapInArrow(run, "x binary, y int").collect()
    label = np.array([r.y for r in found])
    x = np.stack([np.frombuffer(r.x, np.float32) for r in found]).astype(float) if found else np.zeros((0, len(lexicon) + 2))
    if not len(x) or not x[:, -2].any():  # nothing to learn from: three insults are toxic, one is not
        x = np.zeros((8, len(lexicon) + 2))
        x[:, -1], x[4:, 0], x[4:, -2] = 100, 3, 3
        label = np.arange(8) // 4
    parts = x[:, :-2], x[:, -2], x[:, -1]
    return lexicon, fit_linear(inputs(*parts), posterior_labels(votes(*parts), label))


def toxicity_score(text: str | Column, model: Model) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    lexicon, weights = model

    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(inputs(*hits(column, lexicon)) @ weights, -30, 30))), pa.float64())

    return run(F.col(text) if isinstance(text, str) else text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, base, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
