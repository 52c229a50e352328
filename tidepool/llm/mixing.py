"""Mix documents so that their domains' tokens reach target weights.

A classifier learnt from a labelled table gives each document a probability for
every domain, and its tokens count for each domain by that share.  How often a
document should occur is its rate.  Projected gradient steps fit nonnegative
rates by least squares: each step is one aggregation over a stored table of
document posteriors, and only a few numbers per domain reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import pieces, row_sums, runs
from tidepool.session import read_table, run_dir

#: Shares of all tokens by language.
TARGETS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}
#: A long text counts as so many independent pairs of bytes; more would make every posterior 0 or 1.
EVIDENCE = 60


def train(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Logarithmic chance of each pair of bytes in each domain, from rows of ``text`` and ``domain``.

    Rows of other domains or none are ignored.  A domain without rows takes all pairs as equally likely.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(domains), 1 << 16), np.int64)
        for batch in batches:
            own = np.array([domains.index(d) if d in domains else -1 for d in batch.column(1).to_pylist()])
            for row, data, bounds in pieces(batch.column(0)):
                pair = data[:-1].astype(np.int64) << 8 | data[1:]
                label = np.repeat(own[row:row + len(bounds) - 1], np.diff(bounds))[:len(pair)]
                for i in range(len(domains)):
                    counts[i] += np.bincount(pair[label == i], minlength=1 << 16)
        domain, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"domain": domain, "pair": pair, "n": counts[domain, pair]})

    rows = (labelled.select(F.col("text").cast("string"), F.col("domain").cast("string"))
            .mapInArrow(run, "domain bigint, pair bigint, n bigint").groupBy("domain", "pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(domains), 1 << 16), 0.1)
    counts[rows["domain"].to_numpy(np.int64), rows["pair"].to_numpy(np.int64)] += rows["n"].to_numpy(np.int64)
    return np.log(counts / counts.sum(1, keepdims=True))


def posteriors(docs: DataFrame, model: np.ndarray, keep: list[Column]) -> DataFrame:
    """``keep`` with ``tokens`` (words) and ``chances`` (one per domain, adding up to 1) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, chances = [np.zeros(0, np.int64)], [np.zeros((0, len(model)))]
            for _, data, bounds in pieces(batch.column(batch.num_columns - 1)):
                tokens.append(np.diff(runs(data, bounds)[2]))
                pair = np.append(data[:-1].astype(np.int64) << 8 | data[1:], 0)[:len(data)]
                share = bounds.copy()
                size = np.maximum(np.diff(bounds), 1)[:, None]
                fit = row_sums(np.take(model.T, pair, axis=0), share) * np.minimum(1, EVIDENCE / size)
                fit = np.exp(fit - fit.max(1, keepdims=True))
                chances.append(fit / fit.sum(1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(tokens)),
                                              pa.array(list(np.concatenate(chances)), pa.list_(pa.float64()))],
                                             [*batch.schema.names[:-1], "tokens", "chances"])

    chosen = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    kept = ", ".join(f"`{n}` {t}" for n, t in chosen.dtypes[:-1])
    return chosen.mapInArrow(run, f"{kept}, tokens bigint, chances array<double>")


def fit_rates(shares: DataFrame, targets: list[float], rounds: int = 20, precision: float = 1e-4) -> Column:
    """A column over ``shares`` (``tokens``, ``chances``): how often each document should occur.

    Targets are shares of all tokens.  The total is the least one for which no
    domain has to lose tokens, so documents are repeated rather than dropped.
    """
    n, rate = len(targets), F.lit(1.0)
    goal = None
    for _ in range(rounds):
        weight = F.col("tokens") * rate
        sums = shares.agg(*(F.sum(weight * F.col("chances")[i]) for i in range(n)), *(
            F.sum(F.when(rate > 0, F.col("tokens") * F.col("chances")[i] * F.col("chances")[j])) for i in range(n) for j in range(n))).first()
        have, curve = np.array([x or 0.0 for x in sums[:n]]), np.array([x or 0.0 for x in sums[n:]]).reshape(n, n)
        if goal is None:
            wanted = np.array(targets) / sum(targets)
            goal = wanted * max((h / w for h, w in zip(have, wanted, strict=True) if w), default=0)
        missing = goal - have
        if np.abs(missing).max() <= precision * max(goal.sum(), 1):
            break
        step = np.linalg.lstsq(curve, missing, rcond=1e-6)[0]
        rate = F.greatest(F.lit(0.0), rate + sum((F.col("chances")[i] * float(step[i]) for i in range(n)), F.lit(0.0)))
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], folder: str) -> DataFrame:
    """For each row of ``docs``: ``row_key``, ``doc_id``, ``tokens``, ``rate`` and whole ``copies``.

    ``labelled`` has ``text`` and ``domain``.  The fraction of a rate is decided
    by a hash of the row, so that copies add up to the rates over many rows.
    Texts without words keep one copy.
    """
    domains = list(targets)
    key = F.xxhash64("doc_id", "text")
    posteriors(docs, train(labelled, domains), [key.alias("row_key"), F.col("doc_id")]).write.parquet(folder)
    shares = docs.sparkSession.read.parquet(folder)
    rate = F.when(F.col("tokens") > 0, fit_rates(shares, list(targets.values()))).otherwise(1.0)
    chance = F.pmod(F.xxhash64("row_key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return shares.select("row_key", "doc_id", "tokens", rate.alias("rate")).withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], folder: str) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture wants it."""
    copies = mixing_rates(docs, labelled, targets, folder).groupBy("row_key").agg(F.max("copies").alias("_copies"))
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(copies, F.col("_key") == F.col("row_key"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def language_mixing_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each document should occur for the target weights of languages."""
    docs = read_table(spark, base, "documents")
    return mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), TARGETS, run_dir(spark, "mixture")).drop("row_key")
