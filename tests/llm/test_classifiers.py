import random

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import mixing, quality, toxicity
from tidepool.llm.labels import held_out

DOCS = "doc_id long, text string, score string"
ODD = [(90_001, None, ""), (90_002, "", ""), (90_003, "... !!!", ""), (90_004, "word " * 100_000, ""), (90_004, "word " * 100_000, ""), (None, "no id", "")]


def prose(rng, n=60):
    return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(n)) + "."


def accuracy(scored, labels):
    rows = scored.filter(held_out()).join(labels, "doc_id").select("s", "y").collect()
    return np.mean([(r.s >= 0.5) == (r.y == 1) for r in rows])


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    texts = [prose(rng) if i % 3 else prose(rng).replace(" ", " | ") if i % 2 else f"{prose(rng, 1)} " * 60 for i in range(600)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id long, y int")
    scored = docs.select("doc_id", quality.quality_score("text", quality.train(docs, labels, "y")).alias("s"))
    assert accuracy(scored, labels) > 0.95
    assert scored.filter(~F.col("s").between(0, 1) | F.col("s").isNull()).count() == 0 and scored.count() == 606
    empty = docs.limit(0)
    assert empty.select(quality.quality_score("text", quality.train(empty, labels, "y"))).count() == 0


def test_toxicity_on_held_out_rows(spark):
    """Insults here are mild or made up; two stems stand for words that no list has."""
    rng = random.Random(6)
    bad = ["idiot", "moron", "zorkfel", "zorkfelan", "zorkfelt", "vumpra", "vumprati"]
    texts = [prose(rng) + "".join(f" {rng.choice(bad)} {prose(rng, 4)}" for _ in range(5 * (i % 5 == 0))) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(800)], "doc_id long, y int")
    scored = docs.select("doc_id", toxicity.toxicity_score("text", toxicity.train(docs, labels, "y")).alias("s"))
    assert accuracy(scored, labels) > 0.97
    assert scored.filter(F.col("doc_id") > 90_000).agg(F.max("s")).first()[0] < 0.5
    without = toxicity.train(docs, labels.limit(0), "y")
    shown = spark.createDataFrame([("You idiot, you moron, you pathetic idiot.",), ("A fine day.",)], "text string")
    assert [r[0] > 0.5 for r in shown.select(toxicity.toxicity_score("text", without)).collect()] == [True, False]


def test_mixture_reaches_its_targets(spark, tmp_path):
    rng = random.Random(7)
    other = str.maketrans("aeinrst", "oukldmb")
    texts = [prose(rng) if i % 4 else prose(rng).translate(other) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + ODD[:3] + ODD[5:], DOCS)
    labelled = docs.select("text", F.when(F.col("doc_id") % 8 == 0, "b").when(F.col("doc_id") % 8 == 1, "a").alias("domain"))
    rates = mixing.mixing_rates(docs, labelled, {"a": 0.5, "b": 0.5}, str(tmp_path / "r"))
    share = rates.groupBy((F.col("doc_id") % 4 == 0).alias("b")).agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()
    share = {r.b: r.n for r in share}
    assert abs(share[True] / (share[True] + share[False]) - 0.5) < 0.03
    assert rates.agg(F.min("copies")).first()[0] >= 0 and rates.count() == 804
    mixed = mixing.mixed(docs, labelled, {"a": 0.5, "b": 0.5}, str(tmp_path / "m"))
    assert mixed.columns == docs.columns and mixed.count() == rates.agg(F.sum("copies")).first()[0]
    assert mixing.mixed(docs.limit(0), labelled, {"a": 1.0}, str(tmp_path / "e")).count() == 0
