"""Secrets in texts: known forms by pattern, other random strings by character statistics.

Two Markov chains over characters, one of random strings and one of ordinary
identifiers, are learnt from labelled samples.  A long run of key characters is
reported when the first chain explains it far better than the second.  All of
it, training included, is SQL functions on columns.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table

#: Known forms, in the order in which spans with the same start are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Runs that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z][A-Za-z_]{7,}"
#: Neighbouring words that are joined into identifiers to learn from.
PHRASE = r"\b[A-Za-z]{2,12}(?: [A-Za-z]{2,12}){2,4}\b"
#: Random by nature, but names of things rather than keys to them.
UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Words that programs often join into names, for corpora that hold little code.
NAME_WORDS = """
    abstract access account action adapter address array async attribute balance base batch body buffer build button
    cache callback category check child class client code column command config connection console content context
    control count create customer data database date debug default device directory display document domain download
    element empty engine event example exception export factory fetch field file filter first format function group
    handler hash header host http image import index info initial input instance integer item iterator label layer
    layout length level link list listener lock logger login manager map max member menu message method model module
    name network node object offset order output owner package page panel parent parse part password path point
    position post prefix previous primary process product profile project property provider proxy query queue range
    record reference register remote render report request reset resource response result return route runtime
    schema scope search select server service session setting size socket sort source start state status step stream
    string style support table target task template test thread time title transaction transform tree type update
    user valid value version video view widget width window worker write""".split()
KINDS = ("assign", "access", "hex", "random")
ASSIGNED_CHARS = 8
#: Natural logarithm of how much likelier a run must be as a random string.
LEAST_RATIO = 12.0
SAMPLE_DOCUMENTS = 5_000
SAMPLE_STRINGS = 3_000
_BLOCK = 256


def _starts(gaps: Column, sizes: Column) -> Column:
    """Where each match starts, from the lengths of the text before each and of the matches.

    Works in blocks, because every element added to an array copies it.
    """
    steps = F.zip_with(F.slice(gaps, 1, F.size(sizes)), sizes, lambda g, s: F.struct(g.alias("gap"), s.alias("size")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
                         lambda i: F.slice(steps, i * _BLOCK + 1, F.lit(_BLOCK)))

    def walk(at: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(at.alias("at"), F.lit([]).cast("array<int>").alias("out")),
            lambda a, x: F.struct((a["at"] + x["gap"] + x["size"]).alias("at"),
                                  F.concat(a["out"], F.array(a["at"] + x["gap"])).alias("out")))

    return F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<array<int>>").alias("out")),
        lambda a, block: F.transform(F.array(walk(a["at"], block)), lambda w: F.struct(
            w["at"].alias("at"), F.concat(a["out"], F.array(w["out"])).alias("out")))[0],
        lambda a: F.flatten(a["out"]))


def _spans(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """All matches of ``pattern`` as an array of (start, order, kind, stop); ``keep`` is an array of booleans."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    starts = _starts(F.transform(F.split(text, pattern, -1), F.length), found)
    spans = F.zip_with(starts, found, lambda a, n: F.struct(
        a.alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), (a + n).alias("stop")))
    if keep is not None:
        spans = F.filter(F.zip_with(spans, keep, lambda s, k: F.when(k, s)), lambda s: s.isNotNull())
    none = F.lit([]).cast("array<struct<start:int,order:int,kind:string,stop:int>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _pairs(word: Column) -> Column:
    """Every two neighbouring characters of a word of ASCII characters, as one number."""
    return F.transform(F.regexp_extract_all(word, F.lit("(?=(..))"), F.lit(1)),
                       lambda p: F.ascii(p) * 128 + F.ascii(F.substring(p, 2, 1)))


def identifiers(phrase: Column) -> Column:
    """``phrase`` written as programs write names: one of eight styles, chosen by its hash."""
    lower, key = F.lower(phrase), F.pmod(F.xxhash64(phrase), F.lit(1 << 20))
    camel = F.replace(F.initcap(lower), F.lit(" "), F.lit(""))
    number = F.floor(key / 8).cast("string")
    styles = F.array(
        camel, F.concat(F.lower(F.substring(camel, 1, 1)), F.substr(camel, F.lit(2))),
        F.translate(lower, " ", "_"), F.translate(lower, " ", "-"), F.translate(lower, " ", "/"),
        F.translate(F.upper(phrase), " ", "_"), F.concat(F.translate(lower, " ", "_"), F.lit("_"), F.substring(number, 1, 3)),
        F.concat(camel, F.substring(number, 1, 2)))
    return F.get(styles, (key % 8).cast("int"))


def labelled_strings(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS,
                     strings: int = SAMPLE_STRINGS) -> DataFrame:
    """Samples to learn from: ``word`` and whether it is ``random``.

    Ordinary are the long words of about ``documents`` documents, chosen by a
    hash of their text, identifiers joined from neighbouring words there and
    from ``NAME_WORDS``, and dates, running numbers and rulers.  Random strings are digests written in
    base 16, 36 and 64.
    """
    total = max(1, docs.count())
    chosen = docs.filter(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < math.ceil(1e6 * min(1, documents / total)))
    words = F.regexp_extract_all(text_col, F.lit(ORDINARY), F.lit(0))
    names = F.transform(F.regexp_extract_all(text_col, F.lit(PHRASE), F.lit(0)), identifiers)
    numbered = docs.sparkSession.range(0, strings, numPartitions=1)
    day = F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 7 % 12_000).cast("int"))
    plain = numbered.select(F.explode(F.array(
        F.date_format(day, "yyyy-MM-dd"), F.date_format(day, "_yyyy_MM_dd_"), F.date_format(day, "/yyyy/MM/dd/"),
        F.date_format(day, "yyyyMMdd"), F.lpad((F.col("id") * 7919).cast("string"), 12, "0"),
        F.repeat(F.substring(F.lit("=-_+/"), (F.col("id") % 5 + 1).cast("int"), F.lit(1)), F.lit(20)))).alias("word"))
    common = F.array(*map(F.lit, NAME_WORDS))
    joined = numbered.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: identifiers(F.concat_ws(" ", *(
        F.get(common, F.pmod(F.xxhash64("id", i, F.lit(part)), F.lit(len(NAME_WORDS))).cast("int")) for part in range(4))))))
        .alias("word"))
    ordinary = chosen.select(F.explode(F.concat(words, names)).alias("word")).unionByName(plain).unionByName(joined)
    digest = F.sha2(F.col("id").cast("string"), 256)
    number = F.concat(*(F.conv(F.substring(digest, 1 + 12 * i, 12), 16, 36) for i in range(4)))
    made = numbered.select(F.explode(F.array(
        digest, F.upper(digest), number, F.lower(number), F.base64(F.unhex(digest)))).alias("word"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(made.withColumn("random", F.lit(True)))


def train(samples: DataFrame, weight: float = 4.0) -> list[float]:
    """Log-likelihood ratio of each character after each other one: random strings against ordinary ones.

    Entry ``128 * a + b`` is for character ``b`` after ``a``.  Chances after a
    character start from the character's own frequency, counted ``weight``
    times, and that from one over 64.
    """
    counts = (samples.filter(~F.col("word").rlike(r"[^\x00-\x7F]")).select("random", F.explode(_pairs(F.col("word"))).alias("pair"))
              .groupBy("random", "pair").count().collect())
    chances = {}
    for random in (True, False):
        seen = {r.pair: r["count"] for r in counts if r.random == random}
        before, own = [0] * 128, [0] * 128
        for pair, n in seen.items():
            before[pair // 128] += n
            own[pair % 128] += n
        alone = [(n + 1) / (sum(own) + 64) for n in own]
        chances[random] = [(seen.get(p, 0) + weight * alone[p % 128]) / (before[p // 128] + weight) for p in range(128 * 128)]
    return [round(math.log(a / b), 4) for a, b in zip(chances[True], chances[False], strict=True)]


def random_ratio(word: Column, model: list[float]) -> Column:
    """How much likelier ``word`` is as a random string: the logarithm of the ratio."""
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    return F.aggregate(_pairs(word), F.lit(0.0), lambda total, p: total + F.get(table, p))


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``base``, ``found`` and ``added``: arrays of spans (start, order, kind, stop) in code points.

    ``base`` holds matches of the known forms, leftmost first and without
    overlap within a kind; ``added`` holds random strings outside of those, and
    ``found`` all of them by start and kind.  A null text has none.  Columns of
    these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= ASSIGNED_CHARS)
    unlikely = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
                           lambda w: (random_ratio(w, model) >= least_ratio) & ~w.rlike(UUID))
    return (docs.withColumns({"base": F.sort_array(F.concat(
                _spans(text, ASSIGN, "assign", long_enough), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))),
                "added": _spans(text, CANDIDATE, "random", unlikely)})
            .withColumn("added", F.filter("added", lambda r: ~F.exists(
                "base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"]))))
            .withColumn("found", F.sort_array(F.concat("base", "added"))))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(written("base"), 256).alias("base_sha256"), written("found").alias("spans"))
