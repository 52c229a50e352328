"""Benchmark questions in training documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, and what is left is a
template.  Windows of eight template words are hashed and joined with those of
the benchmark.  Every window has two hashes: one keeps names as lower-case words
and finds copies in any case, the other takes every capitalised word for a name
and finds copies with other names.  Where a document follows a question's template, the values in
its placeholders are compared: a re-parameterised copy mostly puts the same new
value wherever the question repeats one, while chance likeness does not.
Questions of fewer than eight words are sought word for word.
All of it is DataFrame operations.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, run_dir

WINDOW = 8
#: Share of a question's windows that a document must hold.
LEAST_COVER = 0.5
#: From this share on, repeated values may meet different ones: small numbers are often equal by chance.
HIGH_COVER = 0.8
#: Benchmark windows that are broadcast at once; more are joined block by block.
BLOCK_WINDOWS = 1_000_000
UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s ms min h hr hrs % usd eur percent inches feet foot yards miles meters metres "
         "kilometers kilometres grams kilograms pounds ounces liters litres gallons seconds minutes hours days weeks months "
         "years dollars cents euros degrees points")

_NAME, _UNIT = "\ue001", "\ue002"
#: Placeholders in a window, at most, if names are among them: more would fit any heading.
MOST_PLACEHOLDERS = 5
#: Questions of fewer words match only a text that holds nothing else: they are part of ordinary language.
LEAST_PHRASE = 3
_UNITS = r"(?i)([0-9])\x20?(?=(?:" + "|".join(UNITS.split()) + r")(?![0-9\p{L}]))"
_INSIDE_NUMBER = r"[.,](?<=[0-9].)(?=[0-9])"
_BETWEEN_WORDS = r"[^0-9A-Za-z%\u00AA-\u1FFF\u2C00-\u2FFF\u3040-\uFEFE\uFF10-\uFF19\uFF21-\uFF3A\uFF41-\uFF5A\uFF66-\uFFDC]+"
#: Scripts without blanks between words (Thai, Lao, Burmese, Khmer, Kana, Han): each character counts as a word.
_NO_BLANKS = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]"


def _words(text: Column) -> Column:
    """Words of a text with units marked."""
    return F.array_remove(F.split(F.regexp_replace(
        F.regexp_replace(F.regexp_replace(text, _NO_BLANKS, " $0 "), _INSIDE_NUMBER, ""), _UNITS, f"$1 {_UNIT}"), _BETWEEN_WORDS), "")


def _is_value(word: Column) -> Column:
    """Whether a word is a number or a unit."""
    return ((word >= "0") & (word < ":")) | word.startswith(_UNIT)


def _is_name(word: Column) -> Column:
    """Whether a word has a capital first and small letters after it."""
    capital = (((word >= "A") & (word < "[")) | ((word >= "\u00c0") & (word < "\u00df")) | ((word >= "\u0400") & (word < "\u0430")))
    return capital & (word != F.upper(word))


def _canonical(word: Column) -> Column:
    return F.when((word >= "0") & (word < ":"), F.lit("0")).when(word.startswith(_UNIT), F.lit(_UNIT)).otherwise(F.lower(word))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined(hashes: Column, width: int) -> Column:
    """Hashes of twice as many words, each from two that are ``width`` words apart."""
    length = F.greatest(F.size(hashes) - width, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, length), F.slice(hashes, width + 1, length), lambda a, b: F.xxhash64(a, b))


def _windows(hashes: Column) -> Column:
    """Hashes of eight words each, from hashes of words."""
    return _let(_let(_joined(hashes, 1), lambda h: _joined(h, 2)), lambda h: _joined(h, 4))


def template_windows(texts: DataFrame, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """One or two rows per window: ``keep``, its ``place`` and a ``hash``.

    There are two where the window holds a capitalised word: first with the
    word itself, then with a placeholder for it.  Texts of fewer than eight
    words have no window.
    """
    def both(words: Column) -> Column:
        """Hashes of all windows with names as words, then with placeholders for them, or null where that is the same."""
        def add_named(plain: Column, hashes: Column) -> Column:
            named = _windows(F.zip_with(words, plain, lambda w, h: F.when(_is_name(w), F.xxhash64(F.lit(_NAME))).otherwise(h)))
            return F.concat(hashes, F.zip_with(hashes, named, lambda a, b: F.when(a != b, b)))

        return _let(F.transform(words, lambda w: F.xxhash64(_canonical(w))),
                    lambda plain: _let(_windows(plain), lambda hashes: add_named(plain, hashes)))

    hashed = texts.select(*keep, _let(_words(F.coalesce(F.col(text_col), F.lit(""))), both).alias("hashes"))
    kept = [c for c in hashed.columns if c != "hashes"]
    hashed = hashed.withColumn("_size", F.expr("int(size(hashes) div 2)"))
    # An inner explode would make Spark add a filter on the array's size, and so compute all hashes twice.
    return hashed.select(*kept, "_size", F.posexplode_outer("hashes").alias("_at", "hash")).filter("hash IS NOT NULL").select(
        *kept, (F.col("_at") % F.col("_size")).alias("place"), (F.col("_at") >= F.col("_size")).cast("int").alias("named"), "hash")


def _phrases(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    runs = F.greatest(F.size(words) - (length - 1), F.lit(0))
    if length < LEAST_PHRASE:
        runs = F.when(F.size(words) == length, F.lit(1)).otherwise(F.lit(0))
    return F.transform(F.slice(words, 1, runs), lambda _, i: F.xxhash64(F.slice(words, i + 1, length)))


def _lower_words(text: Column) -> Column:
    return F.transform(_words(F.coalesce(text, F.lit(""))), F.lower)


def _verbatim(docs: DataFrame, items: DataFrame, id_col: str) -> DataFrame | None:
    """Documents that hold all words of an item in a row; None if there are no items."""
    phrases = items.select("item_id", _lower_words(F.col("text")).alias("words")).select(
        "item_id", F.size("words").alias("length"), F.xxhash64("words").alias("hash"))
    lengths = [r.length for r in phrases.select("length").distinct().collect()]
    if not lengths:
        return None
    hashes = _let(_lower_words(F.col("text")), lambda w: F.array_distinct(F.concat(*(_phrases(w, n) for n in lengths))))
    return (docs.select(F.col(id_col), row_key(id_col).alias("row_key"), F.explode(hashes).alias("hash"))
            .join(F.broadcast(phrases), "hash")
            .select(id_col, "item_id", F.lit(1.0).alias("cover"), F.lit(False).alias("reworded"), "row_key").distinct())


def slots(text: Column) -> Column:
    """The placeholders of a text's template: an array of (place, value, named)."""
    return F.filter(F.transform(_words(text), lambda w, i: F.when(_is_value(w) | _is_name(w), F.struct(
        i.alias("place"), F.lower(w).alias("value"), _is_name(w).alias("named")))), lambda s: s.isNotNull())


def _met(shift: Column) -> Column:
    """Placeholders of the question in windows that were found, with the document's word there."""
    inside = F.filter("item_slots", lambda s: F.exists("places", lambda p: s["place"].between(p, p + WINDOW - 1)))
    return F.transform(inside, lambda s: F.struct(s["place"], s["value"].alias("asked"), F.get("words", s["place"] + shift).alias("found")))


def _counted(met: Column) -> Column:
    """Those of the windows found that count, judged by the values in ``met``.

    All count if repeated values mostly agree, or if nearly the whole question
    is there.  Otherwise windows with their original values count.  None does if
    several values stay at one mention and change at another.
    """
    pairs = F.array_distinct(F.transform(met, lambda m: F.struct(m["asked"], m["found"])))
    agree = F.size(met) - F.size(pairs)
    disagree = F.size(pairs) - F.size(F.array_distinct(met["asked"]))
    changed = F.filter(met, lambda m: m["asked"] != m["found"])
    torn = F.size(F.array_intersect(changed["asked"], F.filter(met, lambda m: m["asked"] == m["found"])["asked"]))
    original = F.filter("places", lambda p: ~F.exists(changed["place"], lambda c: c.between(p, p + WINDOW - 1)))
    return (F.when(disagree <= agree, F.col("places")).when(torn > 1, F.slice("places", 1, 0))
            .when(F.size("places") >= HIGH_COVER * F.col("windows"), F.col("places")).otherwise(original))


def find_leaks(docs: DataFrame, benchmark: DataFrame, folder: str, id_col: str = "doc_id",
               least_cover: float = LEAST_COVER) -> DataFrame:
    """Documents that hold benchmark items: one row per document row and item.

    ``benchmark`` has ``item_id`` and ``text``; ``folder`` is a new shared
    folder for tables in between.  Returns ``id_col``, ``item_id``, ``cover`` (share
    of the item's windows found), ``reworded`` (true if placeholders hold other
    values) and ``row_key``, which :func:`row_key` gives for the same row.
    Null texts and texts without words match nothing.  Equal rows give equal keys, so that
    a document row that is repeated is reported once.
    """
    spark = docs.sparkSession
    items = benchmark.filter(F.size(_words(F.col("text"))) > 0).dropDuplicates(["item_id"])
    crowd = F.size(F.filter("item_slots", lambda s: s["place"].between(F.col("place"), F.col("place") + WINDOW - 1)))
    (template_windows(items, ["item_id", slots(F.col("text")).alias("item_slots")])
     .filter((F.col("named") == 0) | (crowd <= MOST_PLACEHOLDERS))
     .select("item_id", F.col("place").alias("item_place"), "hash").write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    total = windows.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"))
    blocks = -(-windows.count() // BLOCK_WINDOWS) or 1
    parts = template_windows(docs, [row_key(id_col).alias("row_key")])
    found = functools.reduce(DataFrame.unionByName, (
        parts.join(F.broadcast(windows.filter(F.pmod("hash", F.lit(blocks)) == i)), "hash") for i in range(blocks)))
    (found.groupBy("row_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
     .agg(F.collect_set("item_place").alias("places")).write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    candidates = (aligned.groupBy("row_key", "item_id").agg(F.sum(F.size("places")).alias("n")).join(F.broadcast(total), "item_id")
                  .filter(F.col("n") >= least_cover * F.col("windows")).select("row_key", "item_id", "windows"))
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    # Only documents that follow a template are read again, for the words in its placeholders.
    values = (docs.withColumn("row_key", row_key(id_col)).join(candidates.select("row_key").distinct(), "row_key")
              .select("row_key", F.col(id_col), F.transform(_words(F.col("text")), F.lower).alias("words")).dropDuplicates(["row_key"]))
    asked = items.select("item_id", slots(F.col("text")).alias("item_slots")).dropDuplicates(["item_id"])
    same = F.forall("item_slots", lambda s: F.coalesce(F.get("words", s["place"] + F.col("shift")) == s["value"], F.lit(False)))
    leaks = (aligned.join(candidates, ["row_key", "item_id"]).join(values, "row_key").join(asked, "item_id")
             .withColumn("counted", _let(_met(F.col("shift")), _counted))
             .select("row_key", id_col, "item_id", "windows", same.alias("same"), F.explode("counted").alias("place"))
             .groupBy("row_key", id_col, "item_id", "windows")
             .agg(F.count_distinct("place").alias("n"), F.max("same").alias("same"))
             .select(id_col, "item_id", (F.col("n") / F.col("windows")).alias("cover"),
                     (~F.col("same")).alias("reworded"), "row_key")
             .filter(F.col("cover") >= least_cover))
    verbatim = _verbatim(docs, items.join(total, "item_id", "left_anti"), id_col)
    return leaks if verbatim is None else leaks.unionByName(verbatim)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number for a document row, from its id and text."""
    return F.xxhash64(id_col, text_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows that hold benchmark items; all others stay as they are."""
    leaks = find_leaks(docs, benchmark, folder).select(F.col("row_key").alias("_leak"))
    return docs.join(leaks, row_key() == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"),
                      run_dir(spark, "benchmark_windows")).drop("row_key")
