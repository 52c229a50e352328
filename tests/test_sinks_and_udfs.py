"""Sinks that push to an external client, bulk-index lines, and SQL user functions."""

import json
import os
import time

from compare import rows_of
from tidepool.functions.udfs import register_split_words
from tidepool.plans import orders, visits


def recording_client(folder):
    """A stand-in store client, made up for the tests: it records calls as JSON lines in ``folder``."""
    class Recorder:
        def __init__(self):
            self.lines = []

        def hset(self, name, field, value):
            self.lines.append(json.dumps(["hset", name, field, value]))

        def bulk(self, lines):
            self.lines.extend(json.dumps(["bulk", x]) for x in lines)

        def close(self):
            if self.lines:
                path = os.path.join(folder, f"{time.time_ns()}-{os.getpid()}.jsonl")
                with open(path, "w", encoding="utf-8") as f:
                    f.write("\n".join(self.lines) + "\n")

    os.makedirs(folder, exist_ok=True)
    return Recorder


def recorded(folder):
    calls = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            calls += [json.loads(line) for line in f]
    return calls


def test_split_words_table_function_matches_builtin_word_count(spark):
    register_split_words(spark)
    kws = [" phone case", "a  b", "   ", "x ", "", "Kettle kettle", None, "null"]
    v = spark.createDataFrame([(k,) for k in kws], "search_keyword string")
    v.createOrReplaceTempView("keywords_for_udtf")
    got = spark.sql("""
        SELECT w.word, count(*) AS count FROM keywords_for_udtf k, LATERAL split_words(k.search_keyword) w
        WHERE k.search_keyword IS NOT NULL AND k.search_keyword <> 'null' GROUP BY w.word""")
    assert rows_of(got) == rows_of(visits.search_keyword_counts(v))
