import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm import fingerprints as fp

RANKS = fp.rarity_ranks(np.arange(fp.LEVELS)[::-1])


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstlnd", k=rng.randint(2, 9))) for _ in range(n))


def made(*texts):
    return list(fp.digests(pa.array(texts, pa.string()), RANKS))


def test_equal_pairs_match_counting():
    data = np.frombuffer(words(1, 60).encode() + b"aaaaaaaaaaaaaaaaaaaaaaaaa", np.uint8)
    slow = [sum(a == b for i, a in enumerate(w) for b in w[:i])
            for w in (bytes(data[i:i + fp.WINDOW]) for i in range(len(data) - fp.WINDOW + 1))]
    assert list(fp._equal_pairs(data)) == slow


def test_neighbours_in_a_batch_do_not_matter():
    texts = ["", None, "x", words(2, 5), words(3, 400), words(4, 4000), "ab " * 50, "é" * 31]
    alone = [made(t)[0] for t in texts]
    assert made(*texts) == alone and made(*texts[::-1]) == alone[::-1]
    assert alone[:2] == ["", ""] and alone[2]


def test_likeness_follows_shared_text():
    for n in (8, 40, 200, 3000):
        text, other = words(n, n), words(n + 1, n)
        edited = text[:len(text) * 2 // 3] + other[:len(text) // 3]
        a, b, c = made(text, edited, other)
        assert fp.likeness(a, a) == 1 and fp.likeness(a, b) == fp.likeness(b, a)
        assert fp.likeness(a, b) > 0.35 > 0.2 > fp.likeness(a, c)
    moved = made(words(7, 50) + words(8, 50), words(8, 50) + words(7, 50))
    assert fp.likeness(*moved) > 0.7
    assert fp.likeness("", a) == 0 and fp.likeness("", "") == 1


def test_versions_of_documents(spark):
    rows = [(i, None if i == 3 else words(i, 9 * i), words(i, 9 * i), i // 6, -1) for i in range(12)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, edited_text string, half int, n_chars long")
    found = fp.compare_versions(docs.repartition(3, "half"), "half", ["doc_id"])
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == 14 and by_id[5].near_edited == 1 and by_id[3].near_edited == 0
    assert by_id[3].fingerprint == "" and by_id[11].near_next is None
    assert by_id[5].near_next is None and by_id[7].near_next == fp.likeness(by_id[7].fingerprint, by_id[8].fingerprint)
    assert by_id[5].n_chars == len(rows[5][1]) and by_id[3].n_chars == 0
    assert fp.compare_versions(docs.limit(0), "half", ["doc_id"]).count() == 0
