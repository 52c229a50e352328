import os
import random
import re

from tidepool.llm import similarity_join as sj


def links_by_plain_search(docs):
    sets, holders = [], {}
    for i, (_, text) in enumerate(docs):
        w = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
        for gram in sets[-1]:
            holders.setdefault(gram, []).append(i)
    links = [set() for _ in docs]
    for i, grams in enumerate(sets):
        common = {}
        for gram in grams:
            for j in holders[gram]:
                common[j] = common.get(j, 0) + 1
        links[i] = {j for j, n in common.items() if j != i and n >= sj.THRESHOLD * (len(grams) + len(sets[j]) - n)}
    root = {}
    for i in sorted(range(len(docs)), key=lambda i: (docs[i][0] is None, docs[i][0] or 0)):
        waiting = [i] if i not in root else []
        root.setdefault(i, docs[i][0])
        while waiting:
            for j in links[waiting.pop()]:
                if j not in root:
                    root[j] = docs[i][0]
                    waiting.append(j)
    return sorted(((docs[i][0], root[i], len(links[i])) for i in range(len(docs))), key=repr)


def found(spark, docs, folder):
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, links int").repartition(3)
    return sorted(((r.doc_id, r.class_id, r.links) for r in sj.similar_documents(frame, str(folder)).collect()), key=repr)


def copies(n, length, seed=1):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    out = []
    for _ in range(n):
        text = list(base)
        text[rng.randrange(length)] = f"x{rng.randrange(10**9)}"
        out.append(" ".join(text))
    return out


def test_every_link_is_found_in_blocks_too(spark, tmp_path, monkeypatch):
    texts = copies(40, 200) + copies(3, 90, 2) + ["one two", "One, two!", "", None, "...", "a b c d e f"] + ["same words here"] * 5
    docs = [(i * 3 % 101, t) for i, t in enumerate(texts)]
    expected = links_by_plain_search(docs)
    assert found(spark, docs, tmp_path / "a") == expected
    monkeypatch.setattr(sj, "BLOCK", 7)
    monkeypatch.setattr(sj, "SHINGLE_BLOCK", 7)
    assert found(spark, docs, tmp_path / "b") == expected


def test_documents_against_plain_search(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    result = sj.near_duplicate_documents(spark, sf001).collect()
    assert sorted(((r.doc_id, r.class_id, r.links) for r in result), key=repr) == links_by_plain_search(docs)


def test_components(spark, tmp_path):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (100, 60), (7, 7)]
    frame = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.root for r in sj.components(frame, str(tmp_path / "c")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50, 100: 50}


def test_one_of_each_class_stays(spark, tmp_path):
    docs = [(5, "a b c d e f g"), (3, "A b c d e f g."), (9, "other text of its own"), (9, "other text of its own"), (4, None), (2, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = sj.one_of_each(frame, str(tmp_path / "o"))
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 9]
    assert sj.one_of_each(frame.limit(0), str(tmp_path / "e")).count() == 0


def test_scripts_without_blanks_and_marks(spark, tmp_path):
    rng = random.Random(4)
    plain = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(400))
    changed = plain[:200] + "\u4dff" + plain[201:]
    docs = [(1, plain), (2, changed), (3, "".join(rng.sample(plain, 400))), (4, "so it is \u2013 \u201cas they say\u201d"), (5, "so it is as they say")]
    assert [(i, c) for i, c, _ in found(spark, docs, tmp_path / "a")] == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)]


def test_long_unrelated_texts_are_pruned():
    import pyarrow as pa

    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)) for _ in range(12)]
    texts.append(texts[0].replace("w1", "w2", 3))
    rows = pa.RecordBatch.from_pydict({"row_key": list(range(13)), "id": list(range(13)), "text": texts})
    hashes = [h for batch in sj.signatures(iter([rows])) for h in batch.column("hashes").to_pylist()]
    assert sj.prune(tuple(range(13)), tuple(hashes), (0,) * 13) == [(12, 0)]
