import os
import re

from tidepool.llm import decontamination as dc

QUESTION = ("A farmer named Alice has 12 apples and 30 pears. If Alice gives away 12 km of fence to a friend named Bob, "
            "how many pears does the farmer keep for the long winter?")


def leaks(spark, tmp_path, docs, items, name="w"):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, hash string")
    found = dc.find_leaks(docs, benchmark, str(tmp_path / name))
    kept = dc.without_leaks(docs, benchmark, str(tmp_path / f"{name}2"))
    assert kept.columns == docs.columns
    return {(r.doc_id, r.item_id): r for r in found.collect()}, sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())


def test_copies_with_other_values_are_found(spark, tmp_path):
    other = QUESTION.replace("Alice", "Carol").replace("12", "95").replace("Bob", "Dan").replace("30", "1,200").replace("km", "miles")
    broken = QUESTION.replace("12 apples", "95 apples").replace("Alice has", "Carol has")
    docs = [(1, f"Some words first. {QUESTION} And after."), (2, f"Before it: {other}"), (3, broken), (4, None), (5, ""),
            (6, "A farmer named Alice has 12 apples."), (7, QUESTION.upper().replace(" ", "!! ")), (None, QUESTION), (1, "clean text"),
            (8, "of the " * 40_000), (9, f"{QUESTION} {QUESTION}"), (9, f"{QUESTION} {QUESTION}")]
    found, kept = leaks(spark, tmp_path, docs, [(10, QUESTION), (11, None), (12, "too short"), (10, QUESTION)])
    assert set(found) == {(1, 10), (2, 10), (None, 10), (9, 10)} | {(7, 10)}
    assert found[1, 10].cover == 1 and not found[1, 10].reworded and found[2, 10].reworded
    assert kept == [1, 3, 4, 5, 6, 8]


def test_names_in_any_place_and_case(spark, tmp_path):
    # Made up for the test.
    item = ("Tom has 12 apples. Tom buys 5 more apples at the shop. Tom eats 3 apples and Tom gives Mia 4 apples. "
            "How many apples does Tom have left for Mia?")
    heading = "Who Won The Battle Of Hastings And Which King Fell There"
    docs = [(1, item.replace("Tom", "Anna")), (2, item.lower()), (3, item.upper()), (4, item.replace("Tom", "Anna").replace("12", "31")),
            (5, "How To Bake The Best Bread At Home With Very Little Work"), (6, heading.lower())]
    found, kept = leaks(spark, tmp_path, docs, [(10, item), (11, heading)])
    assert set(found) == {(1, 10), (2, 10), (3, 10), (4, 10), (6, 11)} and kept == [5]
    assert not found[2, 10].reworded and found[1, 10].reworded


def test_repeated_values_may_disagree(spark, tmp_path):
    # Made up for the test.
    item = ("a baker sells 2 loaves of bread in the morning and then needs 2 helpers to carry 3 sacks of flour up "
            "to the old mill where 3 cats sleep so how many loaves are left")
    edited = QUESTION.replace("Alice has", "Carol has")
    half = "he needs 7 loaves of bread in the morning and then needs 5 helpers to carry 4 sacks of flour up to the old mill where 9 cats sit"
    docs = [(1, item.replace("2 loaves", "7 loaves").replace("2 helpers", "5 helpers")),
            (2, item.replace("2 loaves", "7 loaves").replace("2 h", "5 h").replace("3 s", "4 s").replace("3 c", "9 c")), (3, edited), (4, half)]
    found, kept = leaks(spark, tmp_path, docs, [(10, item), (11, QUESTION)])
    assert set(found) == {(1, 10), (2, 10), (3, 11)} and kept == [4]


def test_short_questions_and_scripts_without_blanks(spark, tmp_path):
    # Made up for the test.
    chinese = "小明有3个苹果,他吃了2个,还剩几个?"
    docs = [(1, "Quiz: what is 17 times 24? Think."), (2, "What is 18 times 24?"), (3, f"题目:{chinese.replace('3', '5')}请回答。"),
            (4, "Yes, it is."), (5, "yes"), (6, "一加一等于几?好"), (7, "小明有很多朋友。"), (8, None), (9, "?")]
    found, kept = leaks(spark, tmp_path, docs, [(10, "What is 17 times 24?"), (11, chinese), (12, "Yes"), (13, "一加一等于几"), (14, "!")])
    assert set(found) == {(1, 10), (3, 11), (5, 12), (6, 13)} and kept == [2, 4, 7, 8, 9]
    assert found[3, 11].reworded and not found[1, 10].reworded


def test_blocks_give_the_same(spark, tmp_path, monkeypatch):
    docs = [(i, f"{i} {QUESTION}" if i % 2 else "nothing of the kind") for i in range(6)]
    monkeypatch.setattr(dc, "BLOCK_WINDOWS", 5)
    found, kept = leaks(spark, tmp_path, docs, [(10, QUESTION)])
    assert set(found) == {(1, 10), (3, 10), (5, 10)} and kept == [0, 2, 4]


def test_empty_tables(spark, tmp_path):
    assert leaks(spark, tmp_path, [], [(1, QUESTION)]) == ({}, [])
    assert leaks(spark, tmp_path, [(1, QUESTION)], [], "v") == ({}, [1])


def test_whole_items_in_documents(spark, sf001):
    """Against a plain search for every item's words in every document's words."""
    def words(text):
        return " " + " ".join(re.findall(r"[^\W\d_]+", (text or "").lower())) + " "

    docs, items = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).collect() for t in ("documents", "benchmark"))
    texts = {d.doc_id: words(d.text) for d in docs}
    expected = {(d, i.item_id) for i in items for d, t in texts.items() if words(i.text) in t}
    assert expected and {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(spark, sf001).collect()} == expected
