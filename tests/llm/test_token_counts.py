import os
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import token_counts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXTS = ["The cat sat.", None, "", "The cat sat.", "don't 've İstanbul ß ÀÉ’s 12 á <|endoftext|>x ﬁ b </s> c",
         "word " * 30_000, "\x00\t| $$$ ÿ.÷ É,,", "漢字かな 🙂🙂 ǅ Σς", "字句。" * 20_000, "x" * 90_000, " \n  a  b\n c "]
# Made up: pieces that tokenizers treat specially.
PIECES = st.lists(st.sampled_from(["a", "Be", " ", "  ", "\n", "'", "'s", "12", "é", "́", "字", "。", ",", "_", "<|endoftext|>", "<s>", "🙂"]),
                  max_size=40).map("".join)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path(name))
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name))


def whole(name, text):
    if name.endswith(".model"):
        return len(tokenizer(name).encode(text or ""))
    return len(tokenizer(name).encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", FILES)
def test_parts_have_as_many_tokens_as_the_whole(name):
    lengths, cuts, drop_blank = token_counts.batch_encoder(path(name))
    assert cuts

    @given(PIECES)
    @settings(max_examples=400, deadline=None)
    def check(text):
        cut = list(token_counts.parts(text, cuts, drop_blank, 2))
        assert sum(lengths(cut)) == lengths([text])[0]

    check()


def test_words_are_encoded_once_and_add_up_to_the_whole(monkeypatch):
    assert [token_counts.drops_blanks(path(name)) for name in FILES] == [True, False, False]
    monkeypatch.setattr(token_counts, "_known", {})
    encoder, seen = token_counts.batch_encoder, []

    def watched(file):
        lengths, *rest = encoder(file)
        return (lambda texts: seen.extend(texts) or lengths(texts)), *rest

    monkeypatch.setattr(token_counts, "batch_encoder", watched)
    counts = token_counts.word_counter(path(FILES[0]))
    assert counts(["the cat sat\non the mat"] * 3) == [whole(FILES[0], "the cat sat on the mat")] * 3
    assert sorted(seen) == ["cat", "mat", "on", "sat", "the"]

    @given(PIECES)
    @settings(max_examples=400, deadline=None)
    def check(text):
        assert counts([text, text + "x" * 70]) == [whole(FILES[0], text), whole(FILES[0], text + "x" * 70)]

    check()


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_those_of_whole_texts(spark, name):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    found = docs.select("*", token_counts.token_count("text", path(name), 4096).alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: whole(name, t) for i, t in enumerate(TEXTS)}
    assert docs.limit(0).select(token_counts.token_count("text", path(name))).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = [r.text for r in spark.read.parquet(os.path.join(base, "documents.parquet")).orderBy("doc_id", "text").collect()]
    found = token_counts.document_token_counts(spark, base)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = sorted((len((t or "").encode()), whole(FILES[0], t)) for t in texts)
    assert sorted((r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    assert found.filter(found.over_limit != (found.n_tokens > 2048)).count() == 0
