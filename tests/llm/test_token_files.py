import os
import zlib

import numpy as np
import pytest

from tidepool.llm import token_files


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def whole(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


TEXTS = ["The cat sat.", None, "", "The cat sat.", "don't 've İstanbul ß ÀÉ’s 12 á <|endoftext|>x ﬁ b c",
         "word " * 30_000, "\x00\t| $$$ ÿ.÷ É,,", "漢字かな 🙂🙂 ǅ Σς"]


def test_word_by_word_ids_equal_whole_text_ids():
    encode = token_files.word_encoder(tokenizer_path(), "<u2")
    for text in TEXTS:
        assert list(np.frombuffer(encode(text or ""), "<u2")) == whole(text)


def test_files_give_back_every_document(spark, tmp_path):
    rows = [(i * 7 - 10, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", ""), (4, "same id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)
    files = token_files.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path(), files=3)
    found = token_files.read_token_digests(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    texts = {(r[0], len(whole(r[1])) + 1): r[1] for r in rows}
    start = 0
    for r in found:
        ids = np.array([*whole(texts[r.doc_id, r.n_tokens]), 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_is_read_alone_and_damage_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path(), files=1)
    path = files[0]["path"]
    assert list(token_files.TokenFile(path).find(31)[0]) == [*whole("text number 31"), 1]
    assert token_files.TokenFile(path).find(99) == []
    raw = bytearray(open(path.removeprefix("file://"), "rb").read())
    raw[int(token_files.TokenFile(path).starts[31]) + 8] ^= 255
    damaged = tmp_path / "damaged.zst"
    damaged.write_bytes(raw)
    assert list(token_files.TokenFile(f"file://{damaged}").find(30)[0]) == [*whole("text number 30"), 1]
    with pytest.raises(Exception):
        token_files.TokenFile(f"file://{damaged}").find(31)


def test_files_are_seekable_zstandard(spark, tmp_path):
    import zstandard

    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    path = token_files.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path(), files=1)[0]["path"]
    with open(path.removeprefix("file://"), "rb") as f:
        raw = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert list(np.frombuffer(raw[:10], "<u2")) == [*whole("a b"), 1, *whole("c"), 1]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path())
    assert files == [] and token_files.read_token_digests(spark, files).count() == 0
