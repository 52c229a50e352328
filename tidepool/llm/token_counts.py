"""Numbers of tokens of whole texts, without keeping the tokens.

An Arrow function gets texts and returns lengths only.  It encodes consecutive
texts in batches of about equal bytes, and cuts long texts where no token can
reach across, so memory follows neither the number of rows nor the longest text.
Where a tokenizer drops white space, words are encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table

VOCABULARY = "word_bpe_49k.json"
#: UTF-8 bytes that are encoded together; longer texts are cut into parts of about this size.
BATCH_BYTES = 1 << 18
#: Words kept with their counts in each Python worker, and the longest of them; others are encoded again.
KNOWN_WORDS, WORD_LENGTH = 1_000_000, 64
#: Documents with more tokens do not fit into one training sequence.
TOKEN_LIMIT = 2048

#: A blank between letters or digits.
BLANK = "(?<=[^\\W_]) (?=[^\\W_])"
#: Marks that end clauses in scripts without blanks.
CLAUSE_ENDS = "。！？，、；："

_known: dict[str, dict[str, int]] = {}


def batch_encoder(path: str) -> tuple[Callable[[list[str]], list[int]], re.Pattern | None, bool]:
    """For the tokenizer in file ``path``: a counter of tokens, where texts may be cut, and whether a cut drops a blank.

    ``.model`` files belong to sentencepiece, others to tokenizers.  Tokenizers
    that put a blank before every text take the next part without its own.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)

        def encode(texts: list[str]) -> list[list[int]]:
            return pieces.encode(texts, num_threads=1)

        count = lambda texts: [len(ids) for ids in encode(texts)]
        ends = []
    else:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

        count = lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        split = tokenizer.pre_tokenizer
        ends = [c for c in CLAUSE_ENDS if split and len(split.pre_tokenize_str(f"字{c}字")) == 3]

    whole, first, kept, bare = encode(["to be", "to", " be", "be"])
    if whole not in (first + kept, first + bare):
        return count, None, False
    cuts = BLANK + (f"|(?<=[{''.join(ends)}])(?=[^\\W_])" if ends else "")
    return count, re.compile(cuts), whole != first + kept


def parts(text: str, cuts: re.Pattern | None, drop_blank: bool, size: int) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters, cut at the next safe place; whole if there is none."""
    start = 0
    while cuts and len(text) - start > size and (cut := cuts.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end() if drop_blank else cut.start()
    yield text[start:]


def text_counter(path: str, batch_bytes: int = BATCH_BYTES) -> Callable[[Iterable[str]], list[int]]:
    """A function from texts to their numbers of tokens that encodes about ``batch_bytes`` at once."""
    lengths, cuts, drop_blank = batch_encoder(path)

    def count(texts: Iterable[str]) -> list[int]:
        total, waiting, owners, size = [], [], [], 0

        def flush() -> None:
            for row, n in zip(owners, lengths(waiting), strict=True):
                total[row] += n

        for row, text in enumerate(texts):
            total.append(0)
            for part in parts(text, cuts, drop_blank, batch_bytes // 4):
                waiting.append(part)
                owners.append(row)
                size += len(part.encode())
                if size >= batch_bytes:
                    flush()
                    waiting, owners, size = [], [], 0
        flush()
        return total

    return count


def drops_blanks(path: str) -> bool:
    """Whether no token of the tokenizer in file ``path`` holds or depends on white space."""
    if path.endswith(".model"):
        return False
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    blank, line, whole, first, kept, bare = [
        tokenizer.encode(t, add_special_tokens=False).ids for t in (" ", "\n", "to \n be", "to", " be", "be")]
    added = tokenizer.get_added_tokens_decoder().values()
    return not (blank or line) and kept == bare and whole == first + bare and not any(re.search(r"\s", t.content) for t in added)


def word_counter(path: str, batch_bytes: int = BATCH_BYTES) -> Callable[[Iterable[str]], list[int]]:
    """Like :func:`text_counter`, for tokenizers that drop white space: what lies between blanks is counted apart."""
    count, known = text_counter(path, batch_bytes), _known.setdefault(path, {})

    def tokens(text: str) -> int:
        words = text.replace("\n", " ").split(" ")
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in dict.fromkeys(words) if w not in known and len(w) <= WORD_LENGTH]
        known.update(zip(new, count(new), strict=True))
        return sum(known[w] for w in words if len(w) <= WORD_LENGTH) + sum(count(w for w in words if len(w) > WORD_LENGTH))

    return lambda texts: [tokens(t) for t in texts]


def token_count(text: str | Column, tokenizer: str, batch_bytes: int = BATCH_BYTES) -> Column:
    """The number of tokens of each whole text; null and empty texts have none.

    No tokens are added at either end.  Strings of special tokens inside a text
    count as the tokenizer's library has it by default.  ``tokenizer`` is a
    file that every executor can open.
    """
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = (word_counter if drops_blanks(tokenizer) else text_counter)(tokenizer, batch_bytes)
        for texts in batches:
            yield pa.array(counts(t.as_py() or "" for t in texts), pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence of 2,048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokens = token_count("text", os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_table(spark, base, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
