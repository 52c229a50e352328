"""Token ids of documents in compressed files that give up single documents.

A file is a row of independent zstandard frames, one per document in ascending
order of document id, then one frame that lists the ids, then a seek table in
the format of seekable zstandard files: sizes and a checksum of every frame.  A
reader takes the table from the file's end, finds a document's frame by its id
and decompresses that frame alone.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
#: Words kept with their ids in each Python worker; more are encoded again.
KNOWN_WORDS = 1_000_000

#: Letters, then marks that no tokenizer joins to them.
PLAIN_WORD = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?*&$%#|]*)")

_known: dict[str, dict[str, bytes]] = {}


def word_encoder(path: str, width: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as bytes of dtype ``width``.

    For tokenizers that drop white space: pieces between blanks are encoded
    apart and remembered, which gives the ids of the whole text because no
    token crosses a blank.  A word of plain letters goes straight to the
    tokenizer's model where its pre-tokenizer would leave it in one piece.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known = _known.setdefault(path + width, {})
    small = "".join(map(chr, [*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]))
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    spelled = str.maketrans({c: split(c)[0][0] for c in small}) if len(split(small)) == 1 else None
    lowers = tokenizer.encode("TH", add_special_tokens=False).ids == tokenizer.encode("th", add_special_tokens=False).ids

    def encoded(word: str) -> bytes:
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, width).tobytes()

    def learn(word: str) -> bytes:
        parts = PLAIN_WORD.fullmatch(word) if spelled and lowers else None
        if not parts:
            return encoded(word)
        letters, marks = parts[1].lower(), parts[2]
        found = known.get(letters)
        if found is None:
            ids = [t.id for t in tokenizer.model.tokenize(letters.translate(spelled))]
            found = known[letters] = np.array(ids, width).tobytes()
        if marks and marks not in known:
            known[marks] = encoded(marks)
        return found + known[marks] if marks else found

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(known) > KNOWN_WORDS:
            known.clear()
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for word in words:
                if word not in known:
                    known[word] = learn(word)
        return b"".join([known[w] for w in words])

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> list[dict]:
    """Encode every document and write the ids as seekable files in ``folder``.

    ``folder`` is a new folder on storage that all executors reach, given as a
    URI.  Each document's ids end with ``end_id``; a null text counts as empty.
    Null document ids come first, and rows that share an id stay next to each
    other.  Returns one entry per file, in order: its ``path`` and ``documents``
    and ``tokens`` counts.  A repeated task writes the same file again under a
    name of its own and moves it into place when it is complete.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(F.col(id_col).cast("bigint"),
                                           [i / files for i in range(1, files)] or [0.5], 10_000)).first()[0] or []
    edges = np.unique(np.array(cuts, np.int64)) if files > 1 else np.zeros(0, np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        width = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        to_ids, end = word_encoder(tokenizer, width), np.array([end_id], width).tobytes()
        pack = zstandard.ZstdCompressor(level=3, write_checksum=False)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                raw = [to_ids(t or "") + end for t in part.column(1).to_pylist()]
                ids = part.column(0)
                place = np.where(np.array(ids.is_null()), 0,
                                 np.searchsorted(edges, np.array(ids.fill_null(0)), "right"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(place, pa.int32()), ids, pa.array([pack.compress(x) for x in raw], pa.binary()),
                    pa.array([len(x) for x in raw], pa.int64()),
                    pa.array([xxhash.xxh64_intdigest(x) & 0xFFFFFFFF for x in raw], pa.int64()),
                    pa.array([len(x) // int(width[2:]) for x in raw], pa.int64())],
                    ["place", "id", "frame", "size", "checksum", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        number = TaskContext.get().partitionId()
        name, own = f"{root}/tokens-{number:06d}.zst", f"{root}/.{uuid.uuid4().hex}"
        table, ids, tokens, out = [], [], 0, None
        for batch in batches:
            for _, key, frame, size, checksum, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or store.open_output_stream(own)
                out.write(frame)
                table.append((len(frame), size, checksum))
                ids.append(key)
                tokens += n
        if out:
            raw = np.array([x or 0 for x in ids], "<i8").tobytes() + bytes(x is not None for x in ids)
            frame = zstandard.ZstdCompressor().compress(raw)
            out.write(frame)
            table.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
            entries = b"".join(struct.pack("<III", *x) for x in table)
            out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
                      + struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE))
            out.close()
            store.move(own, name)
            yield pa.RecordBatch.from_pydict({"number": [number], "name": [os.path.basename(name)],
                                              "documents": [len(ids)], "tokens": [tokens]})

    store, root = pafs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    encoded = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(
        encode, "place int, id bigint, frame binary, size bigint, checksum bigint, tokens bigint")
    found = (encoded.repartitionById(files, "place").sortWithinPartitions(F.col("id").asc_nulls_first(), "checksum")
             .mapInArrow(write, "number bigint, name string, documents bigint, tokens bigint").collect())
    return [{"path": f"{folder}/{r.name}", "documents": r.documents, "tokens": r.tokens} for r in sorted(found)]


class TokenFile:
    """One file of token ids; decompresses only the documents asked for."""

    def __init__(self, path: str, width: str = "<u2"):
        store, root = pafs.FileSystem.from_uri(path)
        self.width, self.file = width, store.open_input_file(root)
        size = self.file.size()
        self.file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(self.file.read(12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        raw = self.frame(count - 1)
        self.known = np.frombuffer(raw[8 * (count - 1):], bool)
        self.ids = np.frombuffer(raw[:8 * (count - 1)], "<i8")

    def frame(self, i: int) -> bytes:
        self.file.seek(int(self.starts[i]))
        raw = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.table[i, 0])),
                                                      max_output_size=int(self.table[i, 1]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"frame {i} is damaged")
        return raw

    def tokens(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of the file."""
        return np.frombuffer(self.frame(i), self.width)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every row with this document id."""
        skip = int((~self.known).sum())
        first, last = (skip + int(np.searchsorted(self.ids[skip:], doc_id, side)) for side in ("left", "right"))
        return [self.tokens(i) for i in range(first, last)]


def read_token_digests(spark: SparkSession, files: list[dict], width: str = "<u2") -> DataFrame:
    """Per document in the files: where its ids start among all ids, their number and their CRC-32."""
    starts = np.concatenate(([0], np.cumsum([f["tokens"] for f in files], dtype=np.int64)))
    rows = [(i, f["path"], int(s)) for i, (f, s) in enumerate(zip(files, starts, strict=False))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path, width)
                for at in range(0, len(file.ids), 4096):
                    found = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
                    for i in range(at, min(at + 4096, len(file.ids))):
                        ids = file.tokens(i)
                        for k, v in zip(found, (int(file.ids[i]) if file.known[i] else None, start, len(ids),
                                                zlib.crc32(ids.astype("<u4").tobytes())), strict=True):
                            found[k].append(v)
                        start += len(ids)
                    yield pa.RecordBatch.from_pydict(found, pa.schema([(k, pa.int64()) for k in found]))

    paths = spark.createDataFrame(rows, "number int, path string, start bigint")
    return paths.repartitionById(max(1, len(rows)), "number").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents and report what the files hold.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = run_dir(spark, "token_files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    files = write_token_files(read_table(spark, base, "documents"), folder,
                              os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_digests(spark, files)
