"""Packing documents into training sequences whose lengths are powers of two.

Each document is cut into full sequences and then into the binary digits of what is
left, so a sequence never crosses documents and never needs padding.  Sequences of one
length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.sources.files import read_table

MAX_TOKENS = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# What the words that a worker remembers may take.  Frequent words come early; once the
# memory is full, other words are encoded each time.
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 200  # of an entry beside its word and ids
LONGEST_REMEMBERED = 64
# Bytes of text that are looked up at once, and of ids after which finished pieces are handed on.
TEXT_AT_ONCE = 1 << 16
IDS_AT_ONCE = 4 << 20

# A comma or full stop between a letter and a space is always a token of its own.
_END_OF_WORD = re.compile(rb"(?<=[a-z])([,.])(?= )")


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and case.

    The vocabulary never joins text across white space, so the ids of a text are those
    of its words in order.  Words recur, and their ids are kept as bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._room = REMEMBERED_BYTES

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        content = (text or "").encode().lower().replace(b"\n", b" ")
        ids, start = [], 0
        while start < len(content):
            stop = content.find(b" ", start + TEXT_AT_ONCE)
            stop = len(content) if stop < 0 else stop
            ids.append(self._ids(content[start:stop] + b" "))
            start = stop + 1
        return b"".join(ids)

    def _ids(self, content: bytes) -> bytes:
        words = _END_OF_WORD.sub(rb" \1", content).split(b" ")
        ids = list(map(self._known.get, words))
        if None in ids:
            new = self._encode(list({w for w, known in zip(words, ids, strict=True) if known is None}))
            ids = [new[w] if known is None else known for w, known in zip(words, ids, strict=True)]
            if self._room > 0:
                kept = {w: i for w, i in new.items() if len(w) <= LONGEST_REMEMBERED}
                self._known.update(kept)
                self._room -= sum(len(w) + len(i) + ENTRY_BYTES for w, i in kept.items())
        return b"".join(ids)

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, from one call for all of them."""
        encoded = self._tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        owners = np.array(encoded.word_ids, dtype=np.int64)
        ends = (4 * np.searchsorted(owners, np.arange(len(words) + 1))).tolist()
        return {word: ids[ends[i] : ends[i + 1]] for i, word in enumerate(words)}


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, which keeps its known words from task to task."""
    return WordEncoder(path)


def binary_pieces(tokens: int, most: int = MAX_TOKENS) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: full ones, then falling powers of two."""
    pieces = [(start, most) for start in range(0, tokens - most + 1, most)]
    start = len(pieces) * most
    while start < tokens:
        length = 1 << ((tokens - start).bit_length() - 1)
        pieces.append((start, length))
        start += length
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, ``length`` names
    the bucket, and ``start`` is the place in the document.  Every document ends with
    the id 1; a null or empty text is that id alone.  Repeated rows are packed each on
    their own.  ``tokenizer_path`` must be readable on every worker.
    """

    schema = docs.select(id_col).schema.add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path), np.array([END_ID], dtype="<u4").tobytes()

        def finished() -> pa.RecordBatch:
            columns = [part.column(0).take(pa.array([r[0] for r in rows], pa.int64()))]
            columns += [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.binary(), pa.int64()], 1)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for part in parts:
            rows, held = [], 0
            for doc, text in enumerate(part.column(1)):
                ids = encode(text.as_py()) + end
                tokens = len(ids) // 4
                for at, n in binary_pieces(tokens):
                    rows.append((doc, at, n, ids[4 * at : 4 * (at + n)], tokens))
                    held += 4 * n
                    if held >= IDS_AT_ONCE:
                        yield finished()
                        rows, held = [], 0
            yield finished()

    pieces = docs.select(id_col, text_col).mapInArrow(batches, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The sequences of ``docs`` with a checksum in place of their ids; ``TOKENIZER_DIR`` names the vocabulary folder."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return packed_sequences(read_table(spark, tables, "documents"))
