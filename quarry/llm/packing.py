"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, as attention stays within a document). A piece goes into the
open sequence where it fits under all three and leaves the smallest weighted
remainder, longest pieces first.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.session import checkpoint
from quarry.sources.tables import read_table

MAX_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_AT_ONCE = 1 << 14
CACHED_WORDS = 300_000
#: Marks that may stand around a word; <, | and > are left out, as special tokens hold them.
MARKS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"


class _Cache(dict):
    """Computes what is missing; when full, keeps only what is asked for again."""

    def __init__(self):
        super().__init__()
        self.older = {}

    def __missing__(self, key):
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.compute(key) if found is None else found
        return found


class _Words(_Cache):
    """Token ids (little-endian, 4 bytes each) of lower-case words of letters."""

    def __init__(self, tokenizer):
        super().__init__()
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        spare = iter(range(0x100, 0x200))
        #: How byte-level tokenizers write each byte as a printable character.
        self.printable = "".join(chr(b if b in plain else next(spare)) for b in range(256))
        self.model = tokenizer.model

    def compute(self, word: str) -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.printable)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()


class TokenIds(_Cache):
    """Token ids of the pieces of a text between ASCII white space, each piece encoded once.

    Works for byte-level BPE tokenizers that lower-case and drop white space, as
    no token of theirs spans two such pieces; ``exact`` tells whether the given
    tokenizer passes that test. Anything but a word of letters with marks
    around it goes through the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = _Words(self.tokenizer)
        probe = "Ab cd, Éa \n straße. x1 (y)"
        self.exact = b"".join(self[p] for p in probe.encode().split()) == self.whole(probe)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def compute(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = text.strip(MARKS)
        low = word.lower()
        if low.isalpha() and (text.isascii() or "Σ" not in word and unicodedata.is_normalized("NFC", word)):
            before, after = text.split(word, 1)
            found = self.words[low]
            return (self[before.encode()] + found if before else found) + (self[after.encode()] if after else b"")
        return self.whole(text)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if self.exact else self.whole(text.decode())


def token_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
                 text_col: str = "text", id_col: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Token ids of every text and an end id, cut into pieces of at most ``max_tokens``.

    Returns ``id_col, piece, start, length, ids_crc32`` and, on request, ``ids``.
    Null and empty texts are one piece that holds the end id alone.
    """
    fields = [docs.select(id_col).schema[0], StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("ids_crc32", LongType())]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))
    names = [f.name for f in fields]
    end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TokenIds(tokenizer_json)
        for batch in batches:
            rows, ids = [], []
            for i, text in enumerate(batch.column(1)):
                data = known.encode(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(data), step)):
                    part = data[at:at + step]
                    rows.append((i, k, at // 4, len(part) // 4, crc32(part)))
                    if keep_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            at = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(at[:, 0])), pa.array(at[:, 1].astype(np.int32)),
                       *(pa.array(at[:, c]) for c in (2, 3, 4))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names=names)

    return docs.select(id_col, F.col(text_col).cast("binary").alias("__text")).mapInArrow(run, StructType(fields))


def best_fit(lengths: np.ndarray, capacity: Sequence[float], weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one block.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost. A
    piece that exceeds a capacity by itself gets a sequence of its own.
    """
    size = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / np.array(capacity, float)[:, None]
    weight = np.array(weights, float)[:, None]
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, ids, used = np.empty((3, len(lengths))), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = size.min(1, keepdims=True) if len(lengths) else size
    for n, i in enumerate(order.tolist()):
        if n % 256 == 0:  # forget sequences that are full even for the smallest piece
            left = np.flatnonzero((room[:, :open_] >= least - 1e-12).all(0))
            room[:, :len(left)], ids[:len(left)], open_ = room[:, left], ids[left], len(left)
        after = room[:, :open_] - size[:, i:i + 1]
        norm = np.where((after >= -1e-12).all(0), (weight * after * after).sum(0), np.inf)
        k = int(norm.argmin()) if open_ else -1
        if k < 0 or norm[k] == np.inf:
            k, room[:, open_], ids[open_] = open_, 1 - size[:, i], made
            open_, made = open_ + 1, made + 1
        else:
            room[:, k] = after[:, k]
        number[i], offset[i] = ids[k], used[ids[k]]
        used[ids[k]] += lengths[i]
    return number, offset


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: int | None = None,
         max_attention: float | None = None, weights: Sequence[float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``max_tokens``.

    Without limits of their own, documents and attention cost are bounded by what
    a full sequence can hold. Pieces are dealt evenly to blocks of about 16,000,
    each packed by one task, so a block wastes at most its last few sequences and
    memory does not depend on the table. Nothing else of a row is read, so
    repeated rows and null ids are packed like others.
    """
    pieces = checkpoint(pieces)
    blocks = max(1, round(pieces.count() / PIECES_AT_ONCE))
    capacity = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        number, offset = best_fit(block["length"].to_numpy(), capacity, weights)
        block["sequence_id"] = block["sequence_id"] * (1 << 32) + number
        return block.assign(offset=offset)

    dealt = pieces.withColumn("sequence_id", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    schema = StructType([*dealt.schema.fields, StructField("offset", LongType())])
    return dealt.groupBy("sequence_id").applyInPandas(run, schema)


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file as text; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), tokenizer_text()))
