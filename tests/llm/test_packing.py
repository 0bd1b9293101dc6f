"""Token ids against the tokenizer itself, and packings against every capacity."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import TokenIds, best_fit, pack, token_pieces, tokenizer_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_the_tokenizer(tokenizer):
    rng = random.Random(3)
    known = TokenIds(tokenizer_text())
    assert known.exact
    odd = ["İstanbul ΣΑΣ. éa", "a\x1cb\x85c d", "don't we'll x²½ 12,5", "<|endoftext|> <|endoftext|>.", "Wort!?",
           "́x .", "東京 ﬁn ǅ", "..."] + ["".join(rng.choice("aB é.,'1\n\tΣß-") for _ in range(80)) for _ in range(200)]
    for text in odd:
        assert known.encode(text.encode()) == np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@pytest.mark.parametrize("capacity", [(100, 100, 1e4), (100, 3, 1e4), (100, 100, 4000.0)])
def test_every_capacity_holds(capacity):
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 60, 3000)
    number, offset = best_fit(lengths, capacity, (1, 1, 1))
    for s in range(number.max() + 1):
        own = lengths[number == s]
        assert len(own) and own.sum() <= capacity[0] and len(own) <= capacity[1] and (own ** 2).sum() <= capacity[2]
        ends = sorted(zip(offset[number == s], own))
        assert [a for a, _ in ends] == [0, *np.cumsum([n for _, n in ends])[:-1]]
    bound = max(lengths.sum() / capacity[0], len(lengths) / capacity[1], (lengths ** 2).sum() / capacity[2])
    assert number.max() + 1 <= 1.2 * bound + 1


def test_round_trip_with_odd_rows(spark, tokenizer):
    rows = [(1, "one two three " * 50, "x"), (2, None, None), (None, "", "y"), (1, "one two three " * 50, "x"), (3, "A.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = token_pieces(docs, tokenizer_text(), max_tokens=64, keep_ids=True)
    got = pack(pieces, max_tokens=64).collect()
    want = []
    for doc, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(doc, i // 64, i, ids[i:i + 64]) for i in range(0, len(ids), 64)]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids) for r in got), key=str) == sorted(want, key=str)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in got)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert pack(token_pieces(docs.limit(0), tokenizer_text())).count() == 0
