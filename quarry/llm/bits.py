"""Tables of bytes or bits that tasks look hashes up in; their size is fixed, whatever the size of the corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of bits takes 16 MB, and so does one of bytes with three binary digits less.
BITS = 27
BLOCK = 17


def byte_table(hashes: DataFrame, bits: int, packed: bool = False) -> np.ndarray:
    """The largest ``level`` (1 to 255) of all rows whose ``hash`` (long) begins with the same ``bits`` bits.

    With ``packed`` the table only tells whether there is a row, in one bit.
    """
    def pack(block: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros(1 << BLOCK, np.uint8)
        cells[block["cell"]] = block["level"]
        return pd.DataFrame({"block": block["block"][:1], "cells": [(np.packbits(cells) if packed else cells).tobytes()]})

    place = F.shiftrightunsigned("hash", 64 - bits)
    level = F.lit(1) if packed else F.col("level")
    blocks = (hashes.groupBy(F.shiftright(place, BLOCK).alias("block"), place.bitwiseAND(F.lit((1 << BLOCK) - 1)).alias("cell"))
              .agg(F.max(level).alias("level")).groupBy("block").applyInPandas(pack, "block long, cells binary"))
    table = np.zeros((1 << bits - BLOCK, (1 << BLOCK) // (8 if packed else 1)), np.uint8)
    for row in blocks.toLocalIterator():
        table[row.block] = np.frombuffer(row.cells, np.uint8)
    return table.reshape(-1)


def has_bit(table: np.ndarray, hashes: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Whether the packed ``table`` has a bit for each unsigned hash."""
    bit = hashes >> np.uint64(64 - bits)
    return (table[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8) & 128) > 0
