"""Words and word codes shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters. In UTF-8 those
are the very bytes at which ``bytes.split()`` splits, so words are taken from encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Words remembered by one task; bounds memory, not results.
REMEMBERED_WORDS = 200_000
_COPIED = 128


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def helper_name(table: DataFrame) -> str:
    """A column name that ``table`` does not have, whatever its case."""
    return "_" * (1 + max(len(name) for name in table.columns))


def whole_text(column: str | Column = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def encoded(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column, NULL as empty; few texts are copied at a time."""
    for start in range(0, len(column), _COPIED):
        yield from (value or b"" for value in column.slice(start, _COPIED).cast(pa.binary()).to_pylist())


class WordCodes(dict):
    """A 64-bit code for every word, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each run of ``size`` neighbouring words."""
    runs = len(codes) - size + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(runs, np.uint64)
    for place in range(size):
        mixed = (mixed ^ codes[place:place + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed
