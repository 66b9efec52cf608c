"""Token ids of whole texts, one tokenizer call for each new piece of a word.

The word tokenizer drops white space, splits letters from everything else and lower-cases, so the
ids of a text are those of its pieces in turn. Processes remember the ids of words, and of pieces as
words of their own; most repeat. Large vocabularies consist mostly of words that occur once, so a process
that remembers many words adds others only from their second use on.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradebook.llm.text import encoded, whole_text

WORD_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Words remembered by a process; bounds memory, not results.
REMEMBERED = 250_000
REMEMBERED_AT_ONCE = 50_000
_SEEN = 1 << 22  # places that mark words by their hash as seen before
# Letters, or a run of anything else. A run that ends in an apostrophe may begin a contraction, which
# the tokenizer keeps together, so it takes the rest of the word along.
_PIECES = re.compile(r"[^\W\d_]+|(?:[\W\d_])+(?:(?<=').+)?", re.DOTALL)


class _Letters(dict):
    """How the tokenizer's model spells each letter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: str) -> str:
        found = self[letter] = self.spell(letter)[0][0]
        return found


class _PieceTokens:
    """Token ids of a piece of a word as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _Letters(tokenizer)

    def ids(self, piece: str) -> bytes:
        if piece.isalpha() and piece.islower():  # nothing to normalise or split
            spelt = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece))
            ids = [token.id for token in self.model.tokenize(spelt)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Token ids of each word as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.pieces, self.seen = _PieceTokens(Tokenizer.from_file(path)), bytearray(_SEEN)

    def __missing__(self, word: bytes) -> bytes:
        plain = word.decode()
        if "<|" in plain or not unicodedata.is_normalized("NFC", plain):
            found = self.pieces.ids(plain)  # special tokens and accents reach across pieces
        else:
            parts = _PIECES.findall(word.lower().decode())
            found = self.pieces.ids(parts[0]) if len(parts) == 1 else b"".join(self[part.encode()] for part in parts)
        place = hash(word) % _SEEN
        if len(self) >= REMEMBERED_AT_ONCE and not self.seen[place]:
            self.seen[place] = 1
        elif len(self) < REMEMBERED:
            self[word] = found
        return found

    def ids(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The one :class:`WordTokens` of a process for the tokenizer at ``path``."""
    return WordTokens(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text; NULL counts as empty."""

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_tokens(path)
        for batch in texts:
            yield pa.array([len(words.ids(text)) // ID_BYTES for text in encoded(batch)], pa.int64())

    return count(whole_text(text))
