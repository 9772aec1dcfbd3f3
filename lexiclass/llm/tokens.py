"""Token ids of whole texts, encoded inside Arrow batches."""

from __future__ import annotations

import itertools
import os
import re
import struct
from collections.abc import Iterator

import pandas as pd

#: Encoded words a Python worker remembers before it forgets the oldest; bounds its memory only.
WORDS_KEPT = 1_000_000

#: Characters of text in one frame where a step gathers results from all its texts.
BATCH_CHARS = 8_000_000

#: A mark that ends a word and stands alone, so it is always a token run of its own.
LONE_MARK = re.compile(r"([a-zA-Z])([.,]) ")

_ENCODERS: dict[int, WordEncoder] = {}


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer, read once where the job starts and sent along with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Encodes texts word by word with a tokenizer that drops white space.

    Such a tokenizer never joins characters across a space, so a text's ids are those of its
    words in a row. The mapping holds the ids of the words met so far; a new word is encoded
    when it is first looked up.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        """One encoder per Python worker, kept from task to task."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self) > WORDS_KEPT:
            for word in list(itertools.islice(self, WORDS_KEPT // 4)):
                del self[word]
        if text.isascii() and "<|" not in text:  # the tokenizer lowers letters itself, but not in special tokens
            text = text.lower()
        words = LONE_MARK.sub(r"\1 \2 ", text.replace("\n", " ")).split(" ")
        return b"".join(map(self.__getitem__, words))


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 256, chars: int = 0) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``, so that work arrays stay small.

    With ``chars`` a frame also ends once the lengths of its ``text`` column add up to that many.
    """
    for batch in batches:
        start = 0
        upto = batch["text"].str.len().fillna(0).cumsum().to_numpy() if chars else None
        while start < len(batch):
            end = min(start + rows, len(batch))
            if chars:
                end = min(end, int(upto.searchsorted(upto[start] + chars, "right")))
            yield batch.iloc[start:end]
            start = end
