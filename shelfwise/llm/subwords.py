"""Subword ids of whole texts, with the words of a task encoded once each.

The tokenizer splits at white space before anything else, so the ids of a text
are those of its words in turn.  Most words of a large text occur again and
again; keeping their ids makes a corpus several times faster to encode.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Words that an encoder remembers before it starts afresh; about 80 MB.
MEMORY_WORDS = 400_000
#: Marks that the tokenizer parts from the letters before them; the apostrophe has rules of its own.
MARKS = string.punctuation.replace("'", "")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class Encoder(dict):
    """Maps a word to the bytes of its ids (16 bits each)."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 2**16:
            raise ValueError(f"{path} has more ids than 16 bits hold")
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[word] = ids = self.spell(word)
        return ids

    def spell(self, word: str) -> bytes:
        """Ids of one word, which is not remembered."""
        if word.isascii() and word.isalpha():
            # One run of letters is one piece for the tokenizer, so its model can be asked directly.
            return array("H", [t.id for t in self.model.tokenize(word.lower())]).tobytes()
        core = word.rstrip(MARKS)
        # Lower-casing İ leaves a combining dot, which the tokenizer takes together with a mark after it.
        if core != word and core.isalpha() and "İ" not in core:
            return self[core] + self[word[len(core) :]]
        if word.isalpha() and unicodedata.is_normalized("NFC", word) and "İ" not in word and "Σ" not in word:
            # As above, but not with the two letters that Python lower-cases in another way.
            piece = word.lower().encode().decode("latin-1").translate(self.letters)
            return array("H", [t.id for t in self.model.tokenize(piece)]).tobytes()
        return array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as 16-bit numbers; none for null."""
        # Null bytes and the like stay inside words; only the two commonest separators are cut here.
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def encoder(path: str) -> Encoder:
    """This process's encoder for the file; tasks that run one after another share what it remembers."""
    return Encoder(path)
