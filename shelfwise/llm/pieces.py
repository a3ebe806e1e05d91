"""SentencePiece ids of whole texts, with the bytes of the text that each piece stands for.

A SentencePiece model may rewrite characters before it looks for pieces: its file holds a
compiled map (a double-array trie) from strings to their replacements, of which the longest
match counts.  Here that step is done apart, and notes for every byte that it writes which
byte of the text it comes from; so every piece can be traced back to the original.  The
library then only merges pieces, on text that it leaves as it is.

Where the model keeps words apart, each word is encoded once per task and remembered.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import slices

#: Words that an encoder remembers before it starts afresh; about 80 MB.
MEMORY_WORDS = 400_000
#: The character that stands for a space inside pieces.
SPACE = "▁"
_WORD = re.compile(" *[^ \n]+| +|\n")


def model_path(path: str | None = None) -> str:
    """The given model file, or piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> dict[int, bytes | int]:
    """Fields of a protocol-buffer message by number; the last one where a number repeats."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if message[at - 1] < 128:
                return value

    while at < len(message):
        key = number()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            found[key >> 3] = number()
        else:
            size = number() if size is None else size
            found[key >> 3] = message[at : at + size]
            at += size
    return found


class CharacterMap:
    """The compiled map of a model: the longest string it rewrites at a place in a text."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Bytes that are rewritten from `at` on, and what they become; (0, b"") if nothing is."""
        units, found = self.units, (0, -1)
        if not units:
            return 0, b""

        def below(place: int) -> int:
            return place ^ ((units[place] >> 10) << ((units[place] & 512) >> 6))

        place = below(0)
        for end in range(at, len(text)):
            place ^= text[end]
            if units[place] & 0x800000FF != text[end]:
                break
            leaf, place = units[place] >> 8 & 1, below(place)
            if leaf:
                found = end + 1 - at, units[place] & 0x7FFFFFFF
        size, start = found
        return size, self.replacements[start : self.replacements.index(b"\0", start)] if size else b""


class PieceEncoder(dict):
    """Maps a word to the ids of its pieces and the bytes that each stands for (pairs of 32-bit numbers)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            model = file.read()
        rules = _fields(_fields(model).get(3, b""))
        self.map = CharacterMap(rules.get(2, b""))
        # Both settings are on unless a model says otherwise.
        self.leading_space, self.single_spaces = rules.get(3, 1), rules.get(4, 1)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Later fields override earlier ones: no map, no leading space, spaces as they are.
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model + bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0]))
        pieces = [self.library.id_to_piece(n) for n in range(self.library.get_piece_size())]
        byte = [self.library.is_byte(n) for n in range(len(pieces))]
        if sum(byte) < 256 or _fields(_fields(model).get(2, b"")).get(24):
            raise ValueError(f"{path} lacks pieces for single bytes or marks the ends of words")
        self.sizes = np.array([1 if b else len(p.replace(SPACE, " ").encode()) for p, b in zip(pieces, byte)], "<u4")
        plain = not self.map.units and not self.single_spaces
        self.by_word = plain and not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        ids = np.array(self.merger.encode(word), "<u4")
        self[word] = pairs = np.stack([ids, self.sizes[ids]], 1).tobytes()
        return pairs

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model rewrites it, and for each of its bytes the byte of the text it comes from, then the end."""
        data, out, origins, at = text.encode(), bytearray(), [], 0
        begin = None  # byte before which the text has nothing but spaces to be dropped
        space = SPACE.encode()
        while at < len(data):
            size, new = self.map.longest(data, at)
            if size:
                new = new.replace(space, b" ")
                source = [at] * len(new)
            elif data.startswith(space, at):
                size, new, source = 3, b" ", [at]
            else:
                size = 1
                while at + size < len(data) and data[at + size] & 192 == 128:
                    size += 1
                new, source = data[at : at + size], range(at, at + size)
            if begin is None and not (self.single_spaces and new == b" "):
                begin = at
            for byte, origin in zip(new, source):
                if not (self.single_spaces and byte == 32 and (not out or out[-1] == 32)):
                    out.append(byte)
                    origins.append(origin)
            at += size
        if self.leading_space and begin is not None:
            out[:0], origins[:0] = b" ", [begin]
        if self.single_spaces and out.endswith(b" "):
            out.pop()
            at = origins.pop()
        return bytes(out), np.array([*origins, at], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and where in the text's UTF-8 bytes each starts, followed by where the last one ends."""
        if self.by_word and SPACE not in text:
            if not text:
                return np.zeros(0, "<u4"), np.zeros(1, np.int64)
            words = _WORD.findall(" " + text if self.leading_space else text)
            pairs = np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4").reshape(-1, 2)
            bounds = np.concatenate(([0], np.cumsum(pairs[:, 1], dtype=np.int64)))
            return pairs[:, 0], np.maximum(bounds - self.leading_space, 0)
        plain, origins = self.normalised(text)
        ids = np.array(self.merger.encode(plain.decode()), "<u4")
        return ids, origins[np.concatenate(([0], np.cumsum(self.sizes[ids], dtype=np.int64)))]


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for the file; tasks that run one after another share what it remembers."""
    return PieceEncoder(path)


def encode_and_decode(documents: DataFrame, doc_id: str, text: str, model: str) -> DataFrame:
    """One row per document: doc_id, ids, starts, ends and decoded.

    `ids` are those of the whole text and the model's end id.  `starts` and `ends` give the bytes
    of the text (UTF-8) that each piece stands for; the end id stands for none.  A character that
    is spelled in byte pieces is shared out among them.  `decoded` is the text that the ids stand
    for.  A null or empty text has the end id alone.  Repeated rows and rows without an id are
    encoded one by one, and an empty table gives an empty one.
    """
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = np.array([encoder.library.eos_id()], "<u4")
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text").to_pylist()):
                found = [encoder.encode(t) for t in texts]
                ids = [np.concatenate([i, end]) for i, _ in found]
                lists = [ids, [b for _, b in found], [np.append(b[1:], b[-1]) for _, b in found]]
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(i) for i in ids]))), pa.int32())
                columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in lists]
                decoded = pa.array([encoder.library.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), *columns, decoded], ["doc_id", "ids", "starts", "ends", "decoded"]
                )
                done += len(texts)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, schema)
