"""Texts of a batch as one run of bytes, so that numpy can look at all their words at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text that are looked at together; bounds the memory of a batch.
SLICE_CHARS = 2_000_000
PAD = 16

_WORD = np.zeros(256, bool)
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _WORD[_a:_b] = True
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about `SLICE_CHARS` characters; a longer text has a list of its own."""
    some, size = [], 0
    for text in texts:
        text = text or ""
        if some and size + len(text) > SLICE_CHARS:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def joined(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each ended by a line feed, and where each text starts; `PAD` line feeds stand around them."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    starts = PAD + np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    return np.frombuffer(b"\n" * PAD + b"\n".join(parts) + b"\n" * (PAD + 1), np.uint8), starts.astype(np.int64)


def eight_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, 0, (1,))[at]


def word_hashes(data: np.ndarray, starts: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, ...]:
    """Hash of each word, a hash of its first `prefix` bytes, and the number of the first word of each text.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
    Words of up to 16 bytes have the same hash only by chance; longer ones are told by
    their first and last eight bytes and their length.
    """
    word = _WORD[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    size = end - begin
    head = eight_bytes(data, begin) & _KEEP[np.minimum(size, 8)]
    tail = np.where(size > 8, eight_bytes(data, end - 8), np.uint64(0))
    whole = mixed(head * np.uint64(0x9E3779B97F4A7C15) ^ tail * np.uint64(0xC2B2AE3D27D4EB4F) ^ size.astype(np.uint64))
    first = mixed((head & _KEEP[prefix]) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))
    return whole, first, np.searchsorted(begin, starts)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their high bits folded into the low ones."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive starts; the last start is the end of all."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    out = np.add.reduceat(padded, starts[:-1], axis=0, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    out[starts[1:] == starts[:-1]] = 0
    return out


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id's decimal text, modulo the divisor: a split into parts that never depends on the rows around."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def crc_remainder(doc_id: int, divisor: int) -> int:
    """`remainder` for one id in Python."""
    return zlib.crc32(str(doc_id).encode()) % divisor
