"""Packing documents into training sequences along a space-filling curve.

Every document gets a point in a few dimensions, the mean of random vectors of
its token ids, so documents with much the same tokens lie close together.  A
Hilbert curve through that space orders the documents; laid end to end in that
order and cut every `length` tokens, they fill all sequences but the last, and
share sequences with documents like them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.ordering import running_total
from shelfwise.llm.subwords import encoder
from shelfwise.session import cut_lineage

#: Dimensions of the projected documents, and bits of each coordinate.
DIMENSIONS = 3
COORDINATE_BITS = 12
SEED = 1_891


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below 2**bits.

    Skilling's transform ("Programming the Hilbert curve", 2004), for all points at once.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            flip = (x[d] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            key = (key << 1) | ((x[d] >> bit) & 1)
    return key


def curve_place(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document from its token ids."""
    directions = np.random.default_rng(SEED).standard_normal((2**16, DIMENSIONS)).astype(np.float32)
    means = np.stack([directions[d].mean(axis=0, dtype=np.float64) for d in ids])
    # Means of n vectors shrink with the root of n; a fixed squash keeps all of them on the grid.
    grid = (np.arctan(8 * means) / np.pi + 0.5) * 2**COORDINATE_BITS
    return hilbert_key(np.clip(grid, 0, 2**COORDINATE_BITS - 1), COORDINATE_BITS)


def pack(documents: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pieces of documents in their places in the packed sequences.

    Columns: doc_id; start (ids of the document before the piece); length; ids (binary,
    little-endian unsigned 32-bit numbers); doc_tokens; sequence_id; offset (place of
    the piece in its sequence).  A document's ids are those of its whole text followed by
    `end_id`; a null or empty text has the end id alone.  All sequences are full except
    the last one.  Repeated rows and rows without an id are packed one by one.  An empty
    table gives no pieces.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = encoder(tokenizer), np.array([end_id], "<u2").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch[start : start + 500]
                ids = [words.encode(t) + end for t in some["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].astype("Int64"),
                        "place": curve_place([np.frombuffer(d, "<u2") for d in ids]),
                        "doc_tokens": [len(d) // 2 for d in ids],
                        "ids": ids,
                    }
                )

    tokens = cut_lineage(
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInPandas(encode, "doc_id long, place long, doc_tokens long, ids binary")
        .withColumn("row", F.monotonically_increasing_id())
    )
    starts = running_total(tokens.select("row", "place", "doc_tokens"), ["place", "row"], "doc_tokens", "first")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, total, ids, first in zip(batch["doc_id"], batch["doc_tokens"], batch["ids"], batch["first"]):
                wide = np.frombuffer(ids, "<u2").astype("<u4")
                start = 0
                while start < total:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, total - start)
                    out.append((doc, start, size, wide[start : start + size].tobytes(), total, sequence, offset))
                    start += size
            pieces = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            yield pieces.astype({"doc_id": "Int64"})

    return (
        tokens.join(starts.select("row", "first"), "row")
        .select("doc_id", "doc_tokens", "ids", "first")
        .mapInPandas(
            cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
        )
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (binary), pieces (doc_id, start, length, offset) in order."""
    part = F.struct("offset", "doc_id", "start", "length", "ids")
    ordered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return ordered.select("sequence_id", joined.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
