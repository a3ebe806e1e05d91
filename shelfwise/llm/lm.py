"""Scoring texts with a small causal self-attention model.

The model reads subword ids.  Each position looks back over its context window
with masked attention, and the result gives a distribution over classes of ids;
inside a class an id has its share of the class in the training text.  Windows
overlap: each scores only its second half, so every id is scored once and with at
least half a window of context.

All words of the training texts are counted first.  From these counts follow how often each id
occurs, and its class: ids that stand beside alike ones inside words share one.  Then tasks train
copies of the model on all training texts, each on its own part, and the copies are averaged.

A word is spelled by its ids, the chance that a word ends after the last of them and not
before, and the share of this spelling among words with the same ids (the tokenizer ignores
case).  A small model can't know how frequent each word is, so a word's probability is a fixed
mixture of that and of the word's share of the training text.  Both parts sum to at most one
over all words, so the mixture does too.
"""

from __future__ import annotations

import copy
import math
import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.subwords import encoder
from shelfwise.llm.textbytes import slices
from shelfwise.session import cut_lineage

#: Positions that a window scores; it looks back over as many more.
SPAN = 8
#: Ids with parameters of their own (the rest share one row), classes of ids, and those of them that are single ids.
OWN_IDS, CLASSES, SINGLE = 6000, 128, 64
KEY, HIDDEN = 16, 32
BATCH, RATE = 8192, 0.01
#: Ids of the tokenizer that stand before and after a text.
START_ID, END_ID = 49406, 49407
#: Numbers that sum up the ids before an id, and as many for those after it.
BESIDE = 24
#: Copies of the model that are averaged in one task.
AVERAGED = 32
#: Shares of the spellings with the same ids: lower case, a capital first, other capitals, anything else.
#: The last two are shared out among all texts of a word's length.
PLAIN, TITLE, CASED, OTHER = 0.98, 0.015 / 3, 0.004, 0.001
#: Weight of the word counts in the mixture.
COUNTED = 0.35
#: Most frequent words, whose counts every task holds; the others are joined.
HEAD_WORDS = 100_000
#: Words that a task remembers the ids of.
MEMORY_WORDS = 150_000
#: Counts as a word; no UTF-8 text contains this byte.
END_WORD = b"\xff"
SEED = 4_099
#: Largest logit; exponentials of it still add up in 32 bits.
MOST = 60


def _laid_out(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids in blocks of SPAN, a block of start ids before each text, and the place before each id.

    A window is a block and the one before it, so windows overlap without being copied.
    """
    blocks = -(-sizes // SPAN) + 1
    begin = (np.cumsum(blocks) - blocks) * SPAN
    place = np.repeat(begin + SPAN - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))
    flat = np.full(int(blocks.sum()) * SPAN + 1, START_ID, np.int32)
    flat[place + 1] = ids
    return flat, place


def _pairs(rows: np.ndarray) -> np.ndarray:
    """Each block of SPAN rows but the first, together with the one before it, as a view."""
    return np.lib.stride_tricks.as_strided(
        rows, (len(rows) // SPAN - 1, 2 * SPAN, rows.shape[1]), (SPAN * rows.strides[0], *rows.strides), writeable=False
    )


@dataclass
class AttentionModel:
    """Parameters by row of id, attention bias by distance, output weights, and the classes of ids."""

    row: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    level: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    def tables(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.own, self.bias, self.out, self.level]

    def log10(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of every id of the texts, given the ids before it in its text.

        `ids` holds the texts end to end, `sizes` their lengths.
        """
        flat, place = _laid_out(ids, sizes)
        rows = self.row.take(flat[:-1])
        found = np.empty(len(rows))
        step = 512 * SPAN
        for start in range(SPAN, len(rows), step):
            target = flat[start + 1 : start + step + 1]
            logits = self._logits(rows[start - SPAN : start + step])
            np.minimum(logits, MOST, out=logits)
            picked = logits.ravel().take(np.arange(0, logits.size, CLASSES) + self.class_of.take(target))
            np.exp(logits, out=logits)
            total = logits @ np.ones(CLASSES, logits.dtype)
            found[start : start + step] = picked - np.log(total) + self.log_share.take(target)
        return found[place] / np.log(10)

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        """Class logits after each row but the first SPAN."""
        count = len(rows) // SPAN - 1
        query, key, value = (t.take(rows, axis=0) for t in (self.query, self.key, self.value))
        near = np.matmul(query[SPAN:].reshape(count, SPAN, KEY), _pairs(key).transpose(0, 2, 1))
        near += _biases(self.bias)
        np.exp(np.minimum(near, MOST, out=near), out=near)
        hidden = np.matmul(near, _pairs(value))
        hidden /= (near.reshape(-1, 2 * SPAN) @ np.ones(2 * SPAN, near.dtype)).reshape(count, SPAN, 1)
        hidden = hidden.reshape(-1, HIDDEN)
        hidden += self.own.take(rows[SPAN:], axis=0)
        np.maximum(hidden, 0, out=hidden)
        logits = hidden @ self.out
        logits += self.level
        return logits


def _biases(bias: np.ndarray) -> np.ndarray:
    """Bias by how far back a key lies; keys after the query are masked."""
    back = np.arange(SPAN, 2 * SPAN)[:, None] - np.arange(2 * SPAN)[None]
    return np.where(back >= 0, bias[np.maximum(back, 0)], np.float32(-1e9))


def _beside(ids: np.ndarray, sizes: np.ndarray, times: np.ndarray, vocabulary: int) -> np.ndarray:
    """For each id, sums that tell which ids stand before and after it in words that occur so many times.

    Every id has signs of its own, which are added up; so the sums of several parts add up as well,
    and are whole numbers that don't depend on the order.
    """
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (BESIDE, vocabulary))
    last = np.cumsum(sizes) - 1
    before, after = np.roll(ids, 1), np.roll(ids, -1)
    before[last - sizes + 1], after[last] = START_ID, END_ID
    weight = np.repeat(times, sizes)
    return np.stack([np.bincount(ids, weight * s.take(near), vocabulary) for near in (before, after) for s in signs], axis=1)


def _classes(beside: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for every id: the most frequent ones alone, the others by the ids that they stand beside."""
    rng = np.random.default_rng(SEED)
    class_of = SINGLE + rng.integers(0, CLASSES - SINGLE, len(counts))
    ranked = np.argsort(-counts, kind="stable")
    class_of[ranked[:SINGLE]] = np.arange(SINGLE)
    rest = ranked[SINGLE : SINGLE + OWN_IDS]
    rest = rest[counts[rest] > 0]
    if len(rest) > CLASSES:
        seen = beside[rest] / np.sqrt(counts[rest] + 5.0)[:, None]
        seen /= np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1)
        centres = seen[: CLASSES - SINGLE].copy()
        for _ in range(15):
            near = (seen @ centres.T * 2 - (centres**2).sum(axis=1)).argmax(axis=1)
            for c in range(len(centres)):
                if (near == c).any():
                    centres[c] = seen[near == c].mean(axis=0)
        class_of[rest] = SINGLE + near
    return class_of


def first_model(words: list[np.ndarray], counts: np.ndarray, beside: np.ndarray | float = 0.0) -> AttentionModel:
    """A model that hasn't learned yet: random vectors, and classes by which ids stand beside each other.

    That is told by `beside`, the sums of words counted elsewhere, and by the ids of `words`.
    """
    rng = np.random.default_rng(SEED)
    if words:
        sizes = np.array([len(w) for w in words])
        beside = beside + _beside(np.concatenate(words), sizes, np.ones(len(words)), len(counts))
    class_of = _classes(beside, counts)
    row = np.full(len(counts), OWN_IDS)
    ranked = np.argsort(-counts, kind="stable")[:OWN_IDS]
    row[ranked] = np.arange(len(ranked))
    level = np.log(np.bincount(class_of, counts + 0.1, CLASSES) / (counts + 0.1).sum())
    draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
    return AttentionModel(
        row.astype(np.int32), draw(OWN_IDS + 1, KEY), draw(OWN_IDS + 1, KEY), draw(OWN_IDS + 1, HIDDEN), draw(OWN_IDS + 1, HIDDEN),
        -0.1 * np.arange(2 * SPAN, dtype=np.float32), draw(HIDDEN, CLASSES), level.astype(np.float32), class_of,
        _log_share(class_of, counts),
    )


def _log_share(class_of: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log of each id's share of its class."""
    return np.log((counts + 0.1) / np.bincount(class_of, counts + 0.1, CLASSES)[class_of])


class Trainer:
    """Adam steps on the cross-entropy of the classes, one for about every `BATCH` ids; a longer text takes several."""

    def __init__(self, model: AttentionModel, rate: float = RATE):
        self.model, self.rate, self.steps, self.total = model, rate, 0, 0
        self.mean, self.square = [np.zeros_like(t) for t in model.tables()], [np.zeros_like(t) for t in model.tables()]
        self.waiting, self.size = [], 0

    def feed(self, text: np.ndarray) -> None:
        for start in range(0, len(text), BATCH):
            part = text[start : start + BATCH]
            self.waiting.append(part)
            self.size += len(part)
            if self.size >= BATCH:
                self.step()

    def step(self) -> None:
        """Learn from the texts that wait, if any."""
        if not self.waiting:
            return
        self.steps += 1
        self.total += self.size
        slopes = _slopes(self.model, np.concatenate(self.waiting), np.array([len(t) for t in self.waiting]))
        self.waiting, self.size = [], 0
        rate = self.rate * min(1, self.steps / 20) / (1 + self.steps / 200)
        for t, g, m, s in zip(self.model.tables(), slopes, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            t -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-6)


def _slopes(model: AttentionModel, ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy of the texts' ids, in the order of `tables`."""
    flat, place = _laid_out(ids, sizes)
    rows = model.row.take(flat[:-1])
    late, count = rows[SPAN:], len(rows) // SPAN - 1
    query, key, value, own = (t.take(rows, axis=0) for t in (model.query, model.key, model.value, model.own))
    asked = query[SPAN:].reshape(count, SPAN, KEY)
    near = np.matmul(asked, _pairs(key).transpose(0, 2, 1))
    near += _biases(model.bias)
    np.exp(np.minimum(near, MOST, out=near), out=near)
    near /= near.sum(axis=2, keepdims=True)
    hidden = np.matmul(near, _pairs(value)).reshape(-1, HIDDEN)
    hidden += own[SPAN:]
    np.maximum(hidden, 0, out=hidden)
    wrong = hidden @ model.out
    wrong += model.level
    np.exp(np.minimum(wrong, MOST, out=wrong), out=wrong)
    weight = np.zeros(len(late), np.float32)
    weight[place - SPAN] = 1 / len(place)
    wrong *= (weight / (wrong @ np.ones(CLASSES, np.float32)))[:, None]
    wrong[np.arange(len(late)), model.class_of.take(flat[SPAN + 1 :])] -= weight

    d_hidden = wrong @ model.out.T
    d_hidden *= hidden > 0
    d_out = d_hidden.reshape(count, SPAN, HIDDEN)
    d_near = np.matmul(d_out, _pairs(value).transpose(0, 2, 1))
    d_near -= (near * d_near).sum(axis=2, keepdims=True)
    d_near *= near
    back = np.arange(SPAN, 2 * SPAN)[:, None] - np.arange(2 * SPAN)[None]
    d_bias = np.bincount(back[back >= 0], d_near.sum(axis=0)[back >= 0], 2 * SPAN).astype(np.float32)
    # Every position's gradients side by side, so that they are sorted by row and added up once.
    every = np.zeros((len(rows), 2 * KEY + 2 * HIDDEN), np.float32)
    every[SPAN:, :KEY] = np.matmul(d_near, _pairs(key)).reshape(-1, KEY)
    for at, values in ((KEY, np.matmul(d_near.transpose(0, 2, 1), asked)), (2 * KEY, np.matmul(near.transpose(0, 2, 1), d_out))):
        width = values.shape[2]
        every[SPAN:, at : at + width] += values[:, SPAN:].reshape(-1, width)
        every[:-SPAN, at : at + width] += values[:, :SPAN].reshape(-1, width)
    every[SPAN:, 2 * KEY + HIDDEN :] = d_hidden
    order = np.argsort(rows, kind="stable")
    ranked = rows[order]
    begin = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    summed = np.zeros((OWN_IDS + 1, every.shape[1]), np.float32)
    summed[ranked[begin]] = np.add.reduceat(every[order], begin, axis=0)
    cuts = np.split(summed, np.cumsum([KEY, KEY, HIDDEN]), axis=1)
    return [*cuts, d_bias, hidden.T @ wrong, wrong.sum(axis=0)]


def _split(part: list[str]) -> list[bytes]:
    """All words of the texts between ASCII white space, A-Z lower-cased, and one end after each text."""
    return (b" %b " % END_WORD).join([*(t.encode("utf-8", "replace").lower() for t in part), b""]).split()


def _word_counts(training: DataFrame) -> DataFrame:
    """Rows (word, n) over all `text` of `training`: the words as `_split` gives them."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = training.select(F.explode(F.split(lower, "[ \t-\r]+")).alias("word")).where("word != ''")
    ends = training.agg(F.count("*").alias("n")).where("n > 0")
    counted = words.groupBy("word").agg(F.count("*").alias("n")).select(F.col("word").cast("binary"), "n")
    return cut_lineage(counted.union(ends.select(F.lit(END_WORD).alias("word"), "n")))


def _learn(training: DataFrame, tokenizer: str, first: AttentionModel) -> AttentionModel:
    """The model trained on all `text` of `training`."""
    shared = training.sparkSession.sparkContext.broadcast(first)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = copy.deepcopy(shared.value)
        trainer, table = Trainer(model), _WordTable(tokenizer, {})
        for batch in batches:
            for part in slices(batch["text"]):
                if len(table) > MEMORY_WORDS:
                    table.forget()
                at, ids, sizes = table.look_up(_split(part))
                ends = np.cumsum(sizes)[at == table.get(END_WORD, -1)]
                for text in np.split(ids.astype(np.int32), ends[:-1]) if len(ends) else ():
                    trainer.feed(text)
        trainer.step()
        if trainer.total:
            vectors = np.concatenate([t.ravel() for t in model.tables()]).astype(np.float32)
            yield pd.DataFrame({"n": [trainer.total], "vectors": [vectors.tobytes()]})

    copies = cut_lineage(training.select("text").mapInPandas(learn, "n long, vectors binary"))

    def average(copies: pd.DataFrame) -> pd.DataFrame:
        total = copies["n"].sum()
        mean = sum(np.frombuffer(v, np.float32) * np.float32(n / total) for v, n in zip(copies["vectors"], copies["n"]))
        return pd.DataFrame({"n": [total], "vectors": [mean.tobytes()]})

    while (left := copies.count()) > 1:
        group = F.pmod(F.xxhash64("vectors"), F.lit(-(-left // AVERAGED)))
        copies = cut_lineage(copies.groupBy(group).applyInPandas(average, "n long, vectors binary"))
    model, start = copy.deepcopy(first), 0
    for row in copies.collect():
        values = np.frombuffer(row["vectors"], np.float32)
        for table in model.tables():
            table[...] = values[start : start + table.size].reshape(table.shape)
            start += table.size
    return model


def _id_counts(counts: DataFrame, tokenizer: str, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each id occurs in all counted words, how often it is the last one of a word, and `_beside` of them all."""
    names = ["every", "last", *(f"beside{n}" for n in range(2 * BESIDE))]

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((vocabulary, len(names)))
        table = _WordTable(tokenizer, {})
        for batch in batches:
            table.forget()
            _, ids, sizes = table.look_up([bytes(w) for w in batch["word"]])
            times = batch["n"].to_numpy()
            found[:, 0] += np.bincount(ids, np.repeat(times, sizes), vocabulary)
            found[:, 1] += np.bincount(ids[np.cumsum(sizes) - 1], times, vocabulary)
            found[:, 2:] += _beside(ids, sizes, times, vocabulary)
        some = np.flatnonzero(found[:, 0])
        yield pd.DataFrame({"id": some, **{name: found[some, n].astype(int) for n, name in enumerate(names)}})

    parts = counts.mapInPandas(spell, ", ".join(["id int", *(f"{name} long" for name in names)]))
    rows = parts.groupBy("id").agg(*(F.sum(name).alias(name) for name in names)).toPandas()  # at most one row per id of the tokenizer
    found = np.zeros((vocabulary, len(names)))
    found[rows["id"]] = rows[names]
    return found[:, 0], found[:, 1], found[:, 2:]


def _log_ends(every: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 chance that a word goes on after each id, and that it ends there; nothing follows the end of a text."""
    ends = (last + 0.5) / (every + 1)
    ends[END_ID] = 1
    with np.errstate(divide="ignore"):
        return np.maximum(np.log10(1 - ends), -300), np.log10(ends)


def _log_spelling(text: str) -> float:
    """log10 share of this spelling among those with the same ids."""
    if text.isascii() and "<|" not in text:
        return math.log10(PLAIN)
    lower = text.lower()
    if unicodedata.is_normalized("NFC", text) and not re.search(r"\s|<\|", text) and len(lower) == len(text):
        if lower == text:
            return math.log10(PLAIN)
        return math.log10(TITLE) if lower[1:] == text[1:] else math.log10(CASED) - len(text) * math.log10(4)
    return math.log10(OTHER) - len(text) * math.log10(2 * 0x110000)


def score_texts(documents: DataFrame, doc_id: str, text: str, trains: Column, tokenizer: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words of the text and one end; null counts as empty.  The model and
    the counts learn from the rows where `trains` is true.  `n_known` counts the tokens
    that occur there, `train_tokens` all tokens there.  `base_score` is the log10
    probability under the add-one word counts alone, `score` that of the model.
    Repeated rows, and rows without an id, are scored one by one.  Without training rows
    every word is unknown.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), trains.alias("trains"))
    training = rows.where("trains")
    vocabulary = encoder(tokenizer).tokenizer.get_vocab_size()
    counts = _word_counts(training)
    every, last, beside = _id_counts(counts, tokenizer, vocabulary)
    model = _learn(training, tokenizer, first_model([], every, beside))
    ends = _log_ends(every, last)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = total + distinct + 1
    head = _most_frequent(counts).toPandas()
    shared = spark.sparkContext.broadcast((model, ends, dict(zip(map(bytes, head["word"]), head["n"].tolist()))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attention, ends, known = shared.value
        table = _WordTable(tokenizer, known, ends)
        for batch in batches:
            first = 0
            for part in slices(batch["text"]):
                if len(table) > MEMORY_WORDS:
                    table.forget()
                words = _split(part)
                at, ids, sizes = table.look_up(words)
                n = np.array(table.count)[at]
                ended = np.flatnonzero(at == table.get(END_WORD, -1)) + 1
                begin = np.concatenate(([0], ended))
                logs = attention.log10(ids, np.add.reduceat(sizes, begin[:-1]))
                logs = np.add.reduceat(logs, np.cumsum(sizes) - sizes) + np.array(table.spelling)[at]
                share = (n + 1) / whole
                common = n > 0
                add = lambda values: np.add.reduceat(np.where(common, values, 0.0), begin[:-1])
                rare = np.flatnonzero(~common)
                rare_words, cuts = [words[i] for i in rare], np.searchsorted(rare, begin)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[first : first + len(part)],
                        "n_tokens": np.diff(begin),
                        "n_known": add(common).astype(np.int64),
                        "base_score": add(np.log10(share)),
                        "score": add(np.log10(COUNTED * n / max(1, total) + (1 - COUNTED) * 10**logs)),
                        "rare": [rare_words[a:b] for a, b in zip(cuts, cuts[1:])],
                        "spelled": [logs[rare[a:b]] for a, b in zip(cuts, cuts[1:])],
                    }
                )
                first += len(part)

    kind = documents.schema[doc_id].dataType.simpleString()
    scored = cut_lineage(
        rows.select("doc_id", "text")
        .mapInPandas(
            score,
            f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
            "rare array<binary>, spelled array<double>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    share = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(whole))
    mixed = F.log10(COUNTED * F.col("n") / F.lit(float(max(1, total))) + (1 - COUNTED) * F.pow(F.lit(10.0), "spelled"))
    rest = (
        scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w"))
        .select("row", F.col("w.rare").alias("word"), F.col("w.spelled").alias("spelled"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(share)).alias("more_base"),
            F.sum(F.when(F.col("n").isNull(), F.log10(F.lit(1 - COUNTED)) + F.col("spelled")).otherwise(mixed)).alias("more_score"),
        )
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return scored.drop("rare", "spelled").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"),
        plus("score", "more_score"),
    )


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words with the highest counts, at most `HEAD_WORDS`; words with equal counts are all in or all out."""
    steps = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(HEAD_WORDS).collect()
    least = [r["n"] for r, total in zip(steps, np.cumsum([r["words"] for r in steps])) if total <= HEAD_WORDS]
    return counts.where(F.col("n") >= (least[-1] if least else 2**62))


class _WordTable(dict):
    """Numbers of the words met so far, and for each its count, its ids and, given `ends`, what its spelling adds to their log10 probability.

    A word that the tokenizer drops, and the end, have the end id.
    """

    def __init__(self, tokenizer: str, known: dict[bytes, int], ends: tuple[np.ndarray, np.ndarray] | None = None):
        super().__init__()
        self.encoder, self.known, self.ends = encoder(tokenizer), known, ends
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.count, self.spelling, self.first, self.ids = array("d"), array("d"), array("q", [0]), array("H")

    def __missing__(self, word: bytes) -> int:
        text = "" if word == END_WORD else word.decode()
        # The encoder remembers the bare words, with which those before a comma share their ids.
        ids = self.encoder[text] if text.isalpha() else self.encoder.spell(text)
        dropped = text and not ids
        ids = ids or np.array([END_ID], "<u2").tobytes()
        self.ids.frombytes(ids)
        if self.ends:
            goes_on, ends = self.ends
            own = array("H", ids)
            spelled = _log_spelling("\xa0" * len(text) if dropped else text) + ends[own[-1]]
            self.spelling.append(spelled + sum(goes_on[n] for n in own[:-1]))
        self.first.append(len(self.ids))
        self.count.append(self.known.get(word, 0))
        self[word] = number = len(self.count) - 1
        return number

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each word, the ids of all words end to end, and the number of ids of each word."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        first = np.array(self.first)
        sizes = first[at + 1] - first[at]
        place = np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return at, np.array(self.ids)[place], sizes
