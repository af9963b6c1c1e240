"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three symbols.  A text's code length in a
language is what that tree needs to encode it: a symbol seen after the longest known context
costs its frequency there, an unseen one costs an escape and is tried after a shorter context
(escape method C).  The language with the shortest code wins.  Statistics are frozen after
training, so the cost of a symbol depends on the three before it only, and all trees compile
into one table: context -> node, and (node, symbol) -> cost in every language.

A text is in a known language if one of them spells its words about as cheaply as its own labelled texts.
Only letters that follow a letter count there, so numbers, signs and layout don't matter.

Rows: null texts and texts without any letter get ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.own_columns import set_aside
from ledgerlens.llm.text import IS_SPACE, LOWER, text_slices

UNKNOWN = "und"
#: A letter may cost so many times what it costs in nearly all texts of the language; besides, a text may hold a few
#: odd names or keys of so many nats.
SLACK, ODD_NATS = 2.0, 50.0

# Bytes that tell no languages apart share a symbol: blanks, digits, other ASCII signs.
_CLASS = LOWER.astype(np.int64)
_CLASS[:128] = np.where((LOWER[:128] >= 97) & (LOWER[:128] <= 122), LOWER[:128], ord("."))
_CLASS[48:58] = ord("0")
_CLASS[IS_SPACE] = ord(" ")
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0: never seen in training
    nodes: np.ndarray  # three symbols -> deepest node of the joint context tree
    costs: np.ndarray  # (node, symbol) -> nats in every language

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
        """Code length in nats of every text (rows) in every language (columns), of the bytes ``counted`` or all."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return out
        size = int(self.symbols.max()) + 1
        coded = self.symbols[data]
        context = _contexts(coded, offsets, 3, size, int(self.symbols[32]))
        cost = self.costs[self.nodes[context] * size + coded]
        if counted is not None:
            cost = cost * counted[:, None]
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        out[filled] = np.add.reduceat(cost, offsets[filled], axis=0, dtype=np.float64)
        return out


def _contexts(coded: np.ndarray, offsets: np.ndarray, order: int, size: int, blank: int) -> np.ndarray:
    """The ``order`` symbols before each position as one number; blanks stand before a text."""
    padded = np.concatenate([np.full(order, blank, dtype=coded.dtype), coded])
    out = np.zeros(len(coded), dtype=np.int64)
    heads = offsets[:-1]
    for back in range(order, 0, -1):
        part = padded[order - back:len(padded) - back].copy()
        for step in range(back):
            at = heads + step
            at = at[(at < len(part)) & (at < offsets[1:])]
            part[at] = blank
        out = out * size + part
    return out


def fit_languages(texts: list[str], languages: list[str], least: int = 3) -> LanguageModel:
    """Build the context trees; contexts seen fewer than ``least`` times in all are left out."""
    names = sorted(set(languages))
    joined = {n: [t.encode("utf-8", "replace") for t, x in zip(texts, languages) if x == n] for n in names}
    data = {n: np.frombuffer(b"".join(parts), dtype=np.uint8) for n, parts in joined.items()}
    starts = {n: np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64) for n, parts in joined.items()}
    used = np.unique(np.concatenate([_CLASS[d] for d in data.values()] + [np.array([32])]))
    symbols = np.zeros(256, dtype=np.int64)
    known = np.isin(_CLASS, used)
    symbols[known] = np.searchsorted(used, _CLASS[known]) + 1
    size, blank = len(used) + 1, int(symbols[32])

    # Keys of order k: k context symbols, read as one number.  Deeper nodes copy their parent, then learn.
    costs = np.full((1, size, len(names)), np.log(size), dtype=np.float64)
    where = np.zeros(1, dtype=np.int64)  # context of the current order -> row of costs
    coded = {n: symbols[d] for n, d in data.items()}
    for order in range(4):
        contexts = {n: _contexts(coded[n], starts[n], order, size, blank) for n in names}
        total = sum(np.bincount(contexts[n], minlength=size ** order) for n in names)
        kept = np.flatnonzero(total >= (least if order else 0))
        shorter = where[np.arange(size ** order) % max(1, size ** (order - 1))]
        grown = costs[shorter[kept]].copy()
        row = np.full(size ** order, -1, dtype=np.int64)
        row[kept] = np.arange(len(kept))
        for at, n in enumerate(names):
            inside = row[contexts[n]]
            use = inside >= 0
            count = np.bincount(inside[use] * size + coded[n][use], minlength=len(kept) * size).reshape(len(kept), size)
            seen, distinct = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            all_ = np.maximum(seen + distinct, 1)
            escape = np.where(seen > 0, -np.log(np.maximum(distinct, 1) / all_), 0.0)
            grown[:, :, at] = np.where(count > 0, -np.log(np.maximum(count, 1) / all_), grown[:, :, at] + escape)
        where = np.where(row >= 0, row + len(costs), shorter)
        costs = np.concatenate([costs, grown])
    return LanguageModel(names, symbols.astype(np.int32), where.astype(np.int32),
                         costs.reshape(-1, len(names)).astype(np.float32))


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]) > 0
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, for every row's whole text."""
    others = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_slices(batch.column(text)):
                if not model.languages:
                    names += [UNKNOWN] * (len(offsets) - 1)
                    scores.append(np.zeros(len(offsets) - 1))
                    continue
                lengths = model.code_lengths(data, offsets)
                best, letter = lengths.argmin(1), _has_letter(data, offsets)
                share = 1 / np.exp(np.maximum(lengths.min(1, keepdims=True) - lengths, -700)).sum(1)
                names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letter)]
                scores.append(np.where(letter, share, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others]
                + [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                names=[*others, "lang_pred", "score"])

    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(run, schema)


def _labelled_texts(docs: DataFrame, max_texts: int) -> pd.DataFrame:
    """At most ``max_texts`` different texts of each ``lang``, those with the smallest id hashes.

    The first pass finds the last draw of each language, the second one picks the texts up to it, so
    only the sample is moved.  A repeated row counts once.
    """
    drawn = (docs.where("lang is not null and text is not null")
             .select("doc_id", "text", "lang", F.struct(F.xxhash64("doc_id").alias("by_id"), F.xxhash64("text").alias("by_text")).alias("draw")))
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("draw"))
    last = drawn.select("lang", "draw").withColumn("place", place).where(F.col("place") <= max_texts).groupBy("lang").agg(F.max("draw").alias("last"))
    return (drawn.join(F.broadcast(last), "lang").where("draw <= last")  # one row for each language
            .dropDuplicates(["lang", "draw"]).orderBy("doc_id", "draw", "lang").select("doc_id", "text", "lang").toPandas())


def train_languages(docs: DataFrame, max_texts: int = 400) -> LanguageModel:
    """Fit on at most ``max_texts`` whole texts of each ``lang``, those with the smallest id hashes."""
    rows = _labelled_texts(docs, max_texts)
    if rows.empty:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    return fit_languages(rows.text.to_list(), rows.lang.to_list())


def _spelling(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code length of the letters that follow a letter, in every language, and their number."""
    letter = _ASCII_LETTER[data] | (data >= 128)
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    return model.code_lengths(data, offsets, inner), np.diff(np.concatenate([[0], np.cumsum(inner)])[offsets])


def fit_limits(texts: list[str], languages: list[str], model: LanguageModel) -> np.ndarray:
    """What a letter may cost in each language of ``model``.

    Each half of the labelled texts is measured by a model of the other half.  A language that has no text in one
    of them takes the highest limit of the others; if none can be measured, there is no limit.
    """
    labels = dict(zip(texts, languages))  # a repeated text must not be in both halves
    measured = {name: [] for name in model.languages}
    order = {name: [t for t, x in labels.items() if x == name] for name in model.languages}
    halves = [[(t, name) for name, own in order.items() for t in own[part::2]] for part in range(2)]
    for learned, tested in (halves, halves[::-1]):
        if not learned or not tested:
            continue
        other = fit_languages(*map(list, zip(*learned)))
        row = 0
        for _, data, offsets in text_slices(pa.array([t.encode("utf-8", "replace").decode() for t, _ in tested])):
            costs, letters = _spelling(other, data, offsets)
            for cost, n in zip(costs, letters):
                name = tested[row][1]
                if n and name in other.languages:
                    measured[name].append(max(0.0, cost[other.languages.index(name)] - ODD_NATS) / n)
                row += 1
    limits = np.array([SLACK * np.quantile(x, 0.99) if x else np.nan for x in measured.values()])
    return np.where(np.isnan(limits), np.inf if np.isnan(limits).all() else np.nanmax(limits), limits)


def in_known_languages(docs: DataFrame, max_texts: int = 400) -> DataFrame:
    """Rows whose text is in a language that ``lang`` names somewhere in ``docs``.

    Texts without any letter go.  If no row has a language, all others stay.
    """
    rows = _labelled_texts(docs, max_texts)
    known = None
    if not rows.empty:
        model = fit_languages(rows.text.to_list(), rows.lang.to_list())
        known = model, fit_limits(rows.text.to_list(), rows.lang.to_list(), model)
    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded by the training sample
    docs, restored = set_aside(docs, {"text"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                stays = _has_letter(data, offsets)
                if shared.value:
                    model, limits = shared.value
                    costs, letters = _spelling(model, data, offsets)
                    stays &= (costs <= limits * np.maximum(letters, 1)[:, None] + ODD_NATS).any(axis=1)
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(stays))

    return docs.mapInArrow(run, docs.schema).select(*restored)
