"""Language-model scores from a weighted backoff automaton.

The automaton has one state for every word of the training texts, one for the start of a text
and a root.  From the state of word ``u`` an arc leads to each word ``w`` that followed it in
training; a failure arc leads to the root, which has an arc for every word.  Weights:

    arc of u to w       (count(u w) + PRIOR * p(w)) / (count(u) + PRIOR)
    failure arc of u    PRIOR / (count(u) + PRIOR)
    arc of the root     p(w) = (count(w) + 1) / (tokens + distinct tokens + 1)

so the weights leaving a state sum to one with all unseen words together.  A text is read once
from left to right: each token is taken by the state's own arc or through its failure arc, and
the logarithms add up.

The automaton grows with the corpus and is never gathered in one place.  Documents are dealt
into groups of bounded size.  Each group names its words and word pairs with their counts, by
ranges of their hashes; each range adds the counts up and answers every group; a group then
holds the slice of the automaton that its own texts can reach, and reads them with it.

Tokens are words, lower-cased ``A``-``Z``, and one end for each text.  Null counts as the empty
text, which has just the end.  Rows with a null id are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import mix, text_slices, word_hashes

#: Weight of the root's estimate, in occurrences of the state.
PRIOR = 200.0

_END, _START = np.uint64(0x5EED0000000000E1), np.uint64(0x5EED0000000000B0)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_FIELDS = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, and the number of tokens of each text."""
    parts, sizes = [], []
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        parts.append(np.insert(words, first[1:], _END))
        sizes.append(np.diff(first) + 1)
    return (np.concatenate(parts), np.concatenate(sizes)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _arcs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the pair (state, token) of every step."""
    state = np.roll(tokens, 1)
    state[(np.cumsum(sizes) - sizes)] = _START
    return mix(state * _PAIR + tokens)


def _named(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes that a group's automaton needs (ascending), where each step finds its own, steps' sizes."""
    tokens, sizes = _tokens(table.column("text").combine_chunks())
    wanted = np.concatenate([tokens, np.full(len(sizes), _START), _arcs(tokens, sizes)])
    names, place = np.unique(wanted, return_inverse=True)
    return names, place, sizes, np.repeat(~table.column("held_out").to_numpy(), sizes)


def _packed(counts: np.ndarray) -> bytes:
    """Most counts are 0 or 1 and take next to no room when compressed."""
    return zlib.compress(counts.astype(np.uint64).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint64)


def _cuts(names: np.ndarray, ranges: int) -> np.ndarray:
    """Borders of the hash ranges in ascending hashes."""
    borders = [(i << 64) // ranges for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(names, np.array(borders, dtype=np.uint64)), [len(names)]])


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Tokens and distinct tokens of the training rows (``held_out`` is false)."""
    ranges = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(batch.column("text"))
            names = np.unique(tokens)
            cuts = _cuts(names, ranges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(ranges), pa.int32()), pa.array([len(tokens)] + [0] * (ranges - 1), pa.int64()),
                 pa.array([names[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["range", "tokens", "names"])

    def distinct(table: pa.Table) -> pa.Table:
        names = np.unique(np.frombuffer(b"".join(table.column("names").to_pylist()), dtype=np.uint64))
        return pa.table({"tokens": [sum(table.column("tokens").to_pylist())], "distinct": [len(names)]})

    counted = (docs.where("not held_out").select("text").mapInArrow(count, "range int, tokens long, names binary")
               .groupBy("range").applyInArrow(distinct, "tokens long, distinct long").agg(F.sum("tokens"), F.sum("distinct")).first())
    return int(counted[0] or 0), int(counted[1] or 0)


def score_texts(docs: DataFrame, group_bytes: int = 8 << 20, prior: float = PRIOR) -> DataFrame:
    """Score every whole text by an automaton learned from the rows whose ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the root alone) and ``score``,
    both as log10 probabilities of the text.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text")
    train_tokens, vocabulary = corpus_size(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-int(total) // group_bytes))
    room = float(train_tokens + vocabulary + 1)
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))

    def name(table: pa.Table) -> pa.Table:
        names, place, sizes, train = _named(table)
        learned = np.concatenate([train, train[np.cumsum(sizes) - 1], train])
        counts = np.bincount(place, weights=learned, minlength=len(names))
        cuts = _cuts(names, groups)
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * groups, pa.int32()), "range": pa.array(range(groups), pa.int32()),
                         "names": pa.array([names[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                         "counts": pa.array([_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        names = [np.frombuffer(x, dtype=np.uint64) for x in table.column("names").to_pylist()]
        counts = np.concatenate([_unpacked(x) for x in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(names), return_inverse=True)
        sums = np.bincount(place, weights=counts)[place] if len(place) else place
        ends = np.cumsum([len(x) for x in names])
        return pa.table({"group": table.column("group"), "range": table.column("range"),
                         "sums": pa.array([_packed(sums[b - len(x):b]) for x, b in zip(names, ends)], pa.binary())})

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, sizes, _ = _named(texts)
        answers = answers.sort_by("range")
        counts = np.concatenate([_unpacked(x) for x in answers.column("sums").to_pylist()]).astype(np.float64)
        steps, heads = int(sizes.sum()), np.cumsum(sizes) - sizes
        seen = counts[place[:steps]]
        state = np.roll(seen, 1)
        state[heads] = counts[place[steps:steps + len(sizes)]]
        followed = counts[place[steps + len(sizes):]]
        root = (seen + 1) / room
        own_arc = np.log10((followed + prior * root) / (state + prior))
        failure = np.log10(prior / (state + prior)) + np.log10(root)
        taken = np.where(followed > 0, own_arc, failure)
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": sizes,
                         "n_known": np.add.reduceat((seen > 0).astype(np.int64), heads), "train_tokens": np.full(len(sizes), train_tokens),
                         "base_score": np.add.reduceat(np.log10(root), heads), "score": np.add.reduceat(taken, heads)})

    answers = (grouped.groupBy("group").applyInArrow(name, "group int, range int, names binary, counts binary")
               .groupBy("range").applyInArrow(add_up, "group int, range int, sums binary"))
    return grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(read, _FIELDS)
