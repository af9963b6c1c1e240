"""Toxicity scores by a subsequence string kernel and a support vector machine.

The kernel compares two words by the three-letter subsequences they share, gaps allowed:
``idiot``, ``id-iot`` and ``idxiot`` stay close.  A subsequence spread over ``span`` letters
weighs ``DECAY ** span`` (spans up to five).  Runs of single letters count as one word, so
``i d i o t`` is seen as well.

The machine is fitted on landmark words (Nyström features) from labelled texts.  A toxic
text is only known to hold *some* toxic word, so each round trains on the word that now
scores highest in each toxic text, against the words of clean texts.  As the kernel is an
inner product over subsequences, the fitted sum over landmarks folds into one weight per
subsequence; scoring a text is then one pass over its letters, whatever the landmark count.

Rows: null and empty texts get the score of a text without any toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.own_columns import set_aside
from ledgerlens.llm.text import IS_SPACE, LOWER, text_slices, word_starts

DECAY = 0.7
#: Second and third letter of a subsequence, counted from the first.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
#: Score of a word that shares nothing with any landmark: clean.
BIAS = -1.0

_OTHER, _ALPHABET = 0, 91
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + (np.arange(128) & 63)
_SYMBOL = _SYMBOL[LOWER]
#: Digits, signs and blanks can be skipped over by a gap but never match.
_ALL_LETTERS = np.ones((_ALPHABET,) * 3, dtype=bool)
_ALL_LETTERS[_OTHER], _ALL_LETTERS[:, _OTHER], _ALL_LETTERS[:, :, _OTHER] = False, False, False
_ALL_LETTERS = _ALL_LETTERS.ravel()


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one float per subsequence of three symbols
    slope: float
    centre: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of the toxic label for every text of a slice."""
        raw = np.full(len(offsets) - 1, BIAS)
        starts = _unit_starts(data, offsets)
        if len(starts):
            best = _kernel_sums(data, starts, self.weights) + BIAS
            first = np.searchsorted(starts, offsets)
            filled = np.flatnonzero(first[1:] > first[:-1])
            raw[filled] = np.maximum.reduceat(best, first[filled])
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * (raw - self.centre), -30, 30)))


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Word starts, with neighbouring one-letter words joined into one unit."""
    starts = word_starts(data, offsets)
    if len(starts) < 2:
        return starts
    after = np.minimum(starts + 1, len(data) - 1)
    single = IS_SPACE[data[after]] | (starts + 1 >= len(data))
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (np.diff(starts) == 2)
    joined &= ~np.isin(starts, offsets)
    return starts[~joined]


def _unit_lengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat((_SYMBOL[data] != _OTHER).astype(np.int64), starts)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector when no subsequence repeats in it."""
    total = np.full(len(lengths), 1e-9)
    for _, last in GAPS:
        total += DECAY ** (2 * (last + 1)) * np.maximum(0, lengths - last)
    return np.sqrt(np.maximum(total, DECAY ** 6))


def _occurrences(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: subsequence at every position, whether it stays in one word, its weight."""
    symbols = _SYMBOL[data]
    unit = np.zeros(len(data), dtype=np.int32)
    unit[starts] = 1
    unit = np.cumsum(unit, dtype=np.int32)
    unit[IS_SPACE[data]] = -1
    head = symbols * np.int32(_ALPHABET * _ALPHABET)
    middle = symbols * np.int32(_ALPHABET)
    for second, last in GAPS:
        size = len(data) - last
        if size > 0:
            code = head[:size] + middle[second:second + size] + symbols[last:]
            yield code, (unit[:size] == unit[last:]) & (unit[:size] > 0), DECAY ** (last + 1)


def _kernel_sums(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fitted kernel expansion of every word."""
    sums = np.zeros(len(data), dtype=np.float32)
    for code, inside, weight in _occurrences(data, starts):
        part = weights[code]
        part *= inside
        part *= np.float32(weight)
        sums[:len(code)] += part
    return np.add.reduceat(sums, starts) / _norms(_unit_lengths(data, starts))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences (word, subsequence, weight) of a list of words."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    norm = _norms(_unit_lengths(data, starts))
    rows, codes, values = [], [], []
    for code, inside, weight in _occurrences(data, starts):
        at = np.flatnonzero(inside & _ALL_LETTERS[code])
        rows.append(owner[at])
        codes.append(code[at])
        values.append(weight / norm[owner[at]])
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(values)


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Normalised kernel of every word with every landmark."""
    rows, codes, values = _features(landmarks)
    columns, place = np.unique(codes, return_inverse=True)
    table = np.zeros((len(columns) + 1, len(landmarks)), dtype=np.float32)
    np.add.at(table, (place, rows), values)
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for begin in range(0, len(words), 500):
        part = words[begin:begin + 500]
        rows, codes, values = _features(part)
        at = np.searchsorted(columns, codes)
        known = columns[np.minimum(at, len(columns) - 1)] == codes
        rows, at, values = rows[known], at[known], values[known]
        order = np.argsort(rows, kind="stable")
        rows, at, values = rows[order], at[order], values[order]
        if len(rows):
            found, heads = np.unique(rows, return_index=True)
            out[begin + found] = np.add.reduceat(table[at] * values[:, None].astype(np.float32), heads, axis=0)
    return out


def _fold(landmarks: list[bytes], factors: np.ndarray) -> np.ndarray:
    """Weight of every subsequence in the sum of the landmarks' kernels times ``factors``."""
    rows, codes, values = _features(landmarks)
    table = np.zeros(_ALPHABET ** 3)
    np.add.at(table, codes, values * factors[rows])
    return table.astype(np.float32)


def _score_words(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    return _kernel_sums(data, starts, weights) + BIAS


def _fit_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the margin's violators."""
    x = x.astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w + BIAS) < 1
        a, c = x[active], weight[active]
        step = np.linalg.solve(np.eye(len(w)) * penalty + (a * c[:, None]).T @ a, a.T @ (c * (y[active] - BIAS)))
        if np.allclose(step, w, atol=1e-5):
            break
        w = step
    return w


def fit_toxicity(texts: list[str | None], labels: np.ndarray, landmarks: int = 512, rounds: int = 5,
                 pool: int = 3000) -> ToxicityModel:
    """Fit on labelled texts; with one label only, every text scores that label.

    Each round trains on ``pool`` words of either kind: those of toxic texts that the last
    round found toxic, and the clean texts' commonest words and all that a round took for toxic.  The round with the fewest errors counts.
    """
    toxic = np.asarray(labels).astype(bool)
    constant = ToxicityModel(np.zeros(_ALPHABET ** 3, dtype=np.float32), 30.0, -2.0 if len(toxic) and toxic.all() else 2.0)
    index: dict[bytes, int] = {}
    bags = [np.array([index.setdefault(w, len(index)) for w in sorted(_words(text))], dtype=np.int64) for text in texts]
    if toxic.all() or not toxic.any() or not index:
        return constant
    words = list(index)
    bad, clean = np.zeros(len(words)), np.zeros(len(words))
    for bag, is_toxic in zip(bags, toxic):
        (bad if is_toxic else clean)[bag] += 1
    odds = np.log((bad + 0.2) / toxic.sum()) - np.log((clean + 1.0) / (~toxic).sum())
    strength = np.maximum(odds, 0) * np.sqrt(bad)
    ranked, common = np.argsort(-strength, kind="stable"), np.argsort(-clean, kind="stable")
    marks = list(dict.fromkeys(words[i] for i in [*ranked[:landmarks // 2], *common[:landmarks // 2]]))
    # Nyström features: kernel with the landmarks times the inverse root of the landmarks' own kernel
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    keep = values > 1e-3 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])

    telling = odds > 1.5  # several times commoner in toxic texts, whatever the numbers of texts
    score = np.where((odds > 2) & (bad > 2), strength, -1.0)
    mistaken, found = np.zeros(0, dtype=np.int64), []
    for _ in range(rounds):
        guilty = np.flatnonzero((score > 0) & telling)
        guilty = guilty[np.argsort(-(score * bad)[guilty], kind="stable")][:pool]
        if not len(guilty):
            break
        wrong = np.flatnonzero((clean > 0) & (score > -0.5) & ~telling)
        mistaken = np.union1d(mistaken, wrong[np.argsort(-score[wrong], kind="stable")][:pool // 2])
        innocent = np.union1d(common[:pool][~telling[common[:pool]] & (clean[common[:pool]] > 0)], mistaken)
        x = _kernel([words[i] for i in [*guilty, *innocent]], marks) @ root.astype(np.float32)
        y = np.concatenate([np.ones(len(guilty)), -np.ones(len(innocent))])
        weight = np.concatenate([np.minimum(bad[guilty], 10), np.minimum(clean[innocent], 10)])
        weights = _fold(marks, root @ _fit_hinge(x, y, weight))
        score = _score_words(words, weights)
        best = np.array([score[bag].max() if len(bag) else BIAS for bag in bags])
        slope, centre = _calibrate(best, toxic)
        found.append((int(((best > centre) != toxic).sum()), len(found), ToxicityModel(weights, slope, centre)))
    return min(found)[2] if found else constant


def _words(text: str | None) -> set[bytes]:
    """Distinct lower-cased units of a text that hold a subsequence at all."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    starts = _unit_starts(data, np.array([0, len(data)]))
    lowered = LOWER[data].tobytes()
    words = {lowered[a:b].rstrip() for a, b in zip(starts, np.append(starts[1:], len(data)))}
    return {w for w in words if len(w) > 2}


def _calibrate(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Put probability one half at the cut with the fewest errors, and fit the slope around it."""
    order = np.argsort(best)
    value, label = best[order], toxic[order]
    errors = np.cumsum(label) + (np.cumsum((~label)[::-1])[::-1] - ~label)
    least = np.flatnonzero(errors == errors.min())
    at = least[len(least) // 2]
    centre = float((2 * value[at] + value[min(at + 1, len(value) - 1)]) / 3)
    spread = float(np.median(np.abs(value - centre))) or 1.0
    return 3.0 / spread, centre


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half on) for every row's whole text."""
    others = [c for c in docs.columns if c not in ("score", "predicted", text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one float per subsequence
    schema = docs.select(*others, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(data, offsets) for _, data, offsets in text_slices(batch.column(text))]
            score = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=[*others, "score", "predicted"])

    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows whose whole text the model finds clean, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs, restored = set_aside(docs, {"text"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(shared.value.score(data, offsets) < 0.5))

    return docs.mapInArrow(run, docs.schema).select(*restored)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 2000) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled texts of each label, those with the smallest id hashes.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; null labels take no part.  A
    document is toxic if any of its labels says so.  Of several texts with one id, one is taken.
    """
    marked = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("_draw", F.xxhash64("doc_id")))
    drawn = [marked.where(F.col("toxic") == t).orderBy("_draw", "doc_id").limit(max_texts) for t in (0, 1)]
    rows = (drawn[0].unionAll(drawn[1]).join(docs.select("doc_id", "text"), "doc_id").groupBy("doc_id", "toxic", "_draw")
            .agg(F.min_by("text", F.xxhash64("text")).alias("text")).orderBy("_draw", "doc_id").toPandas())
    return fit_toxicity(rows.text.to_list(), rows.toxic.to_numpy())
