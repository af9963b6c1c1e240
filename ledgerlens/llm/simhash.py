"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Every whole text becomes one 64-bit fingerprint: a bit is set where it is set in over half of the
hashes of the text's word shingles, repeats included.  Fingerprints that differ in few bits are
linked, and linked documents form groups.

Two fingerprints that differ in at most two bits agree in at least two of four 16-bit pieces.  So
each distinct fingerprint goes into one group for every choice of two pieces; groups too large for
one task are divided once more by the remaining bits, after which none can hold more than 65,536
different fingerprints.  A group's fingerprints are stored as bit planes: one word holds the same
bit of 64 fingerprints.  Comparing one fingerprint with 64 others takes a few word operations for each
plane, which add the differing bits into counters that are bit-sliced as well; words in which all
counters have passed the radius are given up early.  A task returns links that connect what belongs
together, not all pairs.

Rows: null texts and texts without words have the fingerprint zero and are linked like any other.
Repeated rows and rows without an id are judged as documents of their own; a group's id is the
smallest id in it, null if none of its rows has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import connected_components, saved
from ledgerlens.llm.hot_keys import join_hot_keys
from ledgerlens.llm.text import IS_SPACE, LOWER, text_slices, word_starts

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
#: Fingerprints of a group that are compared without dividing it further.
GROUP = 8192
#: Fingerprints compared at once when groups are small; shingles hashed at once.
RUN, CHUNK = 1024, 1 << 16

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprints(column: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of every text as an unsigned 64-bit integer."""
    out = []
    for _, data, offsets in text_slices(column):
        starts = word_starts(data, offsets)
        first = np.searchsorted(starts, offsets)
        kept = ~IS_SPACE[data]
        # one space stays in front of every word, so each shingle is one piece of the packed text
        sizes = np.diff(np.append(np.cumsum(kept)[starts] - 1, kept.sum())) if len(starts) else np.zeros(0, np.int64)
        packed = np.insert(LOWER[data[kept]], np.cumsum(sizes) - sizes, 32).tobytes()
        heads = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
        for begin, end in zip(first, first[1:]):
            count = max(end - begin - words + 1, 1) if end > begin else 0
            ones = np.zeros(64, dtype=np.int64)
            for at in range(begin, begin + count, CHUNK):
                stop = min(at + CHUNK, begin + count)
                cuts = zip(heads[at:stop].tolist(), heads[np.minimum(np.arange(at, stop) + words, end)].tolist())
                hashes = np.array([xxh64_intdigest(packed[a:b - 1], SEED) for a, b in cuts], dtype=">u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            out.append(np.packbits(2 * ones > count).view(">u8")[0])
    return np.array(out, dtype=np.uint64)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_fingerprints(batch.column("text")).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, radius: int = RADIUS, tile: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j`` of values that differ in at most ``radius`` bits, some at a time."""
    count, words = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(count, 8), axis=1)
    padded = np.zeros((64, 64 * words), dtype=np.uint8)
    padded[:, :count] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    masks = np.where(bits.T == 1, _ALL, np.uint64(0))
    slices = max(1, radius.bit_length())
    start = (1 << slices) - 1 - radius  # one difference more than the radius overflows the counter
    for begin in range(0, count, max(1, tile // words)):
        one = np.arange(begin, min(count, begin + max(1, tile // words)))
        at, word = np.nonzero(np.arange(words) >= one[:, None] // 64)
        row = one[at]
        counter = [np.full(len(row), _ALL if start >> s & 1 else 0, dtype=np.uint64) for s in range(slices)]
        over = np.zeros(len(row), dtype=np.uint64)
        for bit in range(64):
            carry = planes[bit, word] ^ masks[bit, row]
            for digit in counter:
                digit ^= carry  # the sum without carry; where it became 0 a carry goes on
                carry &= ~digit
            over |= carry
            if bit % 8 == 7:
                live = over != _ALL
                row, word, over, counter = row[live], word[live], over[live], [digit[live] for digit in counter]
        found, place = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = row[found], 64 * word[found] + place
        valid = (right > left) & (right < count)
        yield left[valid], right[valid]


def connecting_links(values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the first one that chains of close pairs join it with."""
    root = np.arange(len(values))
    for left, right in close_pairs(values, radius):
        while len(left):
            a, b = root[left], root[right]
            left, right, a, b = (x[a != b] for x in (left, right, a, b))
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[root[linked]], values[linked]


def _masks(free: int, pieces: int = 4) -> list[int]:
    """Bits that agree for each choice of all but two of the equal pieces of the lowest ``free`` bits' places."""
    size = free // pieces
    return [sum(((1 << size) - 1) << size * p for p in chosen) for chosen in combinations(range(pieces), pieces - RADIUS)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _refined(mask: int) -> list[int]:
    """Masks that also fix half of the bits that ``mask`` leaves free."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << free[bit] for bit in range(len(free)) if chosen >> bit & 1) for chosen in _masks(len(free))]


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with a chain of near ones between them.

    ``distinct`` holds each ``fingerprint`` once.
    """
    masks = _masks(64)
    near = lambda df, choices: df.select("fingerprint", F.explode(choices).alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    group = ["mask", "key"]
    first = near(distinct, F.array(*[F.lit(_signed(m)) for m in masks]))
    large = first.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP).select(*group)
    finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(r)) for r in _refined(m)]))])
    groups = first.join(large, group, "left_anti").unionByName(near(first.join(large, group, "left_semi"), finer[F.col("mask")]))

    def links(mask: np.ndarray, key: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        alone = new & np.append(new[1:], True)
        new, values = new[~alone], values[~alone].view(np.uint64)
        heads, begin = np.append(np.flatnonzero(new), len(values)), 0
        while begin < len(values):  # whole groups, several small ones together
            end = heads[min(np.searchsorted(heads, begin + RUN), len(heads) - 1)]
            a, b = connecting_links(np.unique(values[begin:end]))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            begin = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)  # the last group may go on in the next batch
        for batch in batches:
            held = np.concatenate([held, [batch.column(c).to_numpy() for c in (*group, "fingerprint")]], axis=1)
            if held.shape[1]:
                end = int(np.argmax((held[0] == held[0, -1]) & (held[1] == held[1, -1])))
                yield from links(*held[:, :end]) if end else ()
                held = held[:, end:]
        if held.shape[1]:
            yield from links(*held)

    return groups.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id of its group) of every row."""
    prints = saved(fingerprint_documents(docs))
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    parts = connected_components(near_fingerprints(classes.select("fingerprint")))
    placed = saved(classes.join(parts.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
                   .withColumn("component", F.coalesce("component", "fingerprint")))
    heads = placed.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("classes"))
    named = join_hot_keys(placed, saved(heads), "component", "classes").select("fingerprint", "n", "component_id")
    return join_hot_keys(prints, named, "fingerprint", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
