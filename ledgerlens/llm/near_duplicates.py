"""Near-duplicate documents by MinHash and odd sketches.

1. Every whole text becomes a set of word shingles, a MinHash sample of it and an *odd
   sketch*: a bitmap in which each sample value flips one bit.  The number of bits in which
   two sketches differ tells how many samples differ, most precisely where it matters, at
   high similarity.
2. Texts with the same shingle set are one class with one representative.
3. Samples are cut into bands.  Representatives that agree in a band are candidates.  In each
   band's group every member is first compared with one leader only, another in every band, so
   that a large group of near copies costs as many comparisons as it has members.  What these
   links connect needs no further proof; only in groups that are still in several parts are all
   members compared with each other, by parity bitmaps of their full sets, block against block.
4. Candidates whose sketches can't belong to similar texts are let go; the others are compared
   on their full shingle sets.

A pair at the very threshold shares no band with probability 2e-5, at similarity 0.8 with 1e-7.

Rows: null texts and texts without words have an empty set and are linked with nothing but repeats of
their own row.  Ids may repeat or be null: rows are told apart by numbers given here, and read again by
their id and a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, saved
from ledgerlens.llm.own_columns import set_aside
from ledgerlens.llm.shingles import shingle_sets
from ledgerlens.llm.text import mix

BANDS, ROWS = 40, 5
SKETCH_BITS = 1024
#: Similar at this many hundredths of the union or more.
THRESHOLD = 75

#: Bits of the parity bitmap of a full shingle set, and members of a group that are compared at once.
FOLD_BITS, BLOCK = 4096, 1024
#: Rounds in which the members of a band's group are compared with one leader only.
LEADER_ROUNDS = 2

#: Rows that agree in these are repeats of one row.
_KEY = ["_id", "_text"]

_SAMPLES = BANDS * ROWS
_random = np.random.Generator(np.random.PCG64(75))
_FACTOR = (_random.integers(0, 1 << 32, _SAMPLES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFT = _random.integers(0, 1 << 32, _SAMPLES, dtype=np.uint64).astype(np.uint32)[:, None]
_NUMBER = np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of the hash functions."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for begin in range(0, len(values), 2048):
        part = (values[None, begin:begin + 2048] * _FACTOR + _SHIFT).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return mix(least.astype(np.uint64) | _NUMBER)


def _sketch(samples: np.ndarray) -> bytes:
    """Parity of the number of samples that fall on each bit."""
    return np.packbits(np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the key; a row without an id is known by two hashes of its text."""
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit(1)))).withColumn("_text", F.xxhash64("text"))


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the key, ``n_shingles``, ``same`` (two hashes of the set), ``bands`` and ``sketch`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, bands, sketches = [], [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                if len(found):
                    samples = _samples(found)
                    same.append(mix(np.array([found.sum(), np.bitwise_xor.reduce(found)])).view(np.int64).tolist())
                    bands.append(mix(samples.reshape(BANDS, ROWS).sum(axis=1) * np.uint64(5)).view(np.int64))
                    sketches.append(_sketch(samples))
                else:
                    same.append(None), bands.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *_KEY)), pa.array(sizes, pa.int64()), pa.array(same, pa.list_(pa.int64())),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", *_KEY, "n_shingles", "same", "bands", "sketch"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_KEY, "text")
            .mapInArrow(run, "doc_id long, _id long, _text long, n_shingles long, same array<long>, bands array<long>, sketch binary"))


def _near_sizes(a: str, b: str) -> Column:
    """Similar sets are of similar size."""
    return 100 * F.least(a, b) >= THRESHOLD * F.greatest(a, b)


def _plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose sketches differ in no more bits than those of similar texts can.

    Similar texts differ in a quarter of the samples on average; six standard deviations more are
    allowed, and each differing sample changes two bits at most.
    """
    quarter = _SAMPLES * (1 - THRESHOLD / 100)
    most = 2 * (quarter + 6 * (quarter * THRESHOLD / 100) ** 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64).reshape(batch.num_rows, -1) for c in ("s", "t"))
                near = np.bitwise_count(left ^ right).sum(axis=1) <= most
                yield batch.select(["a", "b"]).filter(pa.array(near))

    s, t = sketches.select(F.col("row").alias("a"), F.col("sketch").alias("s")), sketches.select(F.col("row").alias("b"), F.col("sketch").alias("t"))
    return pairs.join(s, "a").join(t, "b").select("a", "b", "s", "t").mapInArrow(run, "a long, b long")


def _fold(texts: DataFrame) -> DataFrame:
    """``row`` and the parity bitmap of its full shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = [np.packbits(np.bincount((x % np.uint64(FOLD_BITS)).astype(np.int64), minlength=FOLD_BITS) & 1).tobytes()
                     for x in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(folds, pa.binary())], names=["row", "fold"])

    return texts.select("row", "text").mapInArrow(run, "row long, fold binary")


def _open_pairs(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of a band's group that lie in different parts and may be similar.

    Bitmaps of full sets never differ in more bits than the sets do in shingles, so a pair that
    differs in more bits than similar sets may have different shingles is out for certain.  A
    group is dealt into blocks, and blocks are compared with blocks; only pairs that may be
    similar leave a task.
    """
    count = groups.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    bins = max(1, groups.count() // 20_000)
    folds = _fold(texts.join(groups.select("row").distinct(), "row", "left_semi"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = (groups.join(count, ["band", "key"]).join(folds, "row").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .withColumn("bin", F.pmod(F.xxhash64("band", "key"), F.lit(bins)))
             .select("bin", "low", "high", "band", "key", "own", "row", "size", "part", "fold"))

    def run(table: pa.Table) -> pa.Table:
        band, key, own, ids, size, part = (table.column(c).to_numpy() for c in ("band", "key", "own", "row", "size", "part"))
        fold = np.frombuffer(b"".join(table.column("fold").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        order = np.lexsort((key, band))
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(band[order]) != 0)]))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(heads, np.append(heads[1:], len(ids))):
            group = order[begin:end]
            first, second = (group, group) if low == high else (group[own[group] == low], group[own[group] == high])
            for at in range(0, len(first), 64):
                some = first[at:at + 64, None]
                differ = np.bitwise_count(fold[some[:, 0], None, :] ^ fold[None, second, :]).sum(axis=2, dtype=np.int64)
                near = (100 + THRESHOLD) * differ <= (100 - THRESHOLD) * (size[some] + size[second])
                x, y = np.nonzero(near & (part[some] != part[second]))
                left.append(ids[some[x, 0]])
                right.append(ids[second[y]])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    return dealt.groupBy("bin", "low", "high").applyInArrow(run, "a long, b long")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                near = []
                for x, y in zip(shingle_sets(part.column("s")), shingle_sets(part.column("t"))):
                    shared = len(x) + len(y) - len(np.union1d(x, y)) if 100 * min(len(x), len(y)) >= THRESHOLD * max(len(x), len(y)) else 0
                    near.append(shared > 0 and 100 * shared >= THRESHOLD * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    s, t = texts.select(F.col("row").alias("a"), F.col("text").alias("s")), texts.select(F.col("row").alias("b"), F.col("text").alias("t"))
    return pairs.join(s, "a").join(t, "b").select("a", "b", "s", "t").mapInArrow(run, "a long, b long")


def _judged(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The result of every row with its key, and ``docs`` with the key, repeated rows once."""
    keyed = _keyed(docs)
    wordless = F.array("_id", "_text", F.lit(0).cast("long"))  # longer than the hashes of a set
    sketched = saved(sketch_texts(keyed).withColumn("same", F.coalesce("same", wordless)).withColumn("row", F.monotonically_increasing_id()))
    if not sketched.groupBy(*_KEY).count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(_KEY)
    # the smallest id of a class stands for it in the result, a null one only if there is no other
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    classes = saved(sketched.groupBy("same").agg(F.min("row").alias("chosen"), first))
    distinct = sketched.where("n_shingles > 0").join(classes.select(F.col("chosen").alias("row")), "row", "left_semi").select("row", *_KEY, "n_shingles", "bands", "sketch")
    banded = distinct.select("row", F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = saved(banded.join(shared, ["band", "key"], "left_semi").select("band", "key", "row", "size", F.col("row").alias("part")))
    candidates = distinct.join(groups.select("row").distinct(), "row", "left_semi")
    sketches, texts = saved(candidates.select("row", "sketch")), saved(keyed.select(*_KEY, "text").join(candidates.select("row", *_KEY), _KEY).select("row", "text"))

    found, parts = None, None
    for turn in range(LEADER_ROUNDS + 1):
        if turn < LEADER_ROUNDS:
            draw = F.xxhash64("row", "band", F.lit(turn))
            chosen = F.struct(F.col("row").alias("a"), F.col("part").alias("own"), F.col("size").alias("large"))
            leaders = groups.groupBy("band", "key").agg(F.min_by(chosen, draw).alias("leader"))
            pairs = (groups.join(leaders, ["band", "key"]).where("part != leader.own").where(_near_sizes("size", "leader.large"))
                     .select("leader.a", F.col("row").alias("b")))
            new = saved(_confirmed(_plausible(_ordered(pairs), sketches), texts))
        else:
            new = saved(_confirmed(_ordered(_open_pairs(groups, texts)), texts))
        if not new.isEmpty():
            found = new if found is None else found.union(new)
            parts = connected_components(found)
            groups = (groups.drop("part").join(parts.withColumnRenamed("id", "row"), "row", "left")
                      .select("band", "key", "row", "size", F.coalesce("component", "row").alias("part")))
        if turn < LEADER_ROUNDS:
            split = groups.groupBy("band", "key").agg((F.min("part") != F.max("part")).alias("several")).where("several").drop("several")
            groups = saved(groups.join(split, ["band", "key"], "left_semi"))
    if parts is None:
        parts = classes.select(F.col("chosen").alias("id"), F.col("chosen").alias("component")).limit(0)
    placed = classes.join(parts, classes.chosen == parts.id, "left").select("same", "first", F.coalesce("component", "chosen").alias("component"))
    heads = placed.groupBy("component").agg(F.min("first").alias("head"))
    result = (sketched.select("row", "doc_id", *_KEY, "n_shingles", "same").join(placed.join(heads, "component").select("same", "head"), "same")
              .select("doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept"), *_KEY))
    return result, keyed


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``component_id`` is the smallest id that links reach, the document's own included; ``kept`` marks
    the one row of each group that stays.
    """
    return _judged(docs)[0].drop(*_KEY)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, all columns kept."""
    docs, restored = set_aside(docs, {"doc_id", "text"})
    judged, once = _judged(docs)
    return once.join(judged.where("kept").select(*_KEY), _KEY, "left_semi").select(*restored)
