"""Hard negatives: for each anchor, rows of other labels that score a little below its positives.

Components are scaled and floored to whole numbers; the score of two rows is their inner product.

Scores are first bounded from short codes.  A rotated vector is replaced by the signs of its components,
one bit each, and the vector's stored alignment with that code; what the code doesn't explain is
rotated and coded in turn, several times over.  A query is cut into bit planes, so its product with a code is a
few population counts.  By Cauchy and Schwarz the rest of a score is at most the product of the parts of
both vectors that lie outside the last code.  That gives an interval in which the score lies for certain.
Rows whose interval can't reach the result are let go after each code, and only the surviving ones are
scored in whole numbers, so the result is exact.

Rows with a null id, label or vector, or a vector without or with null or non-finite components, take
no part.  Rows that share an id count as one: the least by label, then by vector.  Vectors of
different lengths are never compared.  Sums of products must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved

#: Codes for each vector; bit planes of a query.
CODES, PLANES = 6, 8
#: Anchors of a block, and least and most rows of one.
ANCHORS, FEWEST_ROWS, MOST_ROWS = 8192, 4096, 65536


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same one in every process."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(width)).normal(size=(width, width)))[0]


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits (row, code, 64-bit word) and alignments (row, code) of vectors that are rotated before each code."""
    rest, (count, width) = vectors, vectors.shape
    codes, aligned = np.zeros((count, CODES, -(-width // 64) * 8), dtype=np.uint8), np.zeros((count, CODES))
    for number in range(CODES):
        rest = rest @ rotation(width)
        positive = rest >= 0
        codes[:, number, :-(-width // 8)] = np.packbits(positive, axis=1, bitorder="little")
        aligned[:, number] = np.abs(rest).mean(axis=1)
        rest -= np.where(positive, 1, -1) * aligned[:, number, None]
    return codes.view("<u8"), aligned


class CodedRows:
    """A block of rows with their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, aligned: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.codes, self.aligned = np.ascontiguousarray(codes.transpose(1, 2, 0)), np.ascontiguousarray(aligned.T)
        length = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = np.sqrt(length)
        self.rest = np.sqrt(np.maximum(length - vectors.shape[1] * np.cumsum(self.aligned ** 2, axis=0), 0))
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int32)

    def surviving(self, query: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Those of ``rows`` that ``keep(lowest scores, highest scores)`` keeps after every second code."""
        turned, width = query, len(query)
        score, error, square = np.zeros(len(rows)), np.zeros(len(rows)), float(query @ query)
        for number in range(CODES):
            turned = turned @ rotation(width)
            least, step = turned.min(), max(np.ptp(turned) / ((1 << PLANES) - 1), 1e-300)
            levels = np.rint((turned - least) / step).astype(np.int64)
            approximate = least + step * levels
            off = np.abs(turned - approximate).sum()
            planes = np.zeros((PLANES, self.codes.shape[1] * 8), dtype=np.uint8)
            planes[:, :-(-width // 8)] = np.packbits(levels >> np.arange(PLANES)[::-1, None] & 1, axis=1, bitorder="little")
            found = np.zeros(len(rows), dtype=np.int32)
            words = [word[rows] for word in self.codes[number]]
            for plane in planes.view("<u8"):  # highest bit first
                found <<= 1
                for word, bits in zip(words, plane):
                    found += np.bitwise_count(word & bits)
            # product of the query with a code of +1 and -1
            product = (2 * step) * found + (2 * least) * self.ones[number, rows] - approximate.sum()
            part = self.aligned[number, rows]
            score += part * product
            error += part * off
            if number % 2:
                outside = np.sqrt(np.maximum(square - np.maximum(np.abs(product) - off, 0) ** 2 / width, 0))
                most = self.rest[number, rows] * outside + error + (1e-9 * np.sqrt(square) * self.length[rows] + 1e-6)
                kept = keep(score - most, score + most)
                rows, score, error = rows[kept], score[kept], error[kept]
        return rows

    def best(self, query: np.ndarray, rows: np.ndarray, k: int, ranges: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the ids and scores of its ``k`` highest ones among ``rows``, ties by id."""

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), dtype=bool)
            for least, most in ranges:
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:
                    least = np.partition(sure, len(sure) - k)[len(sure) - k]
                kept |= (high >= least) & (low <= most)
            return kept

        rows = self.surviving(query, rows, keep)
        scores = self.vectors[rows] @ query
        out = []
        for least, most in ranges:
            valid = np.flatnonzero((scores >= least) & (scores <= most))
            first = valid[np.lexsort((self.ids[rows[valid]], -scores[valid]))[:k]]
            out.append((self.ids[rows[first]], scores[first]))
        return out


def _coded(vectors: DataFrame) -> DataFrame:
    """Add ``codes`` and ``aligned`` to rows with whole-number vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                codes, aligned = sign_codes(part.column("vector").flatten().to_numpy().reshape(-1, width).astype(np.float64))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(aligned), pa.list_(pa.float64()))],
                    names=[*part.schema.names, "codes", "aligned"])

    schema = vectors.select("*", F.lit(b"").alias("codes"), F.array().cast("array<double>").alias("aligned")).schema
    return vectors.mapInArrow(run, schema)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _in_blocks(asked: DataFrame, rows: DataFrame, blocks: tuple[int, int], schema: str,
               search: Callable[[dict, np.ndarray, CodedRows, int, int], Iterator[tuple]]) -> DataFrame:
    """Run ``search`` for every anchor against every block of rows, which are sorted by label.

    It gets the anchor, its vector, the rows, and where those of the anchor's label begin and end.
    """
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # both sides may come from the same table, so one of them takes columns of its own
    left = asked.select(*[F.col(c).alias(c) for c in asked.columns], dealt(blocks[0]).alias("q")).select("*", every(blocks[1]).alias("r"))
    right = rows.withColumn("r", dealt(blocks[1])).select("*", every(blocks[0]).alias("q"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(anchors: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(held):
            held = held.sort_by([("label", "ascending"), ("id", "ascending")])
            codes = np.frombuffer(b"".join(held.column("codes").to_pylist()), dtype="<u8").reshape(len(held), CODES, -1)
            block = CodedRows(held.column("id").to_numpy(), _matrix(held, "vector"), codes, _matrix(held, "aligned"))
            labels = held.column("label").to_numpy()
            plain = anchors.drop_columns(["vector"]).to_pylist()
            for anchor, query in zip(plain, _matrix(anchors, "vector")):
                found += search(anchor, query, block, *np.searchsorted(labels, [anchor["label"], anchor["label"] + 1]))
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*found) if found else [[]] * len(names))})

    keys = ("width", "q", "r")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                        highest: int = 95, scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The best ``negatives`` of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    An anchor's positives are the ``positives`` best other rows of its whole-number label.  Its negatives are rows of
    other labels that score from ``lowest`` to ``highest`` hundredths of the positive's score.  Higher
    scores come first, ties by smaller id.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), v.alias("vector"),
                            is_anchor.alias("anchor")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.floor(scale * x))
    rows = saved(_coded(one.select("id", "row.label", F.size("row.vector").alias("width"), whole.alias("vector"), "row.anchor")))
    size = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-size[1] // ANCHORS)), max(1, -(-size[0] // MOST_ROWS), min(cores, size[0] // FEWEST_ROWS))
    anchors, rows = rows.where("anchor").select("id", "label", "width", "vector"), rows.drop("anchor")

    def same_label(anchor: dict, query: np.ndarray, block: CodedRows, begin: int, end: int) -> Iterator[tuple]:
        others = np.arange(begin, end)
        found, = block.best(query, others[block.ids[begin:end] != anchor["id"]], positives, [(-np.inf, np.inf)])
        return ((anchor["id"], id_, score) for id_, score in zip(*found))

    def other_labels(anchor: dict, query: np.ndarray, block: CodedRows, begin: int, end: int) -> Iterator[tuple]:
        others = np.concatenate([np.arange(begin), np.arange(end, len(block.ids))])
        # bounds in whole numbers, so that no rounding decides
        ranges = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in anchor["positives"]]
        for positive, found in zip(anchor["positives"], block.best(query, others, negatives, ranges)):
            yield from ((anchor["id"], positive["id"], id_, positive["score"], negative) for id_, negative in zip(*found))

    near = _in_blocks(anchors, rows, blocks, "anchor long, id long, score long", same_label)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    chosen = (near.withColumn("place", place).where(F.col("place") <= positives)
              .groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asked = anchors.join(chosen, anchors.id == chosen.anchor).drop("anchor")
    hard = _in_blocks(asked, rows, blocks, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", other_labels)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
