"""Token ids in binary shard files with constant-time access by document key.

A shard holds the ids of a range of documents, in ascending key order:

    magic, id width, documents n, ids m           4 x int64
    keys                                          n x int64, ascending
    starts                                        (n + 1) x int64, counted in ids
    hash levels, bits of each level               int64, then int64 each
    level bitmaps                                 packed bits, padded to 8 bytes
    slots: fingerprint, document                  n x (uint32, uint32)
    ids                                           m x unsigned integers of the id width

The levels are a minimal perfect hash: a key is tried against one level after the other and
belongs to the first whose bit it alone has set; the number of bits set before it is its slot.
The slot's fingerprint tells keys of the shard from others.

A file's name holds the shard's number and its count of ids, so where a shard begins in the whole
sequence is known without opening others.  A shard is written under a name of its own attempt and renamed when complete, so a task that
runs again replaces nothing and leaves no half file under a final name.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import IS_SPACE, LOWER, mix, release_memory, text_bytes, text_slices, word_starts

MAGIC = 0x3130534449544F4B
_LOAD = 2  # bits for each key of a level
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _bit(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ _SEEDS[level]) % np.uint64(bits)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ _SEEDS[63]) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Level bitmaps of a minimal perfect hash over distinct keys, and the slot of every key."""
    levels, slots, left, filled = [], np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 0
    while len(left):
        bits = max(64, _LOAD * len(left))
        at = _bit(keys[left], len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        done = alone[at]
        slots[left[done]] = filled + np.cumsum(alone)[at[done]] - 1
        filled += int(done.sum())
        left = left[~done]
    return levels, slots


class Shard:
    """Read access to the bytes of one shard file."""

    def __init__(self, data: bytes):
        magic, width, n, m = np.frombuffer(data, "<i8", 4)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = 32
        self.keys = np.frombuffer(data, "<i8", n, at)
        at += 8 * n
        self.starts = np.frombuffer(data, "<i8", n + 1, at)
        at += 8 * (n + 1)
        count = int(np.frombuffer(data, "<i8", 1, at)[0])
        sizes = np.frombuffer(data, "<i8", count, at + 8)
        at += 8 * (count + 1)
        self.levels, self.before, filled = [], [], 0
        for bits in sizes:
            room = (int(bits) + 63) // 64 * 8
            level = np.unpackbits(np.frombuffer(data, np.uint8, room, at), count=int(bits)).astype(bool)
            self.levels.append(level)
            self.before.append(filled + np.cumsum(level) - 1)
            filled += int(level.sum())
            at += room
        self.slots = np.frombuffer(data, "<u4", 2 * n, at).reshape(n, 2)
        self.ids = np.frombuffer(data, f"<u{width}", m, at + 8 * n)

    def find(self, key: int) -> np.ndarray | None:
        """Ids of one document, or None if the shard doesn't hold it."""
        wanted = np.array([key], dtype=np.int64)
        for number, level in enumerate(self.levels):
            at = int(_bit(wanted, number, len(level))[0])
            if level[at]:
                fingerprint, row = self.slots[self.before[number][at]]
                if fingerprint == _fingerprint(wanted)[0] and self.keys[row] == key:
                    return self.ids[self.starts[row]:self.starts[row + 1]]
                return None
        return None


def shard_bytes(keys: np.ndarray, counts: np.ndarray, payload: list[bytes], width: int) -> Iterator[bytes]:
    """The parts of a shard file, in order."""
    starts = np.concatenate([[0], np.cumsum(counts)])
    levels, slots = build_index(keys)
    table = np.zeros((len(keys), 2), dtype="<u4")
    table[slots, 0], table[slots, 1] = _fingerprint(keys), np.arange(len(keys))
    yield np.array([MAGIC, width, len(keys), starts[-1]], dtype="<i8").tobytes()
    yield keys.astype("<i8").tobytes()
    yield starts.astype("<i8").tobytes()
    yield np.array([len(levels), *map(len, levels)], dtype="<i8").tobytes()
    for level in levels:
        packed = np.packbits(level).tobytes()
        yield packed.ljust((len(level) + 63) // 64 * 8, b"\0")
    yield table.tobytes()
    yield from payload


_TOKENIZERS: dict = {}
#: Ids of words seen lately and before that; a word that comes again moves to the first.
_WORD_IDS: list[dict[str, bytes]] = [{}, {}]


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words of all texts, and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts, inside = word_starts(data, offsets), ~IS_SPACE[data]
    packed = LOWER[data[inside]]
    heads = np.append(np.cumsum(inside)[starts] - 1, len(packed)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(heads), pa.py_buffer(packed))
    return words, np.searchsorted(starts, offsets)


def _encode_words(tokenizer_file: str, column: pa.Array, end_id: int, dtype: str, max_words: int = 200_000) -> list[bytes]:
    """Ids of every text plus the end id.

    The tokenizer drops white space before it looks for tokens, so a text's ids are those of
    its words; each distinct word is encoded once and kept for later batches.
    """
    if tokenizer_file not in _TOKENIZERS:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[tokenizer_file] = Tokenizer.from_file(tokenizer_file)
        _TOKENIZERS[tokenizer_file].encode_special_tokens = True
    words, first = _words(column)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    recent, older = _WORD_IDS
    unknown = []
    for word in (*distinct, ".", ","):
        if word not in recent:
            if word in older:
                recent[word] = older[word]
            else:
                unknown.append(word)
    # a last dot or comma after a letter is a token of its own: "word," shares the ids of "word"
    stems = {w: w[:-1] if w[-1:] in (".", ",") and w[-2:-1].lower()[-1:].isalpha() else w for w in unknown}
    fresh = list(set(stems.values()).difference(recent))
    for begin in range(0, len(fresh), 20_000):
        part = fresh[begin:begin + 20_000]
        for word, found in zip(part, _TOKENIZERS[tokenizer_file].encode_batch_fast(part, add_special_tokens=False)):
            recent[word] = np.array(found.ids, dtype=dtype).tobytes()
    for word, stem in stems.items():
        if word != stem:
            recent[word] = recent[stem] + recent[word[-1]]
    pieces = [recent[w] for w in distinct] + [np.array([end_id], dtype=dtype).tobytes()]
    if len(recent) > max_words:
        _WORD_IDS[:] = [{}, recent]
        del older
        release_memory()
    lengths = np.array([len(p) for p in pieces]) // np.dtype(dtype).itemsize
    heads = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    pool = np.frombuffer(b"".join(pieces), dtype=dtype)
    # the end id stands behind the words of every text
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), first[1:], len(pieces) - 1)
    size = lengths[order]
    ends = np.cumsum(size)
    ids = pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(heads[order] - (ends - size), size)]
    bounds = np.concatenate([[0], ends[first[1:] + np.arange(len(first) - 1)]])
    return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def write_token_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                       shard_characters: int = 12 << 20, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end each document with ``end_id``, write ids in ascending key order.

    ``key`` must be an integer that no two rows share; rows without a key are left out.  Null texts
    count as empty.  ``folder`` must be new and reachable from every worker.  Key ranges are cut by
    the keys' quantiles so that a shard holds about ``shard_characters`` characters of text.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    size = docs.agg(F.sum(F.octet_length("_text")), F.count(F.lit(1))).first()
    count = max(1, -(-int(size[0] or 0) // shard_characters))
    cuts = docs.stat.approxQuantile("_key", [i / count for i in range(1, count)], 0.1 / count) if count > 1 and size[1] else []
    cuts = np.array(sorted({int(c) for c in cuts}), dtype=np.int64)
    with_vocabulary = _width(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch.column("_text"), 4 << 20):
                part = batch.slice(rows.start, rows.stop - rows.start)
                keys = part.column("_key")
                shard = np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), keys, pa.array(_encode_words(tokenizer_file, part.column("_text"), end_id, f"<u{with_vocabulary}"), pa.binary())],
                    names=["shard", "key", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pyarrow.fs.LocalFileSystem(), folder)
        waiting: list[tuple[int, bytes]] = []
        current = None

        def flush() -> pa.RecordBatch:
            keys = np.array([k for k, _ in waiting], dtype=np.int64)
            counts = np.array([len(p) // with_vocabulary for _, p in waiting], dtype=np.int64)
            name = f"{base}/shard-{current:06d}-{counts.sum()}.ids"
            attempt = f"{base}/_attempt-{uuid.uuid4().hex}"
            with files.open_output_stream(attempt) as out:
                for part in shard_bytes(keys, counts, [p for _, p in waiting], with_vocabulary):
                    out.write(part)
            files.move(attempt, name)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([int(counts.sum())], pa.int64())], names=["shard", "ids"])

        for batch in batches:
            for shard, key_, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if waiting and shard != current:
                    yield flush()
                current = shard
                waiting.append((key_, ids))
        if waiting:
            yield flush()

    encoded = docs.mapInArrow(encode, "shard int, key long, ids binary")
    written = (encoded.repartition(count, "shard").sortWithinPartitions("shard", "key")
               .mapInArrow(write, "shard int, ids long"))
    files, base = pyarrow.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pyarrow.fs.LocalFileSystem(), folder)
    files.create_dir(base, recursive=True)
    written.agg(F.sum("ids")).collect()


def _width(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer
    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def read_token_shards(spark: SparkSession, folder: str, key: str = "doc_id", checksum: bool = False) -> DataFrame:
    """Every document of the shards: its key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers, or only their CRC-32 as ``ids_crc32``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "shard-*.ids").load(folder)
    named = [F.regexp_extract("path", r"shard-(\d+)-(\d+)\.ids$", i).cast("long").alias(c) for i, c in ((1, "shard"), (2, "total"))]
    earlier = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    before = files.select(*named).select("shard", F.coalesce(earlier, F.lit(0)).alias("before"))

    name, kind = ("ids_crc32", "long") if checksum else ("ids", "binary")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, first in zip(batch.column("content"), batch.column("before").to_pylist()):
                shard = Shard(content.as_buffer())
                for begin in range(0, len(shard.keys), 512):
                    keys = shard.keys[begin:begin + 512]
                    starts = shard.starts[begin:begin + len(keys) + 1]
                    ids = [shard.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, starts[1:])]
                    last = pa.array([zlib.crc32(x) for x in ids], pa.int64()) if checksum else pa.array(ids, pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts[:-1] + first), pa.array(np.diff(starts)), last],
                                                     names=[key, "start", "n_tokens", name])

    # one short row for each file of several megabytes
    return files.select(named[0], "content").join(F.broadcast(before), "shard").select("content", "before").mapInArrow(documents, f"`{key}` long, start long, n_tokens long, {name} {kind}")
