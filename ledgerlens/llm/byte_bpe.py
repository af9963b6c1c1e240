"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Merging by rank gives every byte string one token sequence, and cutting its last token off
leaves the token sequence of what stays.  So the tokens of a string follow from left to
right: a token may end where the pair (token before, token) would not have merged
otherwise.  The transducer guesses the token being read and keeps all guesses that can
still come true; a state is the set of those guesses with the tokens each of them still
owes.  Tokens that all guesses share are put out at once, so output lags behind input by at
most a few tokens.  States and arcs are built when a text first needs them and kept.

Rows: null counts as the empty text, which has no tokens.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import release_memory

#: Split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

_NEVER = 1 << 40  # rank of a pair that never merges


class MergeTransducer:
    """Encodes the pieces of split texts and keeps what it learned, within bounds.

    Known pieces are kept in two generations: one that comes again moves to the younger, and when that
    is full, the older is forgotten.  States are all forgotten when they are too many.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 100_000, max_pieces: int = 400_000):
        self.ranks, self.max_states, self.max_pieces = ranks, max_states, max_pieces
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.ending: list[int] = [-1]
        self.cuts: dict[bytes, int] = {}  # where a token's last merge joined its parts
        for token, rank in ranks.items():
            parts = self._merged(token, 2)
            if len(token) == 1 or len(parts) == 2:  # others never come out of merging
                self.cuts[token] = len(parts[0])
                node = 0
                for byte in token:
                    node = self.children[node].setdefault(byte, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                        self.ending.append(-1)
                self.ending[node] = rank
        self.follows: dict[int, bool] = {}  # token before << 32 | token
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self._restart()

    def _restart(self) -> None:
        """Forget all states but the first.  States are numbers, so that nothing refers in circles."""
        self.guesses: list[tuple] = []  # by state: (node in the token trie, token before, tokens owed) each
        self.numbers: dict[tuple, int] = {}
        self.put_out: list[tuple[int, ...]] = [()]
        self.put_out_numbers: dict[tuple, int] = {(): 0}
        self.arcs: dict[int, int] = {}  # state << 8 | byte -> next state << 32 | number of the tokens put out
        self._state(((0, -1, ()),))

    def _state(self, guesses: tuple) -> int:
        number = self.numbers.setdefault(guesses, len(self.guesses))
        if number == len(self.guesses):
            self.guesses.append(guesses)
        return number

    def _merged(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """Merge by rank, lowest and leftmost first, down to ``parts_left`` parts: what the transducer compiles."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether two neighbouring tokens stay apart when their joined bytes are merged by rank.

        Undo the merges that made the two tokens, latest first, and look each time whether the
        parts at the border would have merged with each other before the merge undone last.
        """
        left, right, limit, apart = self.tokens[before], self.tokens[token], _NEVER, True
        while apart := self.ranks.get(left + right, _NEVER) >= limit:
            if len(left) == 1 and len(right) == 1:
                break
            rank_left = self.ranks[left] if len(left) > 1 else -1
            rank_right = self.ranks[right] if len(right) > 1 else -1
            if rank_left > rank_right:
                limit, left = rank_left, left[self.cuts[left]:]
            else:
                limit, right = rank_right + 1, right[:self.cuts[right]]
        if len(self.follows) >= 400_000:
            self.follows.clear()
        self.follows[before << 32 | token] = apart
        return apart

    def _read(self, guesses: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """Read one byte: advance every guess, and end the token that may end here.  Also the tokens put out."""
        after, children, ending, follows = [], self.children, self.ending, self.follows
        for node, before, owed in guesses:
            if (child := children[node].get(byte)) is None:
                continue
            if children[child]:  # a longer token may follow
                after.append((child, before, owed))
            if (token := ending[child]) >= 0:
                apart = before < 0 or follows.get(before << 32 | token)
                if apart is None:
                    apart = self._may_follow(before, token)
                if apart:
                    after.append((0, token, (*owed, token)))
        first, shared = after[0][2], 0
        for at, token in enumerate(first):
            for guess in after:
                if len(guess[2]) <= at or guess[2][at] != token:
                    break
            else:
                shared += 1
                continue
            break
        if shared:
            return tuple([(node, before, owed[shared:]) for node, before, owed in after]), first[:shared]
        return tuple(after), ()

    def encode_piece(self, piece: bytes) -> list[int]:
        """Follow known arcs; the first unknown one is kept, and what comes behind it is read without keeping."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.guesses) > self.max_states:
            self._restart()
        state, out, arcs = 0, [], self.arcs
        for at, byte in enumerate(piece):
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                guesses, done = self._read(self.guesses[state], byte)
                number = self.put_out_numbers.setdefault(done, len(self.put_out))
                if number == len(self.put_out):
                    self.put_out.append(done)
                arcs[state << 8 | byte] = self._state(guesses) << 32 | number
                out += done
                for byte in piece[at + 1:]:
                    guesses, done = self._read(guesses, byte)
                    if done:
                        out += done
                break
            state = arc >> 32
            if done := arc & 0xFFFFFFFF:
                out += self.put_out[done]
        else:
            guesses = self.guesses[state]
        out += next((owed for node, _, owed in guesses if node == 0), ())
        return out

    def encode(self, pieces: Iterable[str]) -> bytes:
        """Ids of all pieces as little-endian unsigned 32-bit integers."""
        known, older, out = self.pieces, self.older, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = older.get(piece)
                if ids is None:
                    numbers = self.encode_piece(piece.encode("utf-8"))
                    ids = pack(f"<{len(numbers)}I", *numbers)
                if len(piece) <= 64:
                    if 2 * len(known) >= self.max_pieces:
                        self.older = older = known
                        self.pieces = known = {}
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of each chunk of ids; characters cut by a token or chunk border wait for their last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids)))
    yield machine.decode(b"", final=True)


_CODERS: dict[str, tuple[MergeTransducer, regex.Pattern]] = {}


def _coder(rank_file: str, keep: int) -> tuple[MergeTransducer, regex.Pattern]:
    """One transducer for each worker process, so that what a task has learned serves the next."""
    if rank_file not in _CODERS:
        release_memory()
        _CODERS[rank_file] = MergeTransducer(read_ranks(rank_file), keep // 4, keep), regex.compile(SPLIT_PATTERN)
        gc.freeze()  # the trie stays for good; collections need not visit it
    return _CODERS[rank_file]


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", chunk: int = 4096, keep: int = 400_000) -> DataFrame:
    """Replace ``text`` by ``ids``, ``n_tokens``, and the SHA-256 of the ids and of the decoded text.

    ``ids`` holds little-endian unsigned 32-bit integers; ``rank_file`` must exist on every worker.
    A worker keeps the ids of at most ``keep`` pieces: fewer take less memory and more time.
    """
    added = ["ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    others = [c for c in docs.columns if c != text and c not in added]
    schema = docs.select(*others, F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, pattern = _coder(rank_file, keep)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                payloads, decoded = [], []
                for value in part.column(text):
                    ids = machine.encode(pattern.findall(value.as_py() or ""))
                    payloads.append(ids)
                    numbers = np.frombuffer(ids, dtype="<u4").tolist()
                    digest = hashlib.sha256()
                    for piece in decode_stream((numbers[i:i + chunk] for i in range(0, len(numbers), chunk)), machine.tokens):
                        digest.update(piece.encode("utf-8"))
                    decoded.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in others]
                    + [pa.array(payloads, pa.binary()), pa.array([len(p) // 4 for p in payloads], pa.int64()),
                       pa.array([hashlib.sha256(p).hexdigest() for p in payloads], pa.string()), pa.array(decoded, pa.string())],
                    names=[*others, *added])

    return docs.select(*others, text).mapInArrow(run, schema)
