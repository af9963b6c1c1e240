"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.text import mix, text_slices, word_hashes

WORDS = 5
_PLACE = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For every text its distinct shingles of five words, ascending.

    A text of one to four words has its whole sequence as the only shingle; a text without
    words has none.  Words are lower-cased (``A``-``Z``) runs of bytes other than white space.
    """
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
        for place in range(WORDS):
            joined += words[place:place + len(joined)] * _PLACE[place]
        joined = mix(joined)
        for begin, end in zip(first, first[1:]):
            if end - begin >= WORDS:
                found = np.sort(joined[begin:end - WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > begin:
                short = words[begin:end]
                yield mix((short * _PLACE[:len(short)]).sum(keepdims=True) + np.uint64(len(short)))
            else:
                yield np.zeros(0, dtype=np.uint64)
