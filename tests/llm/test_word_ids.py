"""Ids that are put together from words equal the tokenizer's own."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm import token_shards


def test_ids_of_words_equal_ids_of_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    # texts made up for the test: no words, words that end where a text does, other white space, signs
    texts = ["", None, " ", "ab", "cd", "Hello, World. a.b,c .", "x\u0085y z é　ß, ,. ..", "<|endoftext|> 12.5,", "\t\x0ba\r\n"]
    found = token_shards._encode_words(path, pa.array(texts), 1, "<u2")
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
