"""Packing's ids of texts with very much white space equal those of the vocabulary's own library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from incidentscope.llm.packing import Encoder, read_vocabulary


def test_long_white_space_has_the_library_ids():
    rng, own = random.Random(1), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", " \n" * 600_000 + "<|endoftext|> x", None, "", "a  b <|endoftext|>"]
    gaps = [" " * 1500, "\n" * 1200, "\t " * 700, "　" * 1100, "\x1c" * 1200, " ", "\n", "word", ".", "é", "<|endoftext|>"]
    texts += ["".join(rng.choices(gaps, k=8)) for _ in range(300)]
    ids, begin = Encoder(read_vocabulary()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[begin[i]:begin[i + 1]].tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 0], i
