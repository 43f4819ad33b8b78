"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a position where both start a token and where the tokenizer always
starts a new word, so neither chunk's edge can have changed the tokens kept.
If an overlap holds no such position it is doubled, and at last the chunk is.
In shorter texts the same positions part the words, and each distinct word is
encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
# Words whose count a worker remembers; a forgotten one is only encoded again.
REMEMBERED_WORDS = 500_000
# The tokenizer drops white space and encodes the words between apart from each other.
WORD_START = r"(?<=[ \t\n\r])(?=[^\s])"


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, stable: str = WORD_START) -> int:
    """Tokens of a text as if it were encoded whole. `stable` matches where a word always starts."""
    boundary = re.compile(stable)

    def starts(begin: int, size: int) -> np.ndarray:
        encoded = tokenizer.encode(text[begin : begin + size], add_special_tokens=False)
        return np.array([a for a, _ in encoded.offsets], dtype=np.int64) + begin

    total, done, size = 0, 0, chunk
    end, current = size, starts(0, size)
    while end < len(text):
        reach = overlap
        while True:
            begin = max(done, end - reach)
            following = starts(begin, chunk + reach)
            common = np.intersect1d(current, following)
            common = common[(common > begin) & (common < end)]
            splice = next((p for p in common.tolist() if boundary.match(text, p)), None)
            if splice is not None or begin == done:
                break
            reach *= 2
        if splice is None:
            size *= 2
            end, current = done + size, starts(done, size)
            continue
        total += int(((current >= done) & (current < splice)).sum())
        done, size = splice, chunk
        end, current = begin + chunk + reach, following
    return total + int((current >= done).sum())


def token_count(tokenizer_file: str):
    """A column function: tokens of a whole text, without added special tokens. Null counts as empty.

    `tokenizer_file` is a tokenizers JSON whose words are separated by white
    space. It is read here and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        spaces = str.maketrans("\t\n\r", "   ")
        for texts in batches:
            parted = [None if t is None or len(t) > CHUNK_CHARS else t.translate(spaces).split(" ") for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({w for words in parted if words for w in words} - known.keys())
            for at in range(0, len(new), 10_000):
                encoded = tokenizer.encode_batch_fast(new[at : at + 10_000], add_special_tokens=False)
                known.update(zip(new[at : at + 10_000], map(len, encoded), strict=True))
            counts = [
                sum(map(known.__getitem__, words)) if words else count_long(tokenizer, text) if text else 0
                for words, text in zip(parted, texts, strict=True)
            ]
            yield pd.Series(counts, dtype="int64")

    return F.pandas_udf(run, "bigint")
