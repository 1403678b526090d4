"""Token counts of the sections of a text, from one encoding of the whole text.

Every token of a byte-level vocabulary stands for a known number of bytes, so
a running sum gives each token's place in the text. Tokens are then matched to
the sections by binary search over the sections' ends. A token that crosses a
boundary counts for the section that holds its first byte, so the counts of
all sections add up to the count of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import UNICODE_WHITESPACE
from tillsight.llm.arrow_text import slices
from tillsight.llm.columns import text_of
from tillsight.llm.token_ids import tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# White space of this length is more than the split pattern can go back over.
_LONG_BLANK = re.compile(f"[{UNICODE_WHITESPACE}]{{10000,}}")


@cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the number of bytes of every token."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, number in ranks.items():
        sizes[number] = len(token)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Token ids of a text. The split pattern keeps all but the last character
    of white space before a word together, so long white space is encoded so."""
    ids, done = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def section_counts(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each line of the text; a line break belongs to the line it ends."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == ord("\n")) + 1, len(data))
    spans = sizes[np.array(encode_ids(text, encoding), np.int64)]
    first_bytes = np.cumsum(spans) - spans
    section = np.searchsorted(ends, first_bytes, side="right")
    return np.bincount(section, minlength=len(ends))


def count_section_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per line of every text: doc_id, section (from 0) and n_tokens.

    A null or empty text has one section without tokens. Repeated rows give
    repeated results; other columns are not read.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(path)
        for part in slices(batches):
            texts = part["text"].to_numpy(zero_copy_only=False)
            counts = [section_counts(t, encoding, sizes) for t in texts]
            lengths = np.array([len(c) for c in counts])
            yield pa.record_batch(
                [
                    part["doc_id"].take(pa.array(np.repeat(np.arange(len(counts)), lengths))),
                    pa.array(np.concatenate([np.arange(n) for n in lengths])),
                    pa.array(np.concatenate(counts).astype(np.int64)),
                ],
                ["doc_id", "section", "n_tokens"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, section long, n_tokens long")
