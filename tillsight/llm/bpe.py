"""Byte-pair encoding in numpy merge rounds, and decoding.

The symbols of many words lie in one flat array. Each round looks up every
neighbouring pair by binary search over the sorted pair keys of the merge
list, and merges each word's lowest-ranked pair, until no word has a pair left.

The vocabulary file is a ``tokenizers`` JSON file whose words end in ``</w>``
and whose texts are put in NFC and lower case.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import slices
from tillsight.llm.columns import text_of
from tillsight.llm.token_ids import ChunkEncoder, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the rest follow from 256."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordMerger:
    """A vocabulary with its merge list as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + "</w>"] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol."""
        keys = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & (word[:-1] == word[1:])
        return np.append(np.where(found, self.order[at], NO_RANK), NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the words, and for each id the number of its word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[letters]
        symbols[np.cumsum(sizes) - 1] = self.final[letters[np.cumsum(sizes) - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done = []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            over = lowest == NO_RANK
            done.append((word[over], symbols[over]))
            merge = (ranks == lowest) & ~over
            # Of overlapping pairs, as in "aaa", every second one is merged.
            index = np.arange(len(merge))
            last_gap = np.maximum.accumulate(np.where(merge, -1, index))
            merge &= (index - last_gap) % 2 == 1
            at = np.flatnonzero(merge)
            symbols[at] = self.merged[ranks[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        of = np.concatenate([w for w, _ in done])
        order = np.argsort(of, kind="stable")
        return np.concatenate([s for _, s in done])[order], of[order]

    def _words(self, chunk: str) -> list[str]:
        """The words of a chunk of text, normalised."""
        if chunk.isascii():
            return self.find_words(chunk.lower())
        # Letter by letter: no letter's lower case depends on its neighbours.
        return self.find_words("".join(map(str.lower, unicodedata.normalize("NFC", chunk))))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of every chunk."""
        pieces: list[bytes] = []
        owner: list[int] = []
        special: list[tuple[int, int]] = []
        for number, chunk in enumerate(chunks):
            parts = self.special_split.split(chunk) if "<|" in chunk else [chunk]
            for part in parts:
                if part in self.special:
                    special.append((len(pieces), self.special[part]))
                    pieces.append(b"!")
                    owner.append(number)
                    continue
                words = self._words(part)
                pieces.extend(w.encode() for w in words)
                owner.extend([number] * len(words))
        if not pieces:
            return np.empty(0, np.int64), np.zeros(len(chunks), np.int64)
        ids, piece = self.merge_words(pieces)
        for at, token in special:
            ids[np.searchsorted(piece, at)] = token
        return ids, np.bincount(np.array(owner)[piece], minlength=len(chunks))


@cache
def _merger(path: str) -> WordMerger:
    return WordMerger(path)


@cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(_merger(path).encode_chunks)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ``ids`` (little-endian unsigned 32-bit integers) of
    every row's whole text.

    A null or empty text has no ids. Repeated rows are encoded alike; other
    columns are not read.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for part in slices(batches):
            ids, starts = encoder.encode(part["text"])
            offsets = pa.py_buffer((starts * 4).astype(np.int32))
            packed = pa.Array.from_buffers(
                pa.binary(), part.num_rows, [None, offsets, pa.py_buffer(ids.astype("<i4"))]
            )
            yield pa.record_batch(
                [part["doc_id"], pa.array(np.diff(starts)), packed], ["doc_id", "n_tokens", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with the ``text`` that their ids decode to:
    the tokens of the vocabulary with a space between them."""
    path = vocabulary or tokenizer_file(VOCABULARY)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _merger(path).tokens
        for part in slices(batches, "ids"):
            sizes = pc.binary_length(part["ids"]).to_numpy() // 4
            ids = np.frombuffer(b"".join(part["ids"].to_numpy(zero_copy_only=False)), "<i4")
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, tokens.take(pa.array(ids)))
            texts = pc.binary_join(lists, " ")
            yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
