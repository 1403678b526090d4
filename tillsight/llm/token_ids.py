"""Whole texts to flat token ids by way of their distinct chunks.

Tokenizers that split at white space encode a chunk between two white-space
characters the same way wherever it stands. So a slice of texts is cut into
chunks, each distinct chunk is encoded once, and the texts' ids are gathered
from those.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks that a Python worker remembers are kept in a newer and an older half. A
# full newer half takes the place of the older one, so chunks in use stay.
CACHED_CHUNKS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fewer_chunks(texts: pa.Array) -> pa.Array:
    """The texts written so that fewer distinct chunks give the same ids.

    A-Z become lower case, and a full stop or comma between a letter and white
    space stands alone. Texts that may hold special tokens stay as they are.
    """
    if pc.any(pc.match_substring(texts, "<|")).as_py():
        return texts
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,])(\s)", r"\1 \2\3")


class ChunkEncoder:
    """For tokenizers that also put texts in lower case and cut words from
    punctuation. Encodes texts with ``encode_chunks``, which maps strings without white
    space to all their ids in one array and the number of ids of each."""

    def __init__(self, encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_chunks = encode_chunks
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_CHUNKS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [c for c in chunks if c not in known]
        known.update((c, older[c]) for c in missing if c in older)
        new = [c for c in missing if c not in older]
        if new:
            ids, counts = self.encode_chunks(new)
            data, ends = ids.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
            known.update((c, data[a:b]) for c, a, b in zip(new, [0, *ends], ends))
        return [known[c] for c in chunks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids start; the last
        entry is the number of ids. Null texts have no ids."""
        lists = pc.ascii_split_whitespace(_fewer_chunks(pc.fill_null(texts, "")))
        coded = lists.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        parts = self._ids_of(chunks)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        distinct_ids = np.frombuffer(b"".join(parts), np.int32)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = distinct_ids[np.repeat(shift, lengths) + np.arange(ends[-1])]
        words = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return ids, ends[words]
