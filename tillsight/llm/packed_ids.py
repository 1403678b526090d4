"""Token ids in compact files: Simple-8b words with an index of documents.

A 64-bit word holds a four-bit selector and 60 bits of ids. The selector says
how many ids there are and how wide they are; the last one is the escape for a
single id too wide for all others. Ids are packed in blocks, and the position
of every block's first word is stored, so blocks decode independently.

The files are Parquet tables with one row per run of documents, which any
store that Spark writes to can hold, and whose tasks can be repeated safely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.arrow_text import slices
from tillsight.llm.columns import text_of
from tillsight.llm.token_ids import ChunkEncoder, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BLOCK = 1024
CHUNKS_IN_CALL = 4096
# What the last token of a word ends with.
WORD_END = "</w>"

# Selector number -> ids in a word, and bits for each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
# The smallest number that needs more than 0, 1, 2 ... bits.
TOO_WIDE = np.uint64(1) << np.arange(61, dtype=np.uint64)

FILE_SCHEMA = (
    "shard int, start_in_shard long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<long>, words binary"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words of ``ids``, and where each block of ``BLOCK`` ids starts in them."""
    n_blocks = -(-len(ids) // BLOCK)
    # Blocks get a margin of zeros, which always fit, after their last id.
    padded = np.zeros((n_blocks, BLOCK + COUNTS[0]), np.uint64)
    full = np.zeros(n_blocks * BLOCK, np.uint64)
    full[: len(ids)] = ids
    padded[:, :BLOCK] = full.reshape(n_blocks, BLOCK)
    flat = padded.ravel()
    # Bits of the widest of 1, 2, 3 ... ids from each place on, from shorter runs.
    widest = {1: np.searchsorted(TOO_WIDE, flat, side="right").astype(np.uint8)}
    for count in COUNTS[-2::-1].tolist():
        half = min(c for c in widest if 2 * c >= count)
        run, ahead = widest[half].copy(), count - half
        np.maximum(run[:-ahead], run[ahead:], out=run[:-ahead])
        widest[count] = run
    choice = np.full(len(flat), len(COUNTS) - 1)
    for selector in range(len(COUNTS) - 2, -1, -1):
        choice[widest[COUNTS[selector]] <= WIDTHS[selector]] = selector
    sizes = np.minimum(BLOCK, len(ids) - np.arange(n_blocks) * BLOCK)
    # All blocks advance together, one word at a time.
    base = np.arange(n_blocks) * padded.shape[1]
    place = np.zeros(n_blocks, np.int64)
    block = np.arange(n_blocks)
    steps = []
    while len(block):
        at = base[block] + place[block]
        steps.append((block, at))
        place[block] += COUNTS[choice[at]]
        block = block[place[block] < sizes[block]]
    if not steps:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    of = np.concatenate([b for b, _ in steps])
    order = np.argsort(of, kind="stable")
    at = np.concatenate([a for _, a in steps])[order]
    words = choice[at].astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(choice[at] == selector)
        for k in range(count):
            words[mine] |= flat[at[mine] + k] << np.uint64(k * width)
    return words, np.searchsorted(of[order], np.arange(n_blocks))


def unpack(words: np.ndarray, block_starts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack`` was given."""
    if not size:
        return np.empty(0, np.int64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    # Ids of a block start anew at a multiple of BLOCK; the last word's padding is cut.
    block = np.searchsorted(block_starts, np.arange(len(words)), side="right") - 1
    start = block * BLOCK + before[:-1] - before[block_starts][block]
    out = np.zeros(len(block_starts) * BLOCK + COUNTS[0], np.int64)
    for number in range(len(COUNTS)):
        mine = np.flatnonzero(selector == number)
        mask = np.uint64((1 << int(WIDTHS[number])) - 1)
        for k in range(COUNTS[number]):
            value = (words[mine] >> np.uint64(k * WIDTHS[number])) & mask
            inside = start[mine] + k < (block[mine] + 1) * BLOCK
            out[(start[mine] + k)[inside]] = value[inside]
    return out[:size]


@cache
def _encoder(path: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    tokens = tokenizer.get_vocab(with_added_tokens=False)
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[number for token, number in tokens.items() if token.endswith(WORD_END)]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, np.int32) for f in found]

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many chunks in one text. Most are single words, whose last tokens tell
        where they end; others are encoded one by one."""
        single = np.fromiter(map(str.isalpha, chunks), bool, len(chunks))
        words, found, of, counts = np.flatnonzero(single), [], [], []
        for some in np.split(words, range(CHUNKS_IN_CALL, len(words), CHUNKS_IN_CALL)):
            (ids,) = ids_of([" ".join([chunks[k] for k in some.tolist()])])
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) != len(some):
                # The lower case of some letters is more than a letter.
                single[some] = False
                continue
            found.append(ids)
            of.append(some)
            counts.append(np.diff(ends, prepend=0))
        rest = np.flatnonzero(~single)
        parts = ids_of([chunks[k] for k in rest.tolist()])
        ids = np.concatenate([*found, *parts, np.empty(0, np.int32)])
        sizes = np.concatenate([*counts, np.fromiter(map(len, parts), np.int64, len(parts))])
        order = np.argsort(np.concatenate([*of, rest]))
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return ids[shift + np.arange(len(shift))], sizes

    return ChunkEncoder(encode)


def write_ids(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode every row's whole text, append the end id, and write the ids to
    files in ``path`` in ascending order of doc_id.

    A null or empty text has only the end id. Rows with a null doc_id come
    first; rows that repeat a doc_id follow one another.
    """
    vocabulary = vocabulary or tokenizer_file(VOCABULARY)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(vocabulary), 0
        for part in slices(batches):
            ids, starts = encoder.encode(part["text"])
            ids = np.insert(ids, starts[1:], END_ID)
            words, block_starts = pack(ids)
            row = {
                "shard": TaskContext.get().partitionId(),
                "start_in_shard": written,
                "doc_ids": part["doc_id"].to_pylist(),
                "lengths": np.diff(starts) + 1,
                "block_starts": block_starts,
                "words": words.tobytes(),
            }
            types = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], [*row])
            written += len(ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, ``start`` (ids of all documents
    before it), n_tokens and ``ids`` (little-endian unsigned 32-bit integers)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.concatenate([[0], np.cumsum(row["lengths"])])
                words = np.frombuffer(row["words"], np.uint64)
                ids = unpack(words, np.array(row["block_starts"]), int(ends[-1])).astype("<i4")
                packed = pa.Array.from_buffers(
                    pa.binary(),
                    len(row["doc_ids"]),
                    [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)],
                )
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(packed), row["shard"], np.int32)),
                        pa.array(row["start_in_shard"] + ends[:-1]),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        packed,
                    ],
                    ["shard", "start_in_shard", "doc_id", "n_tokens", "ids"],
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per shard: as many as the writing job had tasks.
    shards = files.groupBy("shard").agg(
        F.min(F.col("doc_ids")[0]).alias("first_id"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n_ids"),
    )
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    base = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    decoded = files.mapInArrow(
        run, "shard int, start_in_shard long, doc_id long, n_tokens long, ids binary"
    )
    return decoded.join(F.broadcast(base), "shard").select(
        "doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )
