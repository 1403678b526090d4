"""Near-duplicate detection with 64-bit SimHash fingerprints and Golay-code keys.

Fingerprints that differ in at most three bits are linked. A fingerprint is cut
into two segments of 23 bits and one of 18. However three differing bits fall
on the segments, one of the key kinds below has all its exact parts untouched
and at most two differing bits in the segment that it decodes to codewords, so
linked fingerprints always share a key. Fingerprints with a common key are then
compared in full.

Only distinct fingerprints are compared, and within a key only the links that
hold a group together are returned, so thousands of near copies cost about as
many links as there are copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import lower_words, slices
from tillsight.llm.columns import id_key, per_salt, salt, salts_seen, text_of
from tillsight.llm.components import smallest_reachable
from tillsight.llm.golay import near_indices
from tillsight.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints of one key that meet in one task; larger groups are compared
# share against share.
SHARE_ROWS = 4096


def _shingle_hashes(words: pa.Array, starts: np.ndarray, size: int):
    """Hash of every shingle, and where each text's shingles start."""
    counts = np.diff(starts)
    n_shingles = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(n_shingles)])
    begins = np.repeat(starts[:-1] - at[:-1], n_shingles) + np.arange(at[-1])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(words) >= size:
        places = np.minimum(begins, len(words) - size)
        columns = [words.take(pa.array(places + k)) for k in range(size)]
        joined = pc.binary_join_element_wise(*columns, " ")
        shingles = joined.cast(pa.binary()).to_numpy(zero_copy_only=False)
    else:
        shingles = np.empty(int(at[-1]), object)
    for row in short:
        shingles[at[row]] = " ".join(words.slice(starts[row], counts[row]).to_pylist()).encode()
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64, len(shingles)), at


def _bit_counts(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each non-empty range of hashes, how many have each of the 64 bits set.

    Bits are spread over bytes and added eight to a machine word, in blocks of
    at most 255 so that no byte overflows.
    """
    spread = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    blocks = -(-np.diff(at) // 255)
    first = np.concatenate([[0], np.cumsum(blocks)])
    inner = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
    sums = np.add.reduceat(spread.view(np.uint64), np.repeat(at[:-1], blocks) + 255 * inner, axis=0)
    return np.add.reduceat(sums.view(np.uint8), first[:-1], axis=0, dtype=np.int64)


def text_fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint for each text; a text without words gets zero."""
    words, starts = lower_words(texts)
    hashes, at = _shingle_hashes(words, starts, shingle_words)
    counts = np.diff(at)
    full = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint64)
    if len(full):
        ones = _bit_counts(hashes, np.append(at[:-1][full], at[-1]))
        majority = 2 * ones > counts[full][:, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null texts count as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = text_fingerprints(part["text"], shingle_words).view(np.int64)
            yield pa.record_batch([part["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; fingerprints within three bits share a key."""
    prints = prints.view(np.uint64)
    a = (prints & np.uint64((1 << 23) - 1)).astype(np.int64)
    b = ((prints >> np.uint64(23)) & np.uint64((1 << 23) - 1)).astype(np.int64)
    rest = (prints >> np.uint64(46)).astype(np.int64)
    all_rows = np.arange(len(prints))
    rows_a, near_a = near_indices(a)
    rows_b, near_b = near_indices(b)
    kinds = [
        (rows_b, (a[rows_b] << 12) | near_b),  # a untouched, up to two bits in b
        (rows_a, (b[rows_a] << 12) | near_a),  # b untouched, up to two bits in a
        (rows_a, (rest[rows_a] << 12) | near_a),  # rest untouched, up to two bits in a
        (all_rows, (b << 18) | rest),  # all bits in a
    ]
    # One bit in each segment leaves one half of b and one half of rest untouched.
    for half_b in (b & 0xFFF, b >> 12):
        for half_rest in (rest & 0x1FF, rest >> 9):
            exact = (half_b << 9) | half_rest
            kinds.append((rows_a, (exact[rows_a] << 12) | near_a))
    rows = np.concatenate([r for r, _ in kinds])
    keys = np.concatenate([(np.int64(kind) << 60) | k for kind, (_, k) in enumerate(kinds)])
    return rows, keys


def _key_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        ids = batch["id"].to_numpy()
        rows, keys = fingerprint_keys(prints)
        yield pa.record_batch(
            [pa.array(keys), pa.array(prints[rows]), pa.array(ids[rows])],
            ["key", "fingerprint", "id"],
        )


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between positions that join all fingerprints connected by steps of
    at most ``max_bits`` differing bits, without listing every such pair."""
    links = []
    rest = np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            if close.any():
                found = rest[close].tolist()
                links.extend((at, other) for other in found)
                reached.extend(found)
                rest = rest[~close]
    return links


def _linked(max_bits: int):
    """Function from rows sorted by key and tile to links between ids."""

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """The rows again, cut so that no group spans two pieces."""
        kept: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            piece = tuple(batch[c].to_numpy() for c in ("key", "tile", "fingerprint", "id"))
            last = np.flatnonzero((piece[0] != piece[0][-1]) | (piece[1] != piece[1][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut == 0 and kept and (kept[-1][0][-1], kept[-1][1][-1]) == (piece[0][0], piece[1][0]):
                kept.append(piece)
                continue
            kept.append(tuple(c[:cut] for c in piece))
            yield tuple(np.concatenate(c) for c in zip(*kept))
            kept = [tuple(c[cut:] for c in piece)]
        if kept:
            yield tuple(np.concatenate(c) for c in zip(*kept))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, tile, signed, ids in groups(b for b in batches if b.num_rows):
            if not len(key):
                continue
            prints = signed.view(np.uint64)
            new = np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1
            starts = np.concatenate([[0], new])
            sizes = np.diff(np.concatenate([starts, [len(key)]]))
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
            left, right = [ids[pairs]], [ids[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                if links := spanning_links(prints[start : start + size], max_bits):
                    ends = np.array(links) + start
                    left.append(ids[ends[:, 0]])
                    right.append(ids[ends[:, 1]])
            yield pa.record_batch(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"]
            )

    return run


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the ids of distinct fingerprints, enough to connect all that
    steps of at most ``max_bits`` (three at most) differing bits connect.

    A key shared by more than ``SHARE_ROWS`` fingerprints is cut into shares,
    and every pair of shares is compared in a task of its own.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")
    keys = materialize(
        distinct.select("fingerprint", "id").mapInArrow(
            _key_rows, "key long, fingerprint long, id long"
        ),
        "fingerprint-keys",
    )
    large = keys.groupBy("key").count().where(F.col("count") > SHARE_ROWS)
    shares = F.coalesce(F.ceil(F.col("count") / SHARE_ROWS), F.lit(1)).cast("int")
    share = F.pmod(F.hash("fingerprint"), F.col("shares"))
    tiled = (
        keys.join(large, "key", "left")
        .select("key", "fingerprint", "id", shares.alias("shares"))
        .select("*", share.alias("share"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(
            "key",
            (F.least("share", "col") * F.col("shares") + F.greatest("share", "col")).alias("tile"),
            "fingerprint",
            "id",
        )
    )
    return (
        tiled.repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(_linked(max_bits), "a long, b long")
        .distinct()
    )


def near_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links lead to.

    Null and empty texts share the fingerprint zero and form a group of their
    own with whatever lies near zero. Rows that repeat a doc_id are grouped by
    their texts. Other columns are not read; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    salted = prints.select("*", salt(F.col("doc_id")).alias("salt"))
    distinct = materialize(
        salted.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), salts_seen().alias("seen")),
        "distinct-fingerprints",
    )
    reachable = smallest_reachable(near_links(distinct.where("id is not null"), max_bits))
    groups = distinct.join(reachable.distinct(), "id", "left").select(
        "fingerprint", "seen", F.coalesce("component_id", "id").alias("component_id")
    )
    return salted.join(per_salt(groups), ["fingerprint", "salt"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each group of
    near copies the one with the smallest doc_id.

    Of rows equal in both doc_id and text, one stays.
    """
    groups = near_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rows = docs.select(
        F.struct("*").alias("row"), id_key().alias("id"), F.xxhash64(text_of()).alias("text_hash")
    )
    stay = rows.join(kept.select(id_key().alias("id")), "id", "left_semi")
    return stay.dropDuplicates(["id", "text_hash"]).select("row.*")
