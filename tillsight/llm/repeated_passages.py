"""Removal of long passages that occur more than once in a corpus.

Every stretch of ``LENGTH`` bytes (a window) is named after the gram in it with
the smallest hash, its anchor. Equal windows have equal anchors, so windows can
be compared anchor by anchor in many tasks. Neighbouring windows with the same
anchor form a segment, and only hashes of segments are exchanged at first. A
segment found twice is repeated as a whole. Different segments with one anchor
may share a part: their bytes are fetched and compared with a run-length
compressed index of all segments of the anchor (see ``run_length_index``).

An anchor with too many different segments for one task gets them cut into
single windows, each of which is an anchor of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import slices
from tillsight.llm.columns import per_salt, salt, salts_seen, text_of
from tillsight.llm.run_length_index import repeated_parts
from tillsight.session import materialize

LENGTH = 200
GRAM = 64
# Windows compared at a time, and in one segment at most.
CHUNK = 1 << 20
LONGEST = 512
# Bytes of segments that one index covers, and segments of an anchor in one index.
INDEX_BYTES = 1 << 20
CROWD = 4000

_ODD = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1

SEGMENT_SCHEMA = (
    "doc_id long, text_hash long, at int, windows int, anchor long, digest long, again boolean"
)
PART_SCHEMA = "anchor long, digest long, start int, end int"


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over the upper and lower bits."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base & _ALL, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hasher:
    """Hashes of parts of a text of up to ``CHUNK`` windows."""

    codes = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD))
    up = _powers(_ODD, CHUNK + LENGTH)
    down = _powers(pow(_ODD, -1, 1 << 64), CHUNK + LENGTH)

    def __init__(self, data: np.ndarray):
        terms = self.codes[data] * self.up[: len(data)]
        self.sums = np.append(np.uint64(0), np.cumsum(terms))

    def grams(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, _ALL, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _segments(data: np.ndarray, row: np.ndarray, ends: np.ndarray, gram: int) -> Iterator[tuple]:
    """Segments of texts that lie one after the other in ``data``: text number,
    first byte in ``data``, windows, anchor, digest, and whether the anchor
    occurs again in the segment."""
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[low : low + CHUNK + LENGTH - 1]
        hasher = _Hasher(part)
        grams = hasher.grams(gram)
        anchors = _smallest(grams, LENGTH - gram + 1)
        of = row[low : low + len(anchors)]
        inside = np.arange(low, low + len(anchors)) + LENGTH <= ends[of]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(anchors)))
        first, windows = first[inside[first]], windows[inside[first]]
        # Periodic text may have one anchor throughout.
        pieces = -(-windows // LONGEST)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(first, pieces) + piece * LONGEST
        windows = np.minimum(np.repeat(windows, pieces) - piece * LONGEST, LONGEST)
        if not len(first):
            continue
        held = windows + LENGTH - gram
        before = np.cumsum(held) - held
        places = np.repeat(first - before, held) + np.arange(held.sum())
        hits = np.add.reduceat(grams[places] == np.repeat(anchors[first], held), before)
        digests = hasher.parts(first, first + windows + LENGTH - 1)
        yield of[first], low + first, windows, anchors[first], digests, hits > 1


def _find_segments(gram: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SEGMENT_SCHEMA.split(", ")]
        for part in slices(batches, "bytes"):
            texts = part["bytes"].cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            starts = offsets - offsets[0]
            row = np.repeat(np.arange(len(texts)), np.diff(starts))
            for of, at, windows, anchors, digests, again in _segments(data, row, starts[1:], gram):
                ids = part.select(["doc_id", "text_hash"]).take(pa.array(of))
                numbers = [
                    pa.array((at - starts[of]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                    pa.array(anchors.view(np.int64)),
                    pa.array(digests.view(np.int64)),
                    pa.array(again),
                ]
                yield pa.record_batch([*ids.columns, *numbers], names)

    return run


def _index_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of segments that occur in others with the same anchor. The rows come
    sorted by anchor and digest."""

    def found(keys: list, strings: list) -> pa.RecordBatch:
        of, start, end = repeated_parts(strings, LENGTH)
        anchors, digests = (np.array(k, np.int64)[of] for k in zip(*keys))
        columns = [anchors, digests, start.astype(np.int32), end.astype(np.int32)]
        return pa.record_batch([pa.array(c) for c in columns], ["anchor", "digest", "start", "end"])

    keys, strings, size = [], [], 0
    for batch in batches:
        rows = (batch[c].to_pylist() for c in ("anchor", "digest", "bytes"))
        for anchor, digest, string in zip(*rows):
            if keys and keys[-1] == (anchor, digest):
                continue
            if size >= INDEX_BYTES and keys[-1][0] != anchor:
                yield found(keys, strings)
                keys, strings, size = [], [], 0
            keys.append((anchor, digest))
            strings.append(string)
            size += len(string)
    if keys:
        yield found(keys, strings)


def _cut(row: Column) -> Column:
    return F.substring(F.col("bytes"), row.at + 1, row.windows + (LENGTH - 1))


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left.doc_id.eqNullSafe(right.of_id) & (left.text_hash == right.of_hash)


def repeated_spans(texts: DataFrame, gram: int = GRAM) -> DataFrame:
    """Which bytes of ``texts`` are covered by windows that also start elsewhere:
    of_id, of_hash and ``spans``, an array of starts and ends that may overlap.

    ``texts`` has the columns doc_id, text_hash and bytes. Texts without such
    bytes are not listed.
    """
    found = texts.mapInArrow(_find_segments(gram), SEGMENT_SCHEMA)
    segments = materialize(found, "segments").withColumn("salt", salt(F.col("doc_id")))
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), salts_seen().alias("seen")
    )
    repeated = per_salt(anchors.where("n > 1 or again").drop("n", "again"))
    segments = materialize(
        segments.join(repeated, ["anchor", "salt"], "left_semi"), "anchored-segments"
    )

    # Different segments; the place of one copy stands for all.
    place = F.struct("doc_id", "text_hash", "at", "windows")
    distinct = materialize(
        segments.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"),
            F.max("again").alias("again"),
            F.min(place).alias("place"),
            salts_seen().alias("seen"),
        ),
        "distinct-segments",
    )
    shared = distinct.withColumn("salt", salt(F.col("digest")))
    crowds = shared.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), salts_seen().alias("others")
    )
    crowds = per_salt(crowds.where("n > 1 or again").drop("again"), "others")
    wanted = (
        shared.join(crowds, ["anchor", "salt"])
        .groupBy(F.col("place.doc_id").alias("of_id"), F.col("place.text_hash").alias("of_hash"))
        .agg(F.collect_list(F.struct("anchor", "digest", "n", "place.at", "place.windows")).alias("cut"))
    )
    strings = (
        texts.join(wanted, _same_text(texts, wanted))
        .select("bytes", F.explode("cut").alias("cut"))
        .select("cut.anchor", "cut.digest", "cut.n", _cut(F.col("cut")).alias("bytes"))
    )
    parts = (
        strings.where(F.col("n") <= CROWD)
        .select("anchor", "digest", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(_index_parts, PART_SCHEMA)
    )
    if gram < LENGTH and not crowds.where(F.col("n") > CROWD).isEmpty():
        crowded = strings.where(F.col("n") > CROWD).dropDuplicates(["anchor", "digest"])
        named = crowded.select(
            F.col("anchor").alias("doc_id"), F.col("digest").alias("text_hash"), "bytes"
        )
        spans = repeated_spans(materialize(named, "crowded-segments"), LENGTH)
        parts = parts.unionByName(
            spans.select(
                F.col("of_id").alias("anchor"), F.col("of_hash").alias("digest"), F.inline("spans")
            )
        )
    whole = distinct.where("copies > 1").select(
        "anchor",
        "digest",
        F.lit(0).alias("start"),
        (F.col("place.windows") + (LENGTH - 1)).alias("end"),
    )
    marks = parts.unionByName(whole).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct("start", "end")).alias("parts")
    )
    placed = per_salt(marks.join(distinct.select("anchor", "digest", "seen"), ["anchor", "digest"]))
    return (
        segments.join(placed, ["anchor", "digest", "salt"])
        .select(
            F.col("doc_id").alias("of_id"),
            F.col("text_hash").alias("of_hash"),
            F.transform(
                "parts",
                lambda p: F.struct(
                    (p.start + F.col("at")).alias("start"), (p.end + F.col("at")).alias("end")
                ),
            ).alias("spans"),
        )
        .groupBy("of_id", "of_hash")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for part in slices(batches, "bytes"):
        columns = [[], [], [], []]
        for text, spans in zip(part["bytes"].to_pylist(), part["spans"]):
            removed, count, kept = 0, 0, text
            if spans.is_valid:
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(change) > 0
                removed, count = int(gone.sum()), int(np.diff(gone, prepend=False).sum() + 1) // 2
                kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
            for column, value in zip(columns, (len(text), removed, count, kept)):
                column.append(value)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(values, t) for values, t in zip(columns, types)]
        yield pa.record_batch([part["doc_id"], *arrays], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes of its text, n_removed, n_spans
    (runs of removed bytes) and ``kept``, the other bytes one after the other.

    A byte goes if it lies in a window that also starts anywhere else, in any
    row or in the same one; windows may overlap. All copies go. Texts are taken
    as UTF-8 and may be cut inside a character. A null text is empty. Rows that
    repeat both doc_id and text count as documents of their own, and texts
    shorter than a window always stay. An empty table gives an empty result;
    columns other than doc_id and text are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_of()).alias("text_hash"),
        F.encode(text_of(), "UTF-8").alias("bytes"),
    )
    spans = repeated_spans(texts)
    return (
        texts.join(spans, _same_text(texts, spans), "left")
        .select("doc_id", "bytes", "spans")
        .mapInArrow(
            _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
        )
    )
