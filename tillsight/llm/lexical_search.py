"""Ranked search of documents for query texts, term at a time with few accumulators.

A document's score for a query is the sum over the query's terms of a weight
for the term's rarity times a saturated count of the term in the document, in
whole numbers, so that results don't depend on the order of additions.

Every task ranks its own documents: it goes through a query's terms from the
rarest to the most common one and gives a running score (an accumulator) to
each document it meets. Once all remaining terms together can't lift a new
document to the k-th best running score, no more documents get one; those that
have one are scored to the end. Only each task's best documents are exchanged.

Queries are taken in blocks of a bounded size, which are sent to every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import lower_words, slices
from tillsight.llm.columns import text_of
from tillsight.session import materialize

TOP = 10
# Bytes of query text that are searched together; more queries take more passes.
BLOCK_BYTES = 4 << 20

# A term is a longest run of ASCII letters, digits and non-ASCII characters.
NOT_IN_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACED = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
# Stands for a null doc_id inside tasks; it sorts first, as null does.
_NO_ID = np.iinfo(np.int64).min

COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
BEST_SCHEMA = "query int, doc_id long, score long"


def query_terms(text: str | None) -> Counter[str]:
    """How often each term occurs in a query."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(t for t in re.split(NOT_IN_TERM, lower) if t)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, and where each text's terms start."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    # Arrow misreads case changes of texts that do not begin where their buffer does.
    spaced = _SPACED[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    cut = pa.Array.from_buffers(
        texts.type, len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(spaced)]
    )
    return lower_words(cut)


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per row with a term: doc_id, its number of terms, and which terms of
    ``vocabulary`` (by position) it holds how often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.large_string())
        for part in slices(batches):
            words, starts = _terms(part["text"])
            codes = pc.fill_null(pc.index_in(words, wanted), -1).to_numpy().astype(np.int64)
            row = np.repeat(np.arange(part.num_rows), np.diff(starts))
            known = codes >= 0
            pairs, counts = np.unique(
                row[known] * len(vocabulary) + codes[known], return_counts=True
            )
            ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary))
            ends = pa.array(ends, pa.int32())
            held = pa.array(pairs % max(len(vocabulary), 1), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, values)
                for values in (held, pa.array(counts, pa.int32()))
            ]
            found = pa.record_batch(
                [part["doc_id"], pa.array(np.diff(starts), pa.int64()), *lists],
                ["doc_id", "n_terms", "terms", "counts"],
            )
            yield found.filter(pc.greater(found["n_terms"], 0))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, COUNTS_SCHEMA)


@dataclass
class _Query:
    """Terms from the rarest to the most common one, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class _Postings:
    """The documents of a batch by term, with each one's share of the score."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int, n_docs: int, n_terms: int):
        self.ids = pc.fill_null(batch["doc_id"], _NO_ID).to_numpy()
        codes = batch["terms"].flatten().to_numpy()
        tf = batch["counts"].flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * batch["n_terms"].to_numpy() * n_docs // n_terms
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
        order = np.argsort(codes, kind="stable")
        self.rows = row[order]
        self.shares = (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))[order]
        self.starts = np.searchsorted(codes[order], np.arange(n_vocabulary + 1))
        self.most = np.zeros(n_vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.shares, self.starts[held])

    def of(self, term: int) -> slice:
        return slice(self.starts[term], self.starts[term + 1])

    def scores(self, query: _Query, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the best ``top``, and their exact scores.

        ``floor`` is a score that ``top`` documents are known to reach.
        """
        running = np.zeros(len(self.ids), np.int64)
        gains = query.weights * self.most[query.terms]
        rest = np.append(np.cumsum(gains[::-1])[::-1], 0)
        done = 0
        for done, (term, weight) in enumerate(zip(query.terms, query.weights)):
            if rest[done] < running.max(initial=0) and len(running) >= top:
                floor = max(floor, np.partition(running, -top)[-top])
            if rest[done] < floor:
                break
            found = self.of(term)
            running[self.rows[found]] += weight * self.shares[found]
        else:
            done = len(query.terms)
        rows = np.flatnonzero(running)
        scores = running[rows]
        for term, weight in zip(query.terms[done:], query.weights[done:]):
            found = self.of(term)
            holders = self.rows[found]
            if len(holders) and len(rows):
                at = np.minimum(np.searchsorted(holders, rows), len(holders) - 1)
                scores += np.where(holders[at] == rows, weight * self.shares[found][at], 0)
        return rows, scores


def _best_documents(counted: DataFrame, queries: list[_Query], n_vocabulary: int, top: int):
    """The best ``top`` documents of every task for each query."""
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            postings = _Postings(batch, n_vocabulary, n_docs, n_terms)
            for number, query in enumerate(queries):
                ids, scores = best[number]
                floor = scores[top - 1] if len(scores) == top else 0
                rows, new = postings.scores(query, top, floor)
                reach = new >= max(floor, 1)
                if not reach.any():
                    continue
                ids = np.concatenate([ids, postings.ids[rows[reach]]])
                scores = np.concatenate([scores, new[reach]])
                first = np.lexsort([ids, -scores])[:top]
                best[number] = ids[first], scores[first]
        sizes = [len(ids) for ids, _ in best]
        ids, scores = (np.concatenate([b[k] for b in best] or [[]]).astype(int) for k in (0, 1))
        yield pa.record_batch(
            [
                pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
                pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                pa.array(scores, pa.int64()),
            ],
            ["query", "doc_id", "score"],
        )

    return counted.mapInArrow(run, BEST_SCHEMA)


def _search_block(docs: DataFrame, items: list[Row], item_type: str, top: int) -> DataFrame:
    """Ranked documents for the queries of one block."""
    spark = docs.sparkSession
    wanted = [query_terms(item["text"]) for item in items]
    vocabulary = sorted(set().union(*wanted))
    code = {term: k for k, term in enumerate(vocabulary)}
    counted = materialize(count_terms(docs, vocabulary), "term-counts")
    n_docs = counted.count()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    frequency = dict(holders.toLocalIterator())

    def prepared(terms: Counter[str]) -> _Query:
        known = [(frequency[code[t]], code[t], n) for t, n in terms.items() if code[t] in frequency]
        rarest_first = sorted(known)
        weights = [
            n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
            for held, _, n in rarest_first
        ]
        return _Query(
            np.array([c for _, c, _ in rarest_first], np.int64), np.array(weights, np.int64)
        )

    best = _best_documents(counted, [prepared(w) for w in wanted], len(vocabulary), top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(
        [(k, item["item_id"]) for k, item in enumerate(items)], f"query int, item_id {item_type}"
    )
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` for each row of ``queries``:
    item_id, rank (from 1), doc_id and score.

    Equal scores rank by ascending doc_id, null first. Rows without any of a
    query's terms are not listed, so a query may have fewer results or, with a
    null or empty text, none. A row that repeats a doc_id ranks on its own; a
    query row that repeats both item_id and text is answered once. Texts of any
    length are read whole, an empty table gives no rows, and columns other than
    doc_id, item_id and text are not read.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", text_of().alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES)
    found = None
    for number in range(max(n_blocks, 1)):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_blocks, 1))) == number
        ranked = _search_block(docs, asked.where(in_block).collect(), item_type, top)
        found = ranked if found is None else found.unionByName(ranked)
    return found
