"""Manifest, ranked search and repeated passages against brute-force answers.

All texts below are made up for these tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import lexical_search, merkle_manifest, repeated_passages
from tillsight.llm.run_length_index import repeated_parts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, branch string, n int"


def _prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeÅé"), 5)) for _ in range(n))


SHARED = _prose(100, 60)
TEXTS = [
    None,
    "",
    " \t\n",
    "Red-fox red_FOX 12 naïve",
    "a" * 5_000,
    " " * 100_000,
    "0" * 20_000 + ".0.0.1",
    _prose(1, 200),
    _prose(1, 200),
    *(f"{_prose(k, 30)} {SHARED} {_prose(50 + k, 30)}" for k in range(2, 12)),
    _prose(3, 5_000),
    "red fox " * 40,
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Odd rows: nulls in every column, a repeated row and one with a null id."""
    langs = [None, "fr", "en", "en"]
    made = [
        (k, t, langs[k % 4], None if k % 5 == 0 else "s", None if k % 3 == 0 else k, "x", 1)
        for k, t in enumerate(TEXTS)
    ]
    return [*made, made[8], (None, "red fox", "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The digest above the nodes and, for each node, its siblings upwards."""
    above = [[k] for k in range(len(nodes))]
    siblings = [[] for _ in nodes]
    while len(nodes) > 1:
        for run in (range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)):
            for k in run:
                for leaf in above[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        above = [sum(above[k : k + 2], []) for k in range(0, len(above), 2)]
        nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def test_manifest_proofs(docs, rows, tmp_path):
    def leaf(row):
        fields = (row[0], row[3], row[2], row[4], row[1])
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    order = {None: 0, "en": 1, "fr": 2}
    by_lang = [[] for _ in order]
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_lang[order[row[2]]].append(leaf(row))
    branches = [_tree(leaves) for leaves in by_lang]
    root, over = _tree([top for top, _ in branches])
    expected = Counter(
        (node, top, root, _hash(*siblings, *over[k]), root)
        for k, (top, all_siblings) in enumerate(branches)
        for node, siblings in zip(by_lang[k], all_siblings)
    )
    leaves = docs.select(
        merkle_manifest.branch_of("lang").alias("branch"),
        "doc_id",
        merkle_manifest.leaf_digest(*map(F.col, merkle_manifest.FIELDS)).alias("leaf"),
    )
    proofs = merkle_manifest.write_manifest(leaves, f"{tmp_path}/manifest")
    siblings = F.transform("steps", lambda s: F.lower(F.hex(F.concat(s.before, s.after))))
    found = proofs.select(
        *[F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")],
        F.sha2(F.array_join(siblings, ""), 256),
        F.lower(F.hex(merkle_manifest.folded(F.col("leaf"), F.col("steps")))),
    )
    assert Counter(map(tuple, found.collect())) == expected


def test_manifest_of_several_stored_levels(spark, tmp_path):
    size = merkle_manifest.WIDTH**2 + 5
    numbers = spark.range(size).withColumnRenamed("id", "doc_id")
    leaf = merkle_manifest.leaf_digest(F.col("doc_id"))
    leaves = numbers.select(F.lit("").alias("branch"), "doc_id", leaf.alias("leaf"))
    proofs = merkle_manifest.write_manifest(leaves, f"{tmp_path}/manifest").collect()
    root, siblings = _tree([_hash(f"{len(str(k))}:{k}") for k in range(size)])
    assert len(proofs) == size
    for row in proofs:
        assert row.root.hex() == row.subroot.hex() == root
        parts = [(s.before + s.after).hex() for s in row.steps]
        assert [p for p in parts if p] == siblings[row.doc_id]


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 300])
def test_search(spark, docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    items = [(0, "RED fox, red"), (1, None), (2, SHARED), (3, "absent 12"), (4, _prose(3, 40))]
    held = [(row[0], Counter(_terms(row[1]))) for row in rows]
    held = [(doc, c) for doc, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    expected = {}
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 25 + 75 * sum(counts.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in _terms(text)
                if t in counts
            )
            if score > 0:
                scores.append((-score, doc is not None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores)[:10]):
            expected[item, rank + 1] = (doc, -score)
    queries = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = lexical_search.search(docs, queries).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == expected
    assert len(found) == len(expected)


def test_search_of_many_long_texts(spark):
    """Texts that do not fit into one slice of a batch are each searched as they are."""
    made = [(k, f"Common Word{k} " * 60_000) for k in range(12)]
    docs = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    items = [(k, f"word{k}") for k in range(12)]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in found.collect()) == [
        (k, 1, k) for k in range(12)
    ]


def _without_repeats(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    """What is left of each text, and how many runs of bytes are gone."""
    counts = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    result = []
    for text in texts:
        gone, end = bytearray(len(text) + 1), 0
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                start = max(end, k)
                end = k + length
                gone[start:end] = b"\1" * (end - start)
        runs = sum(gone[k] and not gone[k + 1] for k in range(len(text)))
        result.append((bytes(b for b, g in zip(text, gone) if not g), runs))
    return result


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_repeated_passages(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = [(row[1] or "").encode() for row in rows]
    kept = _without_repeats(texts, repeated_passages.LENGTH)
    expected = Counter(
        (row[0], len(text), len(text) - len(rest), runs, rest)
        for row, text, (rest, runs) in zip(rows, texts, kept)
    )
    found = repeated_passages.remove_repeats(docs).collect()
    assert Counter((*row[:4], bytes(row.kept)) for row in found) == expected


def test_index_finds_repeated_parts():
    rng = np.random.default_rng(1)
    for _ in range(100):
        length = int(rng.integers(2, 9))
        base = rng.integers(97, 100, rng.integers(1, 60)).astype(np.uint8).tobytes()
        texts = [base[rng.integers(len(base)) :] + bytes([97 + k]) for k in range(5)]
        found = [bytearray(text) for text in texts]
        for text, start, end in zip(*repeated_parts(texts, length)):
            found[text][start:end] = bytes(end - start)
        rest = [bytes(f).replace(b"\0", b"") for f in found]
        assert rest == [kept for kept, _ in _without_repeats(texts, length)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "red fox")], "item_id int, text string")
    leaves = empty.select("branch", "doc_id", F.lit(b"").alias("leaf"))
    assert merkle_manifest.write_manifest(leaves, f"{tmp_path}/none").count() == 0
    assert lexical_search.search(empty, queries).count() == 0
    assert lexical_search.search(empty, queries.limit(0)).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
