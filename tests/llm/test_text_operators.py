"""Text operators against brute-force answers on small, partly odd tables.

All texts, addresses and numbers below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tillsight.llm import (
    bpe,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    packed_ids,
    personal_data,
    quality_rules,
    section_tokens,
    simhash_dedup,
)
from tillsight.llm.token_ids import tokenizer_file

WORDS = "alpha beta gamma delta omega sigma theta kappa lambda zeta über niño été".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, salt int"


def _prose(seed: int, n: int) -> str:
    picks = np.random.default_rng(seed).integers(0, len(WORDS), n)
    return " ".join(WORDS[k] for k in picks).capitalize() + "."


def _texts() -> list[str | None]:
    near = _prose(1, 400)
    return [
        None,
        "",
        " \t\n\x0b",
        "one",
        "Two words",
        near,
        near,
        near.replace("alpha", "Alpha", 1) + " end",
        *(f"Shared LINE \n{_prose(k, 40)}\n shared line\n\n" for k in range(2, 16)),
        "Home | News | Shop | Help\n" * 9,
        "same eight words come here again and again " * 12,
        _prose(3, 30_000),
        "Write to jo@example.org or +44 (123) 555-0199, card 4111 1111 1111 1111, host 10.1.2.3",
        "<|endoftext|>İ ΣΑΣ Å é 你好 ½ 12 don't \x1c|",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with null columns and extra columns named like helper columns."""
    langs = [None, "en", "fr"]
    rows = [
        (k, t, langs[k % 3], None if k % 5 == 0 else f"s{k % 2}", None, "x", 1)
        for k, t in enumerate(_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows) == len(_texts())
    return found


def test_exact_copies(docs):
    groups = defaultdict(list)
    for k, text in enumerate(_texts()):
        groups[text or ""].append(k)
    for k, row in _by_id(exact_dedup.mark_copies(docs)).items():
        group = groups[_texts()[k] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), k == max(group))
        assert row.text_sha256 == hashlib.sha256((_texts()[k] or "").encode()).hexdigest()


def test_dropping_copies_keeps_one_of_repeated_rows(docs):
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for t in _texts()})


def test_quality_measures(docs):
    for k, row in _by_id(quality_rules.score_quality(docs).select("row.doc_id", "*")).items():
        text = _texts()[k] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.kept == (not row.base_failed and "|" not in text)


def test_boilerplate_fails_a_line_only_as_a_large_share_of_it(spark):
    article = f"{_prose(7, 60)} the privacy policy and the terms of use {_prose(8, 60)}"
    furniture = [
        "All rights reserved.",
        "Copyright 2021 The Example Trading Company Limited, London. All rights reserved.",
        "Privacy Policy - Terms of Use - Cookie Policy",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt",
    ]
    rows = [(0, article), (1, "\n".join([article, *furniture]))]
    scored = quality_rules.score_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.kept, r.clean_text) for r in scored.collect()] == [(True, article)] * 2


def test_menus_with_one_entry_a_line_go(spark):
    article = "\n".join([_prose(k, 30) for k in range(4)])
    menu = ["Home", "About us", "Our team", "News", "Shop", "Contact", "Help", "Log in"]
    poem = [f"{word} in the rain," for word in WORDS]
    rows = [
        (0, "\n".join([article, *menu])),
        (1, "\n".join(["Home · News · Shop · Help", article])),
        (2, "\n".join([article, *menu[:7]])),
        (3, "\n".join([*poem, article])),
    ]
    scored = quality_rules.score_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["row"].doc_id: (r.kept, r.clean_text) for r in scored.collect()}
    assert found == {0: (True, article), 1: (True, article), 2: (True, rows[2][1]), 3: (True, rows[3][1])}


def test_shared_lines(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    found = Counter(k for t in _texts() for k in {key(line) for line in (t or "").split("\n")})
    for k, row in _by_id(line_dedup.drop_shared_lines(docs)).items():
        lines = (_texts()[k] or "").split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 10]
        assert (row.text, row.n_lines) == ("\n".join(kept), len(lines))
        assert row.n_dropped == len(lines) - len(kept)


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles or [" ".join(words)] if s]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs):
    prints = [_fingerprint(t or "") for t in _texts()]
    group = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for k, row in _by_id(simhash_dedup.near_groups(docs)).items():
        assert (row.fingerprint, row.component_id) == (f"{prints[k]:016x}", group[k])
    kept = simhash_dedup.drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 2000).astype(np.uint64) * np.uint64(2)
    changed = prints.copy()
    for _ in range(3):
        changed ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    left, right = (
        set(zip(*(part.tolist() for part in simhash_dedup.fingerprint_keys(p))))
        for p in (prints, changed)
    )
    assert {row for row, _ in left & right} == set(range(len(prints)))


def test_large_key_groups_are_compared_in_shares(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARE_ROWS", 4)
    prints = [(1 << k) - 1 for k in range(40)]
    table = spark.createDataFrame([(p, k) for k, p in enumerate(prints)], "fingerprint long, id long")
    links = simhash_dedup.near_links(table)
    reached = simhash_dedup.smallest_reachable(links).distinct().collect()
    assert {(r.id, r.component_id) for r in reached} == {(k, 0) for k in range(40)}


def test_bpe_matches_the_library_and_decodes(docs):
    library = Tokenizer.from_file(tokenizer_file(bpe.VOCABULARY))
    for k, row in _by_id(bpe.decode_ids(bpe.encode_texts(docs))).items():
        ids = library.encode(_texts()[k] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
@pytest.mark.parametrize("top", [2, 50_000, 1 << 40])
def test_packed_words_round_trip(size, top):
    rng = np.random.default_rng(size)
    ids = np.where(rng.random(size) < 0.5, rng.integers(0, 7, size), rng.integers(0, top, size))
    words, starts = packed_ids.pack(ids)
    assert packed_ids.unpack(words, starts, size).tolist() == ids.tolist()


def test_packed_files(spark, docs, tmp_path):
    library = Tokenizer.from_file(tokenizer_file(packed_ids.VOCABULARY))
    path = f"{tmp_path}/ids"
    packed_ids.write_ids(docs, path)
    found, start = _by_id(packed_ids.read_ids(spark, path)), 0
    for k, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [packed_ids.END_ID]
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        assert (found[k].start, found[k].n_tokens) == (start, len(ids))
        start += len(ids)


def test_section_counts_match_the_tokens_places(docs):
    encoding, _ = section_tokens._encoding(tokenizer_file(section_tokens.VOCABULARY))
    expected = Counter()
    for k, text in enumerate(_texts()):
        data, at = (text or "").encode(), 0
        expected.update({(k, line): 0 for line in range(data.count(b"\n") + 1)})
        for token in encoding.encode_ordinary(text or ""):
            # A token counts for the line of its first byte.
            expected[k, data[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
    found = section_tokens.count_section_tokens(docs).collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in found} == dict(expected)


def test_very_long_runs_of_one_character(spark):
    texts = [" " * 1_500_000 + "a", "0" * 300_000 + ".0.0.1", "\n" * 20_000, "é" * 100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sections = section_tokens.count_section_tokens(table).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in sections} == {0: 1, 1: 1, 2: 20_001, 3: 1}
    spans = {r.doc_id: r.rule_spans for r in personal_data.find_personal_data(table).collect()}
    assert spans == {0: "", 1: f"ip:0:{len(texts[1])}", 2: "", 3: ""}
    kept = line_dedup.drop_shared_lines(table).collect()
    assert {r.doc_id: r.text for r in kept} == dict(enumerate(texts))


def test_section_counts_add_up(docs):
    encoding, _ = section_tokens._encoding(tokenizer_file(section_tokens.VOCABULARY))
    totals, sections = Counter(), Counter()
    for row in section_tokens.count_section_tokens(docs).collect():
        totals[row.doc_id] += row.n_tokens
        sections[row.doc_id] += 1
    for k, text in enumerate(_texts()):
        assert totals[k] == len(encoding.encode_ordinary(text or ""))
        assert sections[k] == (text or "").count("\n") + 1


def test_rule_spans_match_plain_patterns():
    text = "a@b@c.d e@f.g%h@i.j 1.2.3.4.5.6.7.8 300.1.1.1 +1 (234) 555-6789 x 4111-1111-1111-1111"
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = defaultdict(list)
    for kind, start, end in personal_data.rule_spans(text):
        found[kind].append(text[start:end])
    assert found["email"] == [m[0] for m in re.finditer(email, text)]
    assert found["ip"] == ["1.2.3.4", "5.6.7.8"]
    assert found["phone"] == ["+1 (234) 555-6789"]
    assert found["card"] == ["4111-1111-1111-1111"]
    assert personal_data.rule_spans("x" * 100_000 + "9" * 100_000) == []


def test_field_adds_spans_in_other_forms_and_leaves_plain_numbers(spark):
    texts = [f"Call +1 (389) 555-{k:04d} today, {1900 + k} items." for k in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.train_field(table)
    _, spans = personal_data.all_spans("Call (389) 555-5010 in 1998, 12 items", field)
    assert spans == [("phone", 5, 19)]


@pytest.mark.parametrize("distance", range(0, 120, 7))
def test_field_sees_whole_spans_far_from_other_numbers(distance):
    # Weights made up for the test: ten digits in the usual groups are a phone number.
    field = personal_data.SpanField({("phone", "groups 3-3-4"): 9.0})
    words = ("plain words follow here " * 6)[:distance]
    text = f"In 1998 {words} 555-123-4567 was the number"
    start = text.index("555")
    assert personal_data.all_spans(text, field)[1] == [("phone", start, start + 12)]


def test_stretches_of_long_words_take_linear_time():
    field = personal_data.SpanField({})
    assert personal_data.all_spans("x" * 300_000 + " " + "y" * 300_000, field) == ([], [])


def test_mixture_follows_weights_and_makes_up_shortages(spark):
    rows = [(k, "w " * 10, "en" if k < 600 else "fr", f"s{k % 3}") for k in range(700)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = mixing.plan_mixture(table, weights=({}, {"fr": 3.0}, {}), budget=6000, max_epochs=2)
    tokens = Counter()
    for row in plan.collect():
        tokens[row.lang] += row.n_tokens * row.copies
    # French has 2,000 tokens in two epochs, so English makes up the rest.
    assert abs(tokens["fr"] - 2000) <= 30 and abs(tokens["en"] - 4000) <= 30


def test_language_model_beats_word_frequencies(spark):
    rng = np.random.default_rng(2)
    tongues = [[f"{a}{b}{end}" for a in "bdg" for b in "aeiou"] for end in ("ing", "eau")]
    rows = [(k, " ".join(rng.choice(tongues[k % 2], 60))) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None)], "doc_id long, text string")
    scored = language_model.score_texts(table).where("held_out").toPandas()
    assert (scored["n_known"] == scored["n_tokens"]).all()
    assert scored["score"].sum() > 0.9 * scored["base_score"].sum()


def test_base_scores_match_plain_counts(docs):
    texts = {
        k: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
        for k, t in enumerate(_texts())
    }
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, words in texts.items() if not held_out[k] for w in words)
    total = sum(counts.values())
    for k, row in _by_id(language_model.score_texts(docs)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[k])
        known = sum(counts[w] > 0 for w in texts[k])
        assert (row.held_out, row.n_tokens, row.n_known) == (held_out[k], len(texts[k]), known)
        assert row.train_tokens == total and row.base_score == pytest.approx(base)
        assert row.score <= 1e-9


def test_context_favours_one_token_over_others_of_its_class(spark):
    cycle = [f"{a}{b}ing" for a in "bdgklmnp" for b in "aeiou"]
    rows = [(k, " ".join((cycle * 3)[k % 40 : k % 40 + 60])) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(table).where("held_out").toPandas()
    assert scored["score"].sum() > 0.7 * scored["base_score"].sum()


def test_class_probabilities_sum_to_one():
    tokens = language_model.tokens_of(pa.array(["a b c d", None, ""]))
    own = language_model.PartFeatures.of(language_model.features_of(tokens), 3)
    weights = np.random.default_rng(1).normal(size=(len(own.distinct), language_model.CLASSES))
    odds = language_model.class_log_odds(weights, own.numbers, np.float32(0))
    assert own.numbers.shape[1] == 7 and np.allclose(np.exp(odds).sum(axis=1), 1)


def test_contexts_have_features_of_their_own():
    words = " ".join(f"w{k}" for k in range(50_000))
    features = language_model.features_of(language_model.tokens_of(pa.array([words])))
    assert all(len(np.unique(kind)) == 50_001 - late for kind, late in zip(features, (0, 0, 1, 2)))


def test_feature_weights_are_means_by_how_often_parts_saw_them():
    def packed(*columns):
        kinds = (np.uint64, np.uint8, np.int32, np.float32)
        return [np.array(c, kind).tobytes() for c, kind in zip(columns, kinds)]

    names = ["features", "classes", "seen", "weights"]
    parts = [packed([5, 7], [1, 0], [3, 2], [1, 4]), packed([7, 7, 9], [1, 2, 0], [6, 6, 1], [8, 2, 3])]
    moved = pa.table({"bucket": [0, 0], **{n: [p[k] for p in parts] for k, n in enumerate(names)}})
    old = [np.array([5, 6], np.uint64).tobytes(), bytes([1, 3]), np.array([9, 9], "f4").tobytes()]
    before = pa.table({"bucket": [0], **{n: [v] for n, v in zip(["features", "classes", "weights"], old)}})
    (row,) = language_model.average_weights(moved, before).to_pylist()
    assert np.frombuffer(row["features"], np.uint64).tolist() == [5, 6, 7, 7, 7, 9]
    assert list(row["classes"]) == [1, 3, 0, 1, 2, 0]
    assert np.frombuffer(row["weights"], np.float32).tolist() == [1, 9, 1, 6, 1.5, 3]


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    packed_ids.write_ids(empty, f"{tmp_path}/none")
    for result in (
        exact_dedup.mark_copies(empty),
        quality_rules.score_quality(empty),
        line_dedup.drop_shared_lines(empty),
        simhash_dedup.near_groups(empty),
        bpe.decode_ids(bpe.encode_texts(empty)),
        packed_ids.read_ids(spark, f"{tmp_path}/none"),
        section_tokens.count_section_tokens(empty),
        personal_data.find_personal_data(empty),
        mixing.plan_mixture(empty),
        language_model.score_texts(empty),
    ):
        assert result.count() == 0


def test_pipeline_stages_keep_their_columns(spark, docs):
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "")
        assert table.columns == docs.columns
    assert table.count() > 0


def test_pipeline_over_dirty_documents(spark):
    result = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/odd")
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    assert result.where("n_tokens = 0").count() == 0
