"""Personal data in texts: plain rules and a semi-Markov conditional random field.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers in
their regular form. The random field then looks at the digit-bearing stretches
that no rule settled. It scores whole candidate spans with features such as the
number of digits, how they are grouped and what stands around them, and picks
boundaries and types together by dynamic programming over spans of bounded
length.

The field is trained on spans that the rules find, written in other usual ways
(without the plus sign, with other separators), and on stretches without any.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrow_text import slices
from tillsight.llm.columns import text_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits before a match would have been part of it, so matches start at a first digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_ATOM = re.compile(r"[0-9]+|[^\W0-9]+|\s|.", re.DOTALL)
MAX_ATOMS = 12
# Stretches that the field looks at: atoms with digits and what may join them. One
# ends only where the next digit is too many atoms away for a span to reach it.
_STRETCH = re.compile(
    r"[+(]?(?<!\w)[^\W\d]*+\d++"
    rf"(?:(?:[^\W\d]++|[\x20().+/-]){{0,{MAX_ATOMS}}}+\d++)*+\w*"
)
FIELD_KINDS = ("ip", "card", "phone")
TRAINING_STRETCHES = 600
EPOCHS = 12
# How much more likely than no entity a span must be.
MARGIN = 2.0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ sign, which keeps long runs of letters linear."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[Span]:
    """Spans in regular form, by kind and then by place."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        values = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(v) <= 3 and int(v) <= 255 for v in values):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0]) if m.end() - m.start() <= 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a candidate span looks like as a whole, and what touches it."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    separators = "".join(sorted(set(re.sub(r"[0-9]", "", span))))
    around = text[start - 1 : start] + text[end : end + 1]
    values = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    return [
        "any",
        f"digits {len(digits)}",
        f"groups {'-'.join(str(len(g)) for g in groups)}",
        f"separators {separators}",
        f"touches letter or digit {any(c.isalnum() for c in around)}",
        f"has letter {any(c.isalpha() for c in span)}",
        f"luhn {16 <= len(digits) <= 19 and passes_luhn(digits)}",
        f"four byte values {values}",
        f"ends in digit {span[-1:].isdigit() and (span[:1].isdigit() or span[:1] in '+(')}",
    ]


class SpanField:
    """Weights of (kind, feature) pairs, and decoding with them."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights

    def _segments(self, text: str) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
        """Atom boundaries, and every candidate span with a digit in it."""
        ends = [0, *(m.end() for m in _ATOM.finditer(text))]
        return ends, [
            (i, j, span_features(text, ends[i], ends[j]))
            for i in range(len(ends) - 1)
            if text[ends[i]] in "+(" or text[ends[i]].isdecimal()
            for j in range(i + 1, min(i + MAX_ATOMS, len(ends) - 1) + 1)
            if text[ends[j] - 1].isdecimal() and ends[j] - ends[i] >= 7
        ]

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def decode(self, text: str) -> list[Span]:
        """The best set of non-overlapping typed spans; ties go to fewer spans."""
        ends, segments = self._segments(text)
        best = [0.0] * len(ends)
        back: list[tuple[int, str] | None] = [None] * len(ends)
        by_end: dict[int, list] = {}
        for i, j, features in segments:
            by_end.setdefault(j, []).append((i, features))
        for j in range(1, len(ends)):
            best[j] = best[j - 1]
            for i, features in by_end.get(j, ()):
                for kind in FIELD_KINDS:
                    score = best[i] + self.score(kind, features) - MARGIN
                    if score > best[j]:
                        best[j], back[j] = score, (i, kind)
        spans, j = [], len(ends) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                spans.append((kind, ends[i], ends[j]))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def learn(self, text: str, truth: set[Span], rate: float) -> None:
        """One step up the gradient of the log-likelihood of ``truth``."""
        ends, segments = self._segments(text)
        n = len(ends)
        scored = [
            (i, j, kind, features, self.score(kind, features))
            for i, j, features in segments
            for kind in FIELD_KINDS
        ]
        ahead, behind = np.full(n, -np.inf), np.full(n, -np.inf)
        ahead[0] = behind[-1] = 0.0
        by_end, by_start = {}, {}
        for item in scored:
            by_end.setdefault(item[1], []).append(item)
            by_start.setdefault(item[0], []).append(item)
        for j in range(1, n):
            ways = [ahead[j - 1], *(ahead[i] + s for i, _, _, _, s in by_end.get(j, ()))]
            ahead[j] = np.logaddexp.reduce(ways)
        for i in range(n - 2, -1, -1):
            ways = [behind[i + 1], *(behind[j] + s for _, j, _, _, s in by_start.get(i, ()))]
            behind[i] = np.logaddexp.reduce(ways)
        for i, j, kind, features, score in scored:
            expected = np.exp(ahead[i] + score + behind[j] - ahead[-1])
            step = rate * (((kind, ends[i], ends[j]) in truth) - expected)
            if abs(step) > 1e-6:
                for feature in features:
                    old = self.weights.get((kind, feature), 0.0)
                    self.weights[kind, feature] = old * (1 - 0.01 * rate) + step


def _rewritten(text: str, span: Span) -> list[tuple[str, set[Span]]]:
    """A found span in its own and in other usual forms, with its surroundings."""
    kind, start, end = span
    before, value, after = text[max(0, start - 12) : start], text[start:end], text[end : end + 12]
    forms = {value}
    if kind == "phone":
        forms |= {value[1:], re.sub(r"^\+[0-9]+ ?", "", value), re.sub(r"[ ().-]+", "-", value[1:])}
    if kind == "card":
        digits = re.sub(r"[^0-9]", "", value)
        forms |= {s.join(re.findall("[0-9]{1,4}", digits)) for s in ("", ".", "/")}
    found = []
    for form in sorted(forms):
        if len(form) >= 7:
            place = (kind, len(before), len(before) + len(form))
            found.append((before + form + after, {place}))
    return found


def training_stretches(text: str) -> list[tuple[str, set[Span]]]:
    """Examples from one text: its rule spans, and digits that are none of them."""
    spans = [s for s in rule_spans(text) if s[0] != "email"]
    examples = [e for s in spans for e in _rewritten(text, s)]
    taken = _covered(text, rule_spans(text))
    examples += [(m[0], set()) for m in _STRETCH.finditer(taken)]
    return examples


def _covered(text: str, spans: list[Span]) -> str:
    """The text with settled spans blanked out, at unchanged places."""
    for _, start, end in spans:
        text = text[:start] + "\n" * (end - start) + text[end:]
    return text


def train_field(docs: DataFrame) -> SpanField:
    """A field trained on up to ``TRAINING_STRETCHES`` texts that hold digits,
    taken in the order of a hash of doc_id; each gives a few short stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for order, text in zip(batch["order"].to_pylist(), batch["text"].to_pylist()):
                for stretch, truth in training_stretches(text)[:8]:
                    marks = ",".join(f"{k}:{a}:{b}" for k, a, b in truth)
                    rows.append({"order": order, "stretch": stretch, "truth": marks})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    sample = (
        docs.select(F.xxhash64("doc_id").alias("order"), text_of().alias("text"))
        .where(F.col("text").rlike("[0-9]{2}"))
        .mapInArrow(run, "order long, stretch string, truth string")
        .orderBy("order", "stretch")
        .limit(TRAINING_STRETCHES)
    )
    examples = []
    for row in sample.collect():
        marks = [m.split(":") for m in row.truth.split(",") if m]
        examples.append((row.stretch, {(k, int(a), int(b)) for k, a, b in marks}))
    field = SpanField({})
    for epoch in range(EPOCHS):
        for stretch, truth in examples:
            field.learn(stretch, truth, 0.3 / (1 + epoch))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Rule spans, and those together with what the field adds, both by kind and place."""
    rules = rule_spans(text)
    added = [
        (kind, m.start() + start, m.start() + end)
        for m in _STRETCH.finditer(_covered(text, rules))
        for kind, start, end in field.decode(m[0])
    ]
    order = {kind: number for number, kind in enumerate(KINDS)}
    return rules, sorted(rules + added, key=lambda s: (order[s[0]], s[1]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone (rule
    spans), rule_spans and spans, the last two written as kind:start:end.

    Places count code points, ends are exclusive. A null or empty text has no
    spans. Repeated rows give repeated results; other columns are not read.
    Without a ``field`` one is trained on ``docs``.
    """
    weights = (field or train_field(docs)).weights

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField(weights)
        for part in slices(batches):
            found = [all_spans(t, own) for t in part["text"].to_numpy(zero_copy_only=False)]
            counts = [Counter(kind for kind, _, _ in rules) for rules, _ in found]
            yield pa.record_batch(
                [
                    part["doc_id"],
                    *(pa.array([c[kind] for c in counts], pa.int64()) for kind in KINDS),
                    pa.array([_written(rules) for rules, _ in found]),
                    pa.array([_written(spans) for _, spans in found]),
                ],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "rule_spans", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    schema = ", ".join(f"n_{kind} long" for kind in KINDS)
    return texts.mapInArrow(run, f"doc_id long, {schema}, rule_spans string, spans string")
