"""Personal data in text: fixed patterns, and a semi-Markov conditional random field.

The patterns find what is well separated.  Where entities run into each other, such as
a phone number directly before a card number, a pattern takes both for one and fails.
There the random field scores whole candidate spans and chooses boundaries and kinds
together.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import read_table

KINDS = ("email", "ip", "card", "phone")
# A candidate span has at most this many digits, those of the longest card number.
MAX_DIGITS = 19

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ISLAND = re.compile(r"[+(]?[0-9][ ().+0-9-]*+")
_RUN = re.compile(r"[0-9]+")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield "email", start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all pattern matches, by kind, then place."""
    spans = list(_emails(text))
    if not _RUN.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def span_features(text: str) -> list[str]:
    """What a candidate says about itself as a whole; the random field weighs these."""
    digits = _digits(text)
    groups = [len(g) for g in _RUN.findall(text)]
    found = ["any"]
    if text[0] == "+":
        found.append("plus")
        found.append("plus, phone length" if 8 <= len(digits) <= 15 else "plus, other length")
    if 16 <= len(digits) <= 19:
        found.append("card length, check digit" if luhn(digits) else "card length, no check digit")
        if len(groups) == 1 or groups == [4, 4, 4, 4]:
            found.append("card groups")
    if re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", text):
        found.append("quad in range" if all(int(p) < 256 for p in text.split(".")) else "quad out of range")
    elif re.search(r"[0-9]\.[0-9]", text):
        found.append("dots")
    if re.search(r"\([0-9]{2,4}\)", text):
        found.append("area code")
    if max(groups) > 5:
        found.append("long group")
    if re.search(r"[ .()-]{3}|[0-9] *\+", text):
        found.append("broken")
    if text[0] not in "+(" and len(digits) < 10:
        found.append("few digits")
    return found


class SpanField:
    """A semi-Markov conditional random field over the digit runs of one island of text.

    A segment is either one run outside any entity, with score 0, or runs of up
    to ``MAX_DIGITS`` digits as an entity of one kind, with the weights of its features.
    """

    kinds = KINDS[1:]

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, str | None, int, int, list[str]]]]:
        """The number of runs, and all segments as ``(first, stop, kind, start, end, features)``."""
        runs = [m.span() for m in _RUN.finditer(text)]
        made = []
        for i, (start, stop) in enumerate(runs):
            made.append((i, i + 1, None, start, stop, []))
            while start and text[start - 1] in "+(":
                start -= 1
            digits = 0
            for j in range(i, len(runs)):
                digits += runs[j][1] - runs[j][0]
                if digits > MAX_DIGITS:
                    break
                features = span_features(text[start : runs[j][1]])
                made += [(i, j + 1, kind, start, runs[j][1], features) for kind in self.kinds]
        return len(runs), made

    def _score(self, kind: str | None, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features) if kind else 0.0

    def best(self, text: str) -> list[Span]:
        """The entities of the segmentation with the highest total score."""
        n, segments = self.segments(text)
        total, back = [0.0] + [-math.inf] * n, [None] * (n + 1)
        for segment in segments:  # ordered by first run, so total[first] is final
            first, stop, kind, *_, features = segment
            score = total[first] + self._score(kind, features)
            if score > total[stop]:
                total[stop], back[stop] = score, segment
        spans = []
        while n:
            first, _, kind, start, end, _ = back[n]
            if kind:
                spans.append((kind, start, end))
            n = first
        return spans[::-1]

    def fit(self, examples: list[tuple[str, set[Span]]], rounds: int = 60, rate: float = 0.5, decay: float = 0.002) -> SpanField:
        """Raise the likelihood of the labelled segmentations by gradient steps."""
        prepared = [(*self.segments(text), spans) for text, spans in examples]
        for _ in range(rounds):
            gradient: dict[tuple[str, str], float] = {}
            for n, segments, spans in prepared:
                scores = [self._score(s[2], s[5]) for s in segments]
                forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                forward[0] = backward[n] = 0.0
                for s, score in zip(segments, scores, strict=True):
                    forward[s[1]] = np.logaddexp(forward[s[1]], forward[s[0]] + score)
                for s, score in zip(reversed(segments), reversed(scores), strict=True):
                    backward[s[0]] = np.logaddexp(backward[s[0]], backward[s[1]] + score)
                for (first, stop, kind, start, end, features), score in zip(segments, scores, strict=True):
                    if kind:
                        expected = math.exp(forward[first] + score + backward[stop] - forward[n])
                        for f in features:
                            gradient[kind, f] = gradient.get((kind, f), 0.0) + ((kind, start, end) in spans) - expected
            for key, slope in gradient.items():
                old = self.weights.get(key, 0.0)
                self.weights[key] = old + rate * (slope / math.sqrt(len(prepared)) - decay * old)
        return self


def training_examples() -> list[tuple[str, set[Span]]]:
    """Labelled islands, all made up: every mix of up to three entities and plain numbers."""
    card = lambda stem: next(stem + str(d) for d in range(10) if luhn(stem + str(d)))
    grouped = lambda digits: " ".join(digits[i : i + 4] for i in range(0, 16, 4))
    items = [
        ("phone", "+1 (212) 555-0100"), ("phone", "+44 20 7946 0018"), ("phone", "+49-30-5550142"), ("phone", "+33 1 99 00 12 34"), ("phone", "+33 (0)1 99 00 12 34"),
        ("card", card("400000000000123")), ("card", grouped(card("510000000000456"))), ("card", card("601100000000789")),
        ("ip", "192.0.2.17"), ("ip", "198.51.100.203"), ("ip", "203.0.113.9"),
        (None, "2024"), (None, "3.14"), (None, "17"), (None, "1000000"), (None, "2.0.1"), (None, "300.400.500.600"), (None, "1234567890123456"), (None, "12-05-2023"),
    ]
    examples = []
    for i, first in enumerate(items):
        for j, second in enumerate(items):
            some = [first, second] if (i + j) % 3 else [first, second, items[(i * 5 + j * 7) % len(items)]]
            text, spans = "", set()
            for kind, value in some:
                if kind:
                    spans.add((kind, len(text), len(text) + len(value)))
                text += value + " "
            examples.append((text.rstrip(), spans))
        examples.append((first[1], {(first[0], 0, len(first[1]))} if first[0] else set()))
    return examples


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    """The random field fitted to the made-up examples; the same in every process."""
    return SpanField().fit(training_examples())


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: those and what the random field adds beside them."""
    text = text or ""
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added = []
    for island in _ISLAND.finditer(text) if _RUN.search(text) else ():
        runs = _RUN.findall(island[0])
        if sum(map(len, runs)) < 8 and len(runs) < 4:
            continue  # too little for any entity but an e-mail address
        if (island.start(), island.start() + len(island[0].rstrip(" ().+-"))) in taken:
            continue  # one pattern explains all of it
        for kind, start, end in _by_parts(island[0], field):
            start, end = start + island.start(), end + island.start()
            inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            if not inside_word and not any(a < end and start < b for a, b in taken):
                added.append((kind, start, end))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return base, sorted(base + added, key=lambda s: (order[s[0]], s[1]))


def _by_parts(island: str, field: SpanField) -> Iterator[Span]:
    """Decode an island, cut at gaps of three or more separators that no entity spans."""
    at = 0
    for gap in [*re.finditer(r" {3,}", island), None]:
        part = island[at : gap.start() if gap else len(island)]
        yield from ((kind, start + at, end + at) for kind, start, end in field.best(part))
        at = gap.end() if gap else at


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", field: Callable[[], SpanField] = trained_field) -> DataFrame:
    """``id_col``, a count per kind, a digest of the pattern spans, and all ``spans``, for every row.

    Places are in code points, ends exclusive.  Null and empty texts have no spans.
    """

    model = field()  # fitted once; the tasks get its weights

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc, text in zip(part["id"], part["text"], strict=True):
                base, spans = find_spans(text, model)
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                rows.append([doc, *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)])
            yield pd.DataFrame(rows, columns=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(batches, f"id {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("id", id_col)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables, "documents"))
