"""Exact patterns against plain ones, and what the trees add. All personal data here is made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.personal_data import KINDS, exact_spans, find_spans, fit_detector, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _expected(text: str):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _card(drawn: random.Random, valid: bool = True) -> str:
    digits = "".join(drawn.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if _luhn(digits + c) == valid)


def test_patterns_match_plain_expressions():
    drawn = random.Random(4)
    parts = ["@", "a", "b.c", ".", "-", "+", "+1", " ", "é", "1", "22", "256", "10.0.0.", "0001", "(", ")", "x@y.de", "@@", "%", "\n", "4111 1111-1111 1111", "+49 (30) 1234567"]
    kinds = set()
    for _ in range(6000):
        text = "".join(drawn.choices(parts, k=drawn.randint(0, 25)))
        assert exact_spans(text) == _expected(text), text
        kinds |= {k for *_, k in exact_spans(text)}
    assert kinds == set(PLAIN)


@pytest.mark.parametrize("long", ["9" * 300_000, "x" * 300_000 + "@", "a@" * 150_000, "1." * 150_000, "+1" * 150_000, "=" * 300_000])
def test_long_rows_of_characters_take_no_long_time(long):
    assert find_spans(long, None) == [(s, e, k, True) for s, e, k in exact_spans(long)]


@pytest.fixture(scope="module")
def corpus(spark):
    drawn, rows = random.Random(6), []
    for i in range(400):
        words = ["".join(drawn.choices("abcdefgh", k=drawn.randint(2, 8))) for _ in range(40)] + ["version 4.0", "in 1998", "3,5"]
        for value in (_card(drawn), f"{words[0]}.{i}@mail.example.com", f"+1 (555) 555-{i:04}", f"10.0.{i % 256}.7", f'token = "{drawn.randbytes(20).hex()}"'):
            if drawn.random() < 0.4:
                words.append(value)
        drawn.shuffle(words)
        rows.append((i, " ".join(words)))
    return spark.createDataFrame([*rows, (None, None), (900, ""), (900, None)], "doc_id long, text string")


def test_trees_find_what_patterns_miss(spark, corpus):
    detector, drawn = fit_detector(corpus), random.Random(9)
    missed, clean = 0, 0
    for i in range(100):
        secret, card = drawn.randbytes(20).hex(), _card(drawn, valid=False)
        text = f"abc {card} de fgh 2.{i} abcd in {1900 + i}, token = \"{secret}\" de"
        found = {text[s:e] for s, e, _, _ in find_spans(text, detector)}
        missed += len({secret, card} - found)
        clean += f"2.{i}" in found or str(1900 + i) in found
    assert missed <= 20 and clean <= 2


def test_trees_learn_from_every_document(spark):
    # Made up: thousands of documents with plain numbers only, and keys in those whose ids have the largest hashes.
    last = {r.id for r in spark.range(9000).orderBy(F.xxhash64("id").desc()).limit(40).collect()}
    plain = [(i, f"in {i % 900 + 100} and 2.{i}") for i in range(9000)]
    keys = [(i, f'token = "{random.Random(i).randbytes(20).hex()}"' if i in last else text) for i, text in plain]
    assert fit_detector(spark.createDataFrame(plain, "doc_id long, text string")) is None
    assert fit_detector(spark.createDataFrame(keys, "doc_id long, text string")) is not None


def test_each_document_has_its_spans(spark, corpus):
    detector = fit_detector(corpus)
    assert fit_detector(corpus).threshold == detector.threshold  # learning again gives the same
    got = {(r.doc_id, tuple(tuple(s) for s in r.spans)) for r in personal_data(corpus.repartition(5), detector).collect()}
    assert got == {(r.doc_id, tuple((k, s, e, x) for s, e, k, x in find_spans(r.text or "", detector))) for r in corpus.collect()}


def test_nothing_to_learn_from(spark, empty):
    assert fit_detector(empty) is None
    assert personal_data(empty, None).isEmpty()
