"""Personal data in texts: exact patterns, and what boosted trees find beside them.

Four kinds have patterns of their own (mail and network addresses, card and phone numbers), whose matches are
always reported. Real texts also hold what the patterns miss: mistyped card numbers, phone numbers without a
country code, keys and tokens. Generous generators propose such spans, which may overlap, and boosted trees
judge them by their format and by the words in front of them. The trees learn from the whole corpus: proposals
that a pattern confirms, and keys that are named as such, against all those that look nothing like either.
The threshold is set on proposals that the trees did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.llm.boosting import Trees, bin_edges, fit_trees, matrix
from tillroll.llm.words import slices
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: Scores are told apart in so many steps while the threshold is set.
STEPS = 10_000
#: Of the proposals accepted while the threshold is set, at least this share must be right.
PRECISION = 0.98

KINDS = ("email", "ip", "card", "phone", "contact", "number", "secret")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, exact: boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Begun only where a row of digits begins, and never given back: a long row is read once.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

_NUMBER = re.compile(r"[0-9](?:[ ().,/-]{0,2}[0-9])+")
_CONTACT = re.compile(r"@[^\s@]{2,64}")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+")
_NAMED = re.compile(r"(?i)(?:token|key|secret|passw(?:or)?d)[\"']?\s*[:=]\s*[\"']?$")
_HINTS = re.compile(r"(?i)call|card|contact|host|iban|key|mail|mobile|passw|phone|secret|server|tel|token|visa")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the four patterns, each kind leftmost and without overlaps."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        # The name in front of the sign, up to the former address or sign.
        low = max(last, text.rfind("@", last, m.start()) + 1)
        start = low + len(text[low:m.start()].rstrip(_LOCAL))
        if start < m.start():
            last = m.end()
            found.append((start, last, "email"))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def proposals(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data, generously: numbers, anything with an at sign, long keys."""
    found = []
    for m in _CONTACT.finditer(text) if "@" in text else ():
        name = re.search(r"[^\s@]*$", text[max(0, m.start() - 64):m.start()])
        found.append((m.start() - len(name[0]), m.end(), "contact"))
    for m in _NUMBER.finditer(text):
        start = m.start() - (text[max(0, m.start() - 1):m.start()] in ("+", "("))
        found.append((start, m.end(), "number"))
    found.extend((*m.span(), "secret") for m in _SECRET.finditer(text))
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """What a span looks like and what stands in front of it."""
    span, before = text[start:min(end, start + 512)], text[max(0, start - 32):start]
    digits = sum(map(span.count, "0123456789"))
    letters = sum(map(str.isalpha, span))
    groups = [g for g in _NOT_DIGIT.split(span) if g]
    return [
        len(span), digits, digits / len(span), letters / len(span), len(set(span)) / len(span), len(groups),
        max(map(len, groups), default=0), span.count("."), span.count("@"), span[0] in "+(",
        before.rstrip()[-1:] in ("=", ":", '"', "'"), len(_HINTS.findall(before)),
    ]


def _label(text: str, start: int, end: int, kind: str, exact: list[tuple[int, int, str]]) -> float:
    """1 for a proposal that a pattern confirms or that is named a key, 0 for one unlike either, else NaN."""
    if any(s < end and start < e for s, e, _ in exact) or _NAMED.search(text[max(0, start - 32):start]):
        return 1.0
    digits = len(_NOT_DIGIT.sub("", text[start:end]))
    # Long numbers, other addresses and mixed keys are what the trees are to decide.
    unclear = digits >= 9 or kind == "contact" or text.count(".", start, end) == 3 or (kind == "secret" and digits)
    return float("nan") if unclear else 0.0


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"], 1 << 20):
            rows = []
            for text in batch["text"][part].to_pylist():
                exact = exact_spans(text)
                labelled = ((_label(text, *span, exact), span) for span in proposals(text))
                rows.extend([label, *features(text, *span[:2])] for label, span in labelled if label == label)
            yield pa.RecordBatch.from_arrays([pa.array([list(map(float, r)) for r in rows], pa.list_(pa.float64()))], ["row"])


@dataclass(frozen=True)
class Detector:
    """Fitted trees and the chance from which a proposal is accepted."""

    trees: Trees
    threshold: float


def fit_detector(docs: DataFrame, text_column: str = "text") -> Detector | None:
    """Learn from the proposals in all documents; a third of the distinct ones sets the threshold.

    Equal proposals are one row with a count. Returns None where the documents hold no personal data or
    nothing else: then only the patterns count.
    """
    folder = run_dir(docs.sparkSession, "personal-data")
    texts = docs.filter(F.length(text_column) > 0).select(F.col(text_column).cast("string").alias("text"))
    rows = texts.mapInArrow(_examples, "row array<double>").groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    rows = stage(rows.withColumn("held", F.pmod(F.xxhash64("row"), F.lit(3)) == 0), f"{folder}/proposals")
    # Features are counts up to 512 and their ratios, so there is an end to their distinct values.
    values = rows.select("n", F.posexplode("row").alias("place", "value")).groupBy("place", "value").agg(F.sum("n").alias("n")).toPandas()
    columns = [(own["value"].to_numpy(), own["n"].to_numpy()) for _, own in values.groupby("place")]
    if not columns or len(columns[0][0]) < 2:  # the label is the first column
        return None
    edges = [bin_edges(*own) for own in columns[1:]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = matrix(batch["row"], len(edges) + 1)
            x = np.stack([np.searchsorted(e, own) for e, own in zip(edges, table[:, 1:].T, strict=True)], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(edges), pa.int32()), pa.array(x.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(table[:, 0].astype(np.int32)), batch["n"]], ["x", "y", "n"])

    learn = rows.filter("NOT held").mapInArrow(cut, "x array<int>, y int, n bigint").groupBy("x", "y").agg(F.sum("n").alias("n"))
    learn = stage(learn, f"{folder}/binned")
    if learn.select("y").distinct().count() < 2:
        return None
    trees = fit_trees(learn, edges)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = matrix(batch["row"], len(edges) + 1)
            steps = (trees.score(table[:, 1:]) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(table[:, 0]), batch["n"]], ["step", "right", "n"])

    held = rows.filter("held").mapInArrow(score, "step bigint, right double, n bigint")
    steps = held.groupBy("step").agg(F.sum(F.col("right") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("step")).toPandas()
    good = np.flatnonzero(steps["right"].cumsum() >= PRECISION * steps["n"].cumsum())
    return Detector(trees, max(float(steps["step"][good[-1]]) / STEPS, 0.5)) if len(good) else None


def find_spans(text: str, detector: Detector | None) -> list[tuple[int, int, str, bool]]:
    """All personal data of a text: the exact matches, and accepted proposals that overlap nothing better."""
    exact = exact_spans(text)
    found = [(*span, True) for span in exact]
    offered = proposals(text) if detector else []
    if offered:
        scores = detector.trees.score(np.array([features(text, s, e) for s, e, _ in offered], float))
        taken = np.zeros(len(text), bool)
        for start, end, _ in exact:
            taken[start:end] = True
        for i in np.argsort(-scores, kind="stable"):
            start, end, kind = offered[i]
            if scores[i] < detector.threshold:
                break
            if not taken[start:end].any():
                taken[start:end] = True
                found.append((start, end, kind, False))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(
    docs: DataFrame, detector: Detector | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id with its ``spans``: kind, start and end in characters, and whether a pattern matched.

    Whole texts are read; a null or empty text has no spans, and an empty table gives no rows.
    """
    schema = docs.select(F.col(id_column)).schema.add("spans", DataType.fromDDL(SPANS_SCHEMA))
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], 1 << 20):
                spans = [
                    [dict(kind=k, start=s, end=e, exact=x) for s, e, k, x in find_spans(text or "", detector)]
                    for text in batch["text"][part].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([batch["id"][part], pa.array(spans, spans_type)], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(run, schema)
