"""Quality by Bradley-Terry ranking: scores learned from pairs in which one document is preferred.

Every labelled good document is preferred to labelled poor ones. The score of a document is a
weighted sum of features of its text; the weights minimise the logistic loss of the score
differences of the pairs. All labelled documents take part: Spark deals them into groups, pairs them
there, and sums what each step of the fit needs. A document is good when its score lies above a quantile of the scores
of labelled documents: the quantile that parts good from poor best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.divergence import class_counts, repeated_words
from tillroll.llm.labels import add_score
from tillroll.llm.words import plain_text, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: The weights are learned from at least so many pairs, and from one or more for each labelled document.
PAIRS = 40_000
#: Documents of the larger class in a group, and the least of the smaller one that they are paired with.
GROUP_ROWS = 4096
PARTNERS = 64
#: A document at the threshold quantile gets this score.
THRESHOLD = 0.7


def features(texts: pa.Array) -> np.ndarray:
    """Shares of characters and words, and lengths, of each text."""
    texts = plain_text(texts)
    words, classes = split_words(texts), class_counts(texts)[:, :7]
    n = np.diff(words.bounds)
    row = np.repeat(np.arange(len(n)), n)
    many = np.maximum(n, 1)
    letters = np.maximum(classes[:, 1:7].sum(axis=1), 1)
    names = words.vocabulary.to_pylist()
    marks = np.array([[not any(c.isalnum() for c in w), w.isupper() and len(w) > 1, len(w) > 20] for w in names], float).reshape(-1, 3)
    share = [np.bincount(row, m[words.codes], len(n)) / many for m in marks.T]
    distinct = np.bincount(np.unique(row * max(len(names), 1) + words.codes) // max(len(names), 1), minlength=len(n)) / many
    lines = np.array([t.count("\n") for t in texts.to_pylist()]) / many
    base = np.column_stack([classes / letters[:, None], *share, distinct, repeated_words(words) / many, lines, letters / many / 10, np.log1p(n) / 10])
    return np.column_stack([base, np.sqrt(base)])


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of features as the rows of a matrix."""
    flat = pc.list_flatten(lists)
    return (flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat).to_numpy(zero_copy_only=False).reshape(-1, width)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            x = features(batch["text"][part])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), x.ravel())
            yield pa.RecordBatch.from_arrays([batch["id"][part], lists], ["id", "x"])


def _pairs(labelled: DataFrame, good: int, poor: int, width: int) -> DataFrame:
    """What each preferred document has more of than its partner, as one list for each group of documents."""
    larger, many, few = (1, good, poor) if good >= poor else (0, poor, good)
    groups = many // GROUP_ROWS + 1
    copies = min(-(-PARTNERS * groups // few), groups)  # few documents are partners in several groups
    rounds = -(-PAIRS // many)
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == larger, 0).otherwise(copies - 1)))
    dealt = labelled.select("*", copy.alias("copy")).withColumn("group", F.pmod(F.pmod("order", F.lit(groups)) + F.col("copy"), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        x, y = (_matrix(table.filter(pc.equal(table["label"], v))["x"], width) for v in (1, 0))
        if not len(x) or not len(y):
            return pa.table({"more": pa.array([], pa.list_(pa.float64()))})
        drawn, at = np.random.default_rng(7), np.arange(max(len(x), len(y)))
        more = [x[drawn.permutation(at) % len(x)] - y[at % len(y)] for _ in range(rounds)]
        return pa.table({"more": pa.array([np.concatenate(more).ravel()], pa.list_(pa.float64()))})

    return dealt.groupBy("group").applyInArrow(run, "more array<double>")


def _fit(pairs: DataFrame, width: int, penalty: float = 1e-3, steps: int = 40) -> np.ndarray:
    """Weights under which preferred documents score higher, by Newton's method; each step is one pass over the pairs."""
    w = np.zeros(width)
    for _ in range(steps):

        def sums(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                x = _matrix(batch["more"], width)
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total += np.concatenate([[len(x)], x.T @ (p - 1), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

        total = np.sum([r["sums"] for r in pairs.mapInArrow(sums, "sums array<double>").collect()], axis=0)
        slope = total[1 : width + 1] / total[0] + penalty * w
        step = np.linalg.solve(total[width + 1 :].reshape(width, width) / total[0] + penalty * np.eye(width), slope)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, label: str, learn: Column, id_column: str, text_column: str) -> tuple[np.ndarray, float, float]:
    """Weights, threshold and steepness of the score, from all labelled texts that may be learned from."""
    folder, width = run_dir(docs.sparkSession, "quality"), features(pa.array([""])).shape[1]
    texts = docs.filter(learn & F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    described = texts.mapInArrow(_describe, texts.select("id").schema.add("x", ArrayType(DoubleType())))
    # Features are joined, not texts, so no text is shuffled.
    labelled = stage(described.join(known, "id").select("label", F.xxhash64("id").alias("order"), "x"), f"{folder}/labelled")
    good, poor = labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not good or not poor:
        return np.zeros(width), -1.0 if good else 1.0, 1.0
    weights = _fit(stage(_pairs(labelled, good, poor, width), f"{folder}/pairs"), width)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(_matrix(batch["x"], width) @ weights)], ["label", "score"])

    scored = stage(labelled.select("label", "x").mapInArrow(score, "label int, score double"), f"{folder}/scored")
    middle = dict(scored.groupBy("label").agg(F.percentile_approx("score", 0.5, 100_000)).collect())
    quantiles = np.unique(scored.agg(F.percentile_approx("score", [i / 1000 for i in range(1001)], 100_000)).first()[0])
    cuts = (quantiles[1:] + quantiles[:-1]) / 2 if len(quantiles) > 1 else quantiles

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(cuts, batch["score"].to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(at)], ["label", "at"])

    below = np.zeros((2, len(cuts) + 1))
    for value, at, n in scored.mapInArrow(place, "label int, at bigint").groupBy("label", "at").count().collect():
        below[value, at] = n
    below = below.cumsum(axis=1)[:, :-1]
    wrong = below[1] / good + 1 - below[0] / poor
    best = cuts[np.flatnonzero(wrong == wrong.min())]
    return weights, float((best[0] + best[-1]) / 2), float(4 / max(middle[1] - middle[0], 1e-6))


def quality_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", id_column: str = "doc_id", text_column: str = "text",
    name: str = "score",
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), at least ``THRESHOLD`` for the documents above the quantile.

    ``learn`` says which rows may be learned from; all labelled ones are. A null text is an empty one, scored by features that are all zero. Repeated rows are each
    scored. Where labels of one kind are missing, all texts get that of the other; a column ``score``
    of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, label, learn, id_column, text_column))

    def make():
        weights, threshold, steepness = shared.value
        at = np.log(THRESHOLD / (1 - THRESHOLD))
        return lambda texts: 1 / (1 + np.exp(-np.clip(steepness * (features(texts) @ weights - threshold) + at, -30, 30)))

    return add_score(docs, make, text_column, name)
