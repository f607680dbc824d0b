"""What document classifiers use: labelled samples, a logistic fit, and scoring in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices

#: At most so many labelled texts of each class are learned from; every text is scored.
SAMPLE_ROWS = 3000
#: ... and so many characters of them in all, whole texts only.
SAMPLE_CHARACTERS = 12_000_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, id_column: str = "doc_id", text_column: str = "text",
    rows: int = SAMPLE_ROWS, characters: int = SAMPLE_CHARACTERS,
) -> tuple[list[str], list[str]]:
    """Texts labelled 1 and 0, in the order of a hash of their ids, so that reruns learn the same.

    Ids are chosen by their hash and the length of their text; only the chosen texts are then fetched, and no
    text is shuffled. Both classes are filled in turns. A text that exceeds what is left of the
    characters is passed over. If that leaves a class without any of its labelled texts, a ``ValueError`` is raised.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label).alias("label"))
    texts = docs.filter(learn & F.col(text_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    sizes = texts.select("_id", F.length("text").alias("size")).join(known, "_id").groupBy("_id", "label").agg(F.sum("size").alias("size"))
    fitting = sizes.filter(F.col("size") <= characters)
    drawn = [
        (place, -value, r["_id"], r["size"]) for value in (1, 0)
        for place, r in enumerate(fitting.filter(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(rows).collect())
    ]
    chosen, used = [], 0
    for _, value, key, size in sorted(drawn, key=lambda d: d[:2]):
        if used + size <= characters:
            used += size
            chosen.append((key, -value))
    for value in (1, 0):
        if all(v != value for _, v in chosen) and not sizes.filter(F.col("label") == value).isEmpty():
            raise ValueError(f"every text with {label} {value} is longer than {characters} characters")
    if not chosen:
        return [], []
    kind = texts.schema["_id"].dataType.simpleString()
    wanted = docs.sparkSession.createDataFrame(chosen, f"_id {kind}, label int")
    # At most twice as many ids as there are rows of a class.
    found = texts.join(F.broadcast(wanted), "_id").select("label", F.xxhash64("_id").alias("order"), "text").collect()
    found.sort(key=lambda r: (r["order"], r["text"]))
    return [r["text"] for r in found if r["label"] == 1], [r["text"] for r in found if r["label"] == 0]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 40) -> np.ndarray:
    """Weights of a logistic regression without intercept, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def add_score(
    docs: DataFrame, make: Callable[[], Callable[[pa.Array], np.ndarray]], text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add a double column with the score of every whole text; ``make`` builds the scorer in each task."""
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(*kept).schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for part in slices(batch[text_column].cast(pa.string())):
                found = score(batch[text_column][part].cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch[c][part] for c in kept), pa.array(found, pa.float64())], schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
