"""Quality rules: how far a document's letters and common words are from those of its language.

Every document has two histograms: characters by class, and the commonest words of several
languages against all its other words. The mean histograms of the documents of one language are that
language's references. A document is dropped when the Jensen-Shannon distance to its language is too
large in either histogram, or when it breaks a base rule: too few words, or too many of them in
repeated three-word windows. A document without a language is compared with the nearest one. Distances
of documents under the least length mean little, so those are left to the base rule, and so are
languages with too few documents for a reference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, plain_text, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: The commonest words of English, German, French and Spanish texts.
COMMON_WORDS = tuple(dict.fromkeys((
    "the of and to in a is that it for on was with as be by this are or from at an "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des un une du est que qui dans pour par sur pas au plus avec "
    "el los las y del se por con una para su no al lo como"
).split()))
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: A document fails with more than this percentage of its words in repeated windows.
MOST_REPEATED_PERCENT = 50
MOST_CLASS_DISTANCE = 0.27
#: A text without any common word has a certain distance from its language; a document must stay below this share of it.
MOST_WORD_DISTANCE = 0.85
#: Common words are judged only in languages where they are at least this share of all words.
LEAST_COMMON_SHARE = 0.1
#: A language needs so many documents of the least length for a reference.
REFERENCE_DOCUMENTS = 20

#: White space, small letters, capitals, digits, symbols, other ASCII, other characters, and none.
_CLASSES = np.full(256, 5, np.int64)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[[ord(c) for c in SYMBOLS]] = 4
_CLASSES[0x80:0xC0] = 7  # all but the first byte of a character
_CLASSES[0xC0:] = 6
_WHITE = " \t\n\v\f\r"


def repeated_words(words: Words) -> np.ndarray:
    """For each text, the words that lie in a three-word window found there twice or more."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    covered = np.zeros(len(text), bool)
    if len(text) > 2:
        first = np.flatnonzero(text[2:] == text[:-2])
        code = words.codes.astype(np.int64)
        pair = np.unique(code[first] * len(words.vocabulary) + code[first + 1], return_inverse=True)[1]
        order = np.lexsort((code[first + 2], pair, text[first]))
        keys = [k[order] for k in (text[first], pair, code[first + 2])]
        same = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
        twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(first) else first
        for step in range(3):
            covered[twice + step] = True
    return np.bincount(text[covered], minlength=len(words.bounds) - 1)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def class_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class in each text; the last column counts no characters."""
    sizes = np.fromiter((len(t.as_buffer()) if t.is_valid else 0 for t in texts), np.int64, len(texts))
    raw = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    row = np.repeat(np.arange(len(texts)) * 8, sizes)
    return np.bincount(row + _CLASSES[raw], minlength=8 * len(texts)).reshape(-1, 8)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, and its two histograms."""
    language = docs[language_column].cast("string") if language_column in docs.columns else F.lit(None).cast("string")
    rows = docs.select(docs[id_column].alias("id"), language.alias("language"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                texts = plain_text(batch["text"][part])
                words, classes = split_words(texts), class_counts(texts)
                lower = np.array([_PLACES.get(_bare(w), -1) for w in words.vocabulary.to_pylist()], np.int64)
                row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                found = lower[words.codes] if len(lower) else row
                width = len(COMMON_WORDS)
                common = np.bincount((row * width + found)[found >= 0], minlength=len(texts) * width).reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][part], batch["language"][part], pa.array(np.diff(words.bounds)),
                        pa.array(classes[:, 1:7].sum(axis=1)), pa.array(classes[:, 4]),
                        pa.array([repeated_lines(t) for t in texts.to_pylist()], pa.int64()), pa.array(repeated_words(words)),
                        pa.array(list(classes[:, :7]), pa.list_(pa.int64())), pa.array(list(common), pa.list_(pa.int64())),
                    ],
                    names,
                )

    return rows.mapInArrow(
        run,
        f"id {kind}, language string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, classes array<bigint>, common array<bigint>",
    )


_PLACES = {word: place for place, word in enumerate(COMMON_WORDS)}


def _bare(word: str) -> str:
    return word.strip(".,;:!?\"'()").lower()


def _histograms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes, and of the common words and the rest."""
    rows = batch.num_rows
    classes = batch["classes"].flatten().to_numpy().reshape(rows, -1)
    common = batch["common"].flatten().to_numpy().reshape(rows, -1)
    words = batch["n_words"].to_numpy()
    common = np.column_stack([common, words - common.sum(axis=1)])
    return classes / np.maximum(classes.sum(axis=1), 1)[:, None], common / np.maximum(words, 1)[:, None]


def jensen_shannon(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row from the reference."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        one = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(axis=1)
        other = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((one + other) / 2, 0, 1))


def _compare(
    classes: np.ndarray, common: np.ndarray, reference: tuple[np.ndarray, np.ndarray], most_class: float, most_word: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both distances of each row from a language, and whether they are small enough."""
    of_classes, of_words = (jensen_shannon(x, y) for x, y in zip((classes, common), reference, strict=True))
    near = of_classes <= most_class
    if reference[1][-1] <= 1 - LEAST_COMMON_SHARE:
        without = np.eye(1, common.shape[1], common.shape[1] - 1)
        near &= of_words <= most_word * jensen_shannon(without, reference[1])
    return of_classes, of_words, near


def _references(measured: DataFrame, least_words: int, documents: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = defaultdict(lambda: [0, 0.0])
        for batch in batches:
            both = np.column_stack(_histograms(batch))
            for language, row in zip(batch["language"].to_pylist(), both, strict=True):
                sums[language][0] += 1
                sums[language][1] = sums[language][1] + row
        for language, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(total), pa.string()), pa.array(range(len(total)), pa.int32()), pa.array(total), pa.array([n] * len(total), pa.int64())],
                ["language", "place", "total", "n"],
            )

    long = measured.filter((F.col("n_words") >= least_words) & F.col("language").isNotNull())
    sums = long.mapInArrow(run, "language string, place int, total double, n bigint").groupBy("language", "place")
    means = sums.agg((F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
    rows = means.filter(F.col("n") >= documents).orderBy("language", "place").collect()
    found: dict[str, list[float]] = defaultdict(list)
    for r in rows:
        found[r["language"]].append(r["mean"])
    return {language: (np.array(x[:7]), np.array(x[7:])) for language, x in found.items()}


def quality_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    least_words: int = LEAST_WORDS, most_repeated_percent: int = MOST_REPEATED_PERCENT,
    most_class_distance: float = MOST_CLASS_DISTANCE, most_word_distance: float = MOST_WORD_DISTANCE,
    reference_documents: int = REFERENCE_DOCUMENTS,
) -> DataFrame:
    """Judge every whole text by the base rules and by its distance from its language.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``class_distance`` and ``word_distance``. A null or
    empty text has no words and fails. Documents without a language are judged by the
    nearest but shape no reference; where a language has too few documents, the distances are 0.
    Repeated rows are each judged.
    """
    measured = stage(measure(docs, id_column, text_column, language_column), f"{run_dir(docs.sparkSession, 'divergence')}/measured")
    references = _references(measured, least_words, reference_documents)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, common = _histograms(batch)
            judged = [np.zeros(batch.num_rows), np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)]
            codes = batch["language"].dictionary_encode()
            places = codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            for code, language in enumerate([*codes.dictionary.to_pylist(), None]):
                rows = np.flatnonzero(places == (-1 if language is None else code))
                own = references.values() if language is None else [references[language]] if language in references else []
                if len(rows) and own:
                    found = [_compare(classes[rows], common[rows], r, most_class_distance, most_word_distance) for r in own]
                    for column, values, choose in zip(judged, zip(*found, strict=True), (np.min, np.min, np.any), strict=True):
                        column[rows] = choose(values, axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(batch[c] for c in counts), *map(pa.array, judged)], ["id", *counts, "class_distance", "word_distance", "near"]
            )

    kind = measured.schema["id"].dataType.simpleString()
    judged = measured.mapInArrow(run, f"id {kind}, {', '.join(f'{c} bigint' for c in counts)}, class_distance double, word_distance double, near boolean")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return judged.select(
        F.col("id").alias(id_column), *counts, failed.alias("base_failed"), (~failed & F.col("near")).alias("kept"), "class_distance", "word_distance"
    )
