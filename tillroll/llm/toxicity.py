"""Toxicity by compression distance: which of two Zstandard dictionaries shortens a text's windows more.

One dictionary is made from words of ordinary texts, the other from words that toxic texts hold far
more often than ordinary ones; both share the same ordinary base, so they shorten ordinary words
alike. Every word of a text is a window. It is compressed with either dictionary, behind the same
carrier phrase, and the difference of the two lengths is its margin. How many windows a text has
between calibrated thresholds of the margin gives its score.

A short word would cost as much as a reference to it, so characters are spread over four bytes. The
bytes also depend on the place in the word, so a dictionary word matches only words that begin alike.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from tillroll.llm.labels import add_score, fit_logistic, labelled_sample
from tillroll.llm.words import split_words

BASE_CHARACTERS = 8192
OWN_CHARACTERS = 4096
#: A word is typical of toxic texts from this log-likelihood ratio on.
LEAST_EVIDENCE = 40.0
#: Thresholds of the margin in bytes; windows are counted between them.
MARGINS = (3, 6, 9, 12, 15, 18, 22)
CARRIER = "of text that is held in front of the window "
#: Windows whose margin a Python worker remembers.
REMEMBERED_WINDOWS = 1_000_000
_MARKS = ".,;:!?*#$%&|<>\"'()"


def _spread(text: str) -> bytes:
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    place = np.arange(len(letters))
    start = np.maximum.accumulate(np.where(letters == 32, place, -1))
    return ((letters + np.uint32(7919) * (place - start).astype(np.uint32)) * np.uint32(2654435761)).tobytes()


def _compressor(dictionary: str) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(_spread(dictionary + CARRIER), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=19, hash_log=16, chain_log=16, search_log=8, min_match=6, target_length=128,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def _windows(text: str) -> set[str]:
    return {w.strip(_MARKS) for w in text.lower().split()} - {""}


def _beginnings(text: str) -> set[str]:
    """The words of a text, and how they begin: endings vary more than stems do."""
    words = _windows(text)
    return words | {w[:n] for n in range(4, 9) for w in words if len(w) > n}


def _evidence(a: int, n: int, b: int, m: int) -> float:
    """Twice the log-likelihood ratio for a word in ``a`` of ``n`` toxic and ``b`` of ``m`` ordinary texts."""
    if a * m <= b * n:
        return 0.0
    rate, total = (a + b) / (n + m), 0.0
    for seen, of in ((a, n), (b, m)):
        for count, expected in ((seen, of * rate), (of - seen, of * (1 - rate))):
            total += 2 * count * np.log(count / expected) if count else 0.0
    return total


def make_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[str, str]:
    """The ordinary and the toxic dictionary, of equal length, with the most telling words last."""
    one, other = (Counter(w for text in texts for w in _beginnings(text)) for texts in (toxic, ordinary))
    evidence = {w: _evidence(n, len(toxic), other[w], len(ordinary)) for w, n in one.items() if n >= 4}
    own: list[str] = []
    for w in sorted(evidence, key=lambda w: (-evidence[w], -len(w), w)):
        if evidence[w] < LEAST_EVIDENCE:
            break
        if not any(w.startswith(x) for x in own):
            own.append(w)
    typical = " ".join(own[::-1])[-OWN_CHARACTERS:]
    words = Counter(w for text in ordinary for w in _windows(text))
    common = [w for w, _ in words.most_common(6000) if len(w) > 2 and not w.startswith(tuple(own))]
    base = " ".join(common[:3000][::-1])[-BASE_CHARACTERS:]
    filler = " ".join(common[3000:]).ljust(len(typical))[: len(typical)]
    return f"{base} {filler} ", f"{base} {typical} "


class ToxicityScorer:
    """Scores texts between 0 and 1 with two dictionaries and the weights of their window counts."""

    def __init__(self, dictionaries: tuple[str, str], weights: np.ndarray | None = None):
        self._ordinary, self._toxic = map(_compressor, dictionaries)
        self._weights, self._known = weights, {}

    def _margin(self, window: str) -> int:
        found = self._known.get(window)
        if found is None:
            if len(self._known) >= REMEMBERED_WINDOWS:
                self._known.clear()
            data = _spread(CARRIER + window + " ")
            found = self._known[window] = len(self._ordinary.compress(data)) - len(self._toxic.compress(data))
        return found

    def features(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        margins = np.array([self._margin(w.lower().strip(_MARKS)) for w in words.vocabulary.to_pylist()], np.int64)
        level = np.searchsorted(MARGINS, margins, side="right")
        row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        width = len(MARGINS) + 1
        counts = np.bincount(row * width + level[words.codes], minlength=width * (len(words.bounds) - 1)).reshape(-1, width)
        share = counts[:, 1:] / np.maximum(counts.sum(axis=1), 1)[:, None]
        return np.column_stack([np.log1p(counts), np.log1p(100 * share), counts[:, 1:] > 0, np.ones(len(counts))]).astype(float)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self._weights, -30, 30)))


def train(toxic: list[str], ordinary: list[str]) -> tuple[tuple[str, str], np.ndarray | None]:
    """Dictionaries made from the texts, and weights of the window counts that part them."""
    dictionaries = make_dictionaries(toxic, ordinary)
    scorer = ToxicityScorer(dictionaries)
    x = scorer.features(pa.array(toxic + ordinary, pa.string()))
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    if not 0 < y.sum() < len(y):  # one class only: its share is all there is to know
        return dictionaries, np.append(np.zeros(x.shape[1] - 1), 3.0 if y.sum() else -3.0)
    return dictionaries, fit_logistic(x, y)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", id_column: str = "doc_id", text_column: str = "text",
    name: str = "score",
) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is toxic (0 to 1).

    ``learn`` says which rows may be learned from; at most ``SAMPLE_ROWS`` labelled texts of each class
    are. Null and empty texts have no windows and get the score of a text without any. Repeated rows
    are each scored. Without labels every text scores low; ``name`` names
    the new column, which replaces one of that name in ``docs``.
    """
    toxic, ordinary = labelled_sample(docs, labels, label, learn, id_column, text_column)
    dictionaries, weights = train(toxic, ordinary)
    if toxic and ordinary:  # the sample holds toxic texts more often than the labels do
        share = labels.filter(learn & labels[label].isin(0, 1)).agg({label: "avg"}).first()[0]
        weights[-1] += np.log(share / (1 - share)) - np.log(len(toxic) / len(ordinary))
    model = docs.sparkSession.sparkContext.broadcast((dictionaries, weights))
    return add_score(docs, lambda: ToxicityScorer(*model.value), text_column, name)
