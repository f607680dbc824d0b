"""Words of whole texts as integer codes, split and numbered by Arrow in bounded slices.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Working on codes lets the operators count, hash and look words up once per
distinct word instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: Bytes of text that are split into words at a time; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Words:
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``, as positions in ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


@dataclass(frozen=True)
class Ragged:
    """Lists of different lengths in one array: list ``i`` is ``flat[starts[i]:starts[i] + sizes[i]]``."""

    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen lists one after the other."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def plain_text(texts: pa.Array) -> pa.Array:
    """The texts with null read as the empty text."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges whose texts hold about ``limit`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text (null: none); ``lower`` lower-cases A-Z first."""
    texts = plain_text(texts)
    lists = pc.ascii_split_whitespace(texts)
    # Arrow 23 lower-cases a slice of an array wrongly, so this waits until the words stand alone.
    encoded = (pc.ascii_lower(lists.flatten()) if lower else lists.flatten()).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty word there
        real = codes != blank
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(codes, bounds.astype(np.int64), encoded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.int64)
    return hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
