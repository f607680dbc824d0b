"""Byte-pair encoding and decoding with a published vocabulary, one segment tree per word.

The ranks of a word's adjacent symbol pairs are the leaves of a segment tree of minima. Its root
is the leftmost pair of lowest rank: that pair is merged, the three leaves it touches are updated
in logarithmic time, and the root is read again until no pair can be merged. The trees of many
words are rows of one array and advance together.

Texts are cut at white space, and each distinct word is encoded once per Python worker, so the
cost follows the vocabulary rather than the number of words. The vocabulary file is the JSON of
the ``tokenizers`` library for a byte-level BPE with word ends (``</w>``), NFC and lower-casing.
Ids equal those of the library but for characters that only a newer Unicode version has assigned.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.words import Ragged, slices, split_words

#: Words whose ids a Python worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000

_NONE = np.int64(1) << 62


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: token for token, i in (vocab | self.special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self._inner = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self._last = np.array([vocab[c + end] for c in _byte_characters()], np.int64)
        self._width = len(self.names)
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Contractions, runs of letters, single digits, runs of anything else but white space.
        self._pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n"
        )
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the rows of ``symbols`` (padded to a power of two); returns symbols and which remain."""
        n, size = symbols.shape
        place = np.arange(size)
        alive = place < lengths[:, None]
        after = np.broadcast_to(place + 1, (n, size)).copy()
        before = np.broadcast_to(place - 1, (n, size)).copy()
        tree = np.full((n, 2 * size), _NONE, np.int64)
        if size > 1:
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            ranks[~alive[:, 1:]] = _NONE
            tree[:, size : 2 * size - 1] = np.where(ranks < _NONE, ranks * size + place[:-1], _NONE)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + size
            tree[rows, node] = value
            while node[0] > 1:  # all leaves lie on one level
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def pair(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
            right = after[rows, left]
            inside = right < lengths[rows]
            rank = self._rank(symbols[rows, left], symbols[rows, np.where(inside, right, 0)])
            return np.where(inside & (rank < _NONE), rank * size + left, _NONE)

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            left = best % size
            right = after[rows, left]
            symbols[rows, left] = self._merged[best // size]
            alive[rows, right] = False
            beyond = after[rows, right]
            after[rows, left] = beyond
            has = beyond < size
            before[rows[has], beyond[has]] = left[has]
            update(rows, right, np.full(len(rows), _NONE))
            update(rows, left, pair(rows, left))
            previous = before[rows, left]
            has = previous >= 0
            if has.any():
                update(rows[has], previous[has], pair(rows[has], previous[has]))
            rows = rows[tree[rows, 1] < _NONE]
        return symbols, alive

    def encode_pieces(self, pieces: Sequence[bytes]) -> Ragged:
        """The ids of each non-empty piece."""
        sizes, starts, found, start = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            step = max(1, (1 << 18) // int(width))
            for part in (chosen[i : i + step] for i in range(0, len(chosen), step)):
                own = lengths[part]
                inside = np.arange(width) < own[:, None]
                raw = np.zeros(inside.shape, np.uint8)
                raw[inside] = np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8)
                symbols = self._inner[raw]
                rows = np.arange(len(part))
                symbols[rows, own - 1] = self._last[raw[rows, own - 1]]
                symbols, alive = self._merge(symbols, own)
                found.append(symbols[alive].astype("<u4"))
                sizes[part] = alive.sum(axis=1)
                starts[part] = start + np.cumsum(sizes[part]) - sizes[part]
                start += len(found[-1])
        return Ragged(np.concatenate(found) if found else np.zeros(0, "<u4"), starts, sizes)

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word of a text, as little-endian unsigned 32-bit integers.

        A word is a run without space, tab or line break. The words are normalised and cut into
        pieces in one go, with a line feed between them.
        """
        if self._specials:
            marked = {i: self._with_specials(w) for i, w in enumerate(words) if self._specials.search(w)}
            if marked:
                rest = iter(self.encode_words([w for i, w in enumerate(words) if i not in marked]))
                return [marked[i] if i in marked else next(rest) for i in range(len(words))]
        # A capital sigma is lower-cased alike wherever it stands in a word.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        pieces = pa.array(self._pieces.findall(plain), pa.large_string()).dictionary_encode()
        codes, names = pieces.indices.to_numpy(zero_copy_only=False), pieces.dictionary.cast(pa.large_binary()).to_pylist()
        ids = self.encode_pieces([n for n in names if n != b"\n"])
        if b"\n" in names:  # the line feed between two words has no ids
            ids = Ragged(ids.flat, *(np.insert(x, names.index(b"\n"), 0) for x in (ids.starts, ids.sizes)))
            word = np.cumsum(codes == names.index(b"\n"))
        else:
            word = np.zeros(len(codes), np.int64)
        ends = np.cumsum(np.bincount(word, ids.sizes[codes], len(words)).astype(np.int64)) * 4
        found, out, start = ids.take(codes).tobytes(), [], 0
        for stop in ends.tolist():
            out.append(found[start:stop])
            start = stop
        return out[: len(words)]

    def _with_specials(self, word: str) -> bytes:
        parts = [p for p in self._specials.split(word) if p]
        plain = iter(self.encode_words([p for p in parts if p not in self.special]))
        return b"".join(
            np.array(self.special[p], "<u4").tobytes() if p in self.special else next(plain) for p in parts
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8: the names of the tokens with a space between them."""
        return b" ".join(map(self.names.__getitem__, ids.tolist()))


class TextEncoder:
    """Encodes whole texts with a function that encodes words, each distinct word once."""

    def __init__(self, encode_words: Callable[[Sequence[str]], list[bytes]], remembered: int = REMEMBERED_WORDS):
        self._encode, self._limit, self._known = encode_words, remembered, {}

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn (null: none)."""
        for part in slices(texts):
            words = split_words(texts[part])
            names = words.vocabulary.to_pylist()
            if len(self._known) > self._limit:
                self._known.clear()
            new = [w for w in names if w not in self._known]
            self._known.update(zip(new, self._encode(new), strict=True))
            ids = [self._known[w] for w in names]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ragged = Ragged(np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes, sizes)
            for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                yield ragged.take(words.codes[a:b])


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read on Spark's driver and sent to the executors from there."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the id column, ``ids`` (array of long) and ``decoded`` (string), one row per row of
    ``docs``. A null or empty text gives no ids and the empty text; a null id stays null; repeated
    rows are each kept. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        encode = TextEncoder(pairs.encode_words)
        for batch in batches:
            for part in slices(batch["text"], 1 << 20):
                ids = list(encode(batch["text"][part]))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids).astype(np.int64)))
                texts = pa.array([pairs.decode(x).decode() for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch["id"][part], lists, texts], ["id", "ids", "decoded"])

    return rows.mapInArrow(run, f"id {kind}, ids array<bigint>, decoded string").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and return digests of both instead of the data.

    Returns the id column, ``n_tokens`` (long), ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), both in
    lower-case hex. Nulls and repeated rows are treated as in ``encode_and_decode``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        encode = TextEncoder(pairs.encode_words)
        for batch in batches:
            found = [
                (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest())
                for ids in encode(batch["text"])
            ]
            if found:
                n, of_ids, of_text = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
