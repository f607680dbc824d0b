import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import bpe, packing
from tillroll.llm.words import split_words


def test_words_of_a_slice_are_lower_cased_right():
    texts = pa.array(["AB cd", None, " É\x0bx ", "Q\x1cR s"])
    words = split_words(texts[2:], lower=True)
    assert [words.vocabulary[int(c)].as_py() for c in words.codes] == ["É", "x", "q\x1cr", "s"]
    assert words.bounds.tolist() == [0, 2, 4]


def test_encoding_equals_the_library(vocabulary):
    library, own = Tokenizer.from_str(vocabulary), bpe.BytePairs(vocabulary)

    # Whether a code point that is not assigned yet is a letter depends on the Unicode version in use.
    assigned = st.characters(exclude_categories=["Cn", "Cs"])

    @settings(max_examples=300, deadline=None)
    @given(st.text(assigned) | st.text("aAbstre'd 1Σé<|>\n") | st.sampled_from(["<|endoftext|>x", "It'S ΑΣ", "aaaa" * 50]))
    def same(text):
        ids = next(bpe.TextEncoder(own.encode_words)(pa.array([text])))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == library.decode(ids.tolist(), skip_special_tokens=False)

    same()


def test_digests_and_ids(docs, texts, empty, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs, vocabulary).collect()}
    ids = {r.doc_id: r.ids for r in bpe.encode_and_decode(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected and got[i].n_tokens == len(expected)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
    assert bpe.round_trip_digests(empty, vocabulary).count() == 0


def test_packing_is_complete_and_gapless(docs, texts, empty, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rows = packing.pack(packing.token_pieces(docs.unionByName(docs), vocabulary, limit=64), 64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    assert sum(r.length for r in rows) == 2 * sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert packing.pack(packing.token_pieces(empty, vocabulary)).count() == 0


@pytest.mark.parametrize("lengths", [[7, 3], [10] * 5, [4, 4, 4, 6, 6], [1] * 25, [6, 5, 4, 3, 2]])
def test_best_fit_uses_few_sequences(lengths):
    runs = packing.best_fit_runs({n: lengths.count(n) for n in set(lengths)}, 10)
    assert runs[:, 0].tolist() == sorted(runs[:, 0])
    assert max(r[3] for r in runs) + 1 <= -(-sum(lengths) // 10) + 1
