import random
import re
from collections import Counter

import pytest

from tillroll.llm.collocations import collocations, phrase_counts


def _expected(rows, least, top):
    counts, found = {}, []
    for lang, text in rows:
        c = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                c.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, c in counts.items():
        ranked = []
        for p, a in c.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) > len(p) and m >= least and 100 * m >= 50 * a and p in (q[:2], q[1:]) for q, m in c.items()):
                continue
            score, k = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        total = sum(n for p, n in c.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    drawn = random.Random(3)
    words = ["".join(drawn.choices("abé", k=drawn.randint(1, 4))) for _ in range(25)] + ["New York City", "a\tb", "x.", "A|b"]
    texts = [" ".join(drawn.choices(words, k=drawn.randint(0, 80))) + drawn.choice(["", "!", "\r\n x"]) for _ in range(150)]
    rows = [(drawn.choice(["en", "de", None]), t) for t in texts]
    # A shared passage, a text of one repeated word, and texts without words.
    return [*rows, *[("en", texts[0])] * 12, ("fr", "ha " * 15000), ("fr", None), (None, ""), ("de", " . \n"), ("es", "uno dos")]


def test_phrases_and_scores_match_brute_force(spark, rows):
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, text string, n long, phrase string").repartition(5)
    got = collocations(phrase_counts(docs, least=4), least=4, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected(rows, 4, 40)
    assert len(expected) > 80 and sorted(map(tuple, got.collect())) == expected


def test_no_documents(spark):
    assert collocations(phrase_counts(spark.createDataFrame([], "lang string, text string"))).isEmpty()
