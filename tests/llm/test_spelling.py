import random
import re
from collections import Counter

from tillroll.llm.spelling import spelling_variants, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> dict:
    found = {}
    for w, n in counts.items():
        near = [v for v in counts if _near(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        found[w] = [best if best and counts[best] >= 2 * n else None, n, len(near)]
    for w, row in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        row.append(root)
    return {w: (form, root, n, near, form and counts[form]) for w, (form, n, near, root) in found.items()}


def test_variants_match_brute_force(spark):
    drawn = random.Random(2)
    # Short alphabet: many neighbours, repeated letters and chains.
    words = {"".join(drawn.choices("abé", k=drawn.randint(1, 7))): int(2 ** drawn.uniform(0, 12)) for _ in range(600)}
    words |= {"aaaa": 9, "aaaaa": 4, "aaaaaa": 2, "lonely word": 1, "\U0001f600x": 3, "x": 6}
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    rows = spelling_variants(df).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(words) and got == _expected(words)
    assert any(form and form != root for form, root, *_ in got.values())


def test_words_of_documents(spark, docs, texts):
    more = ["DÉjÀvu déjàvu DÉJÀVU dÉjÀvu", "Œuvre uvres's UVRES ÿ×÷aÀ uvres"] * 3
    docs = docs.select("text").union(spark.createDataFrame([(t,) for t in more], "text string"))
    counts = Counter()
    for text in texts + more:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs if len(w) >= 5)
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 3}


def test_no_words(spark, empty):
    assert spelling_variants(word_counts(empty)).isEmpty()
