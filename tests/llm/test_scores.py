import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import divergence, language_model, quality, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_language_model(docs, texts, empty):
    learn = F.col("doc_id") % 3 != 0
    tokens = {i: [*WORDS.findall((t or "").translate(LOWER)), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    n = counts.total()
    for r in language_model.score_texts(docs, learn, block_bytes=20_000).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 3 != 0, len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 1e-9
    assert language_model.score_texts(empty, learn).count() == 0


def _tree(texts, least=5):
    """The chance of a word after up to two others, by plain counting; None is the end of a text, "?" any unseen word."""
    runs = [Counter(), Counter(), Counter()]
    for own in texts:
        line = [None, *own]
        runs[0].update((w,) for w in own)
        runs[1].update(zip(line, own))
        runs[2].update(zip(line, own, own[1:]))
    total, sizes = runs[0].total(), Counter(runs[0].values())
    discount = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] and sizes[2] else 0.5
    states = {}

    def chance(context, word):
        if not context:
            return (runs[0][word,] - discount) / total if (word,) in runs[0] else discount * len(runs[0]) / total
        if context not in states:
            return chance(context[1:], word)
        weight, own = states[context]
        return own[word] if word in own else weight * chance(context[1:], word)

    for depth in (1, 2):
        after = {}
        for run, n in runs[depth].items():
            if n >= least:
                after.setdefault(run[:-1], {})[run[-1]] = n
        for context, found in after.items():
            times = runs[depth - 1][context]
            own = {w: (n - 0.5) / times for w, n in found.items()}
            before = {w: chance(context[1:], w) for w in own}
            rest, rest_before = 1 - sum(own.values()), 1 - sum(before.values())
            gain = sum(p * math.log(p / before[w]) for w, p in own.items()) + rest * math.log(rest / rest_before)
            if times * gain > 0.5 * (len(own) + 1) * math.log(total):
                states[context] = (rest / rest_before, own)
    return chance, states, [w for w, in runs[0]]


def test_rare_passages_shape_the_tree(spark):
    # Made-up words: a passage that is rare among 150,000 other words, yet repeated.
    passage = "amber birch cedar delta ember fjord grove heron"
    others = [" ".join(f"w{(i * 5000 + k) * 7919 % 90001}" for k in range(5000)) for i in range(30)]
    texts = [*others, *[passage] * 12, "cedar amber delta birch", "amber birch grove w1 neverseen cedar delta"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    chance, states, vocabulary = _tree([[*t.split(), None] for t in texts[:-1]])
    assert ("amber",) in states and {len(c) for c in states} <= {1, 2}
    for context in list(states)[:5]:
        assert math.isclose(sum(chance(context, w) for w in [*vocabulary, "?"]), 1, rel_tol=1e-6)
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < len(texts) - 1, block_bytes=300_000).collect()}
    for i, text in enumerate(texts):
        own = [None, *text.split(), None]
        expected = sum(math.log10(chance(tuple(own[max(k - 2, 0) : k]), own[k])) for k in range(1, len(own)))
        assert math.isclose(scores[i], expected, rel_tol=1e-6)
    assert scores[30] > -6  # its words alone would give less than -30


def test_divergence_counts(docs, texts, empty):
    for r in divergence.quality_verdicts(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORDS.findall(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert divergence.quality_verdicts(empty).count() == 0


def test_classifiers_part_the_classes(spark, docs, empty):
    # Made-up labels and words: "vilename" and "badword" mark the toxic texts, symbols the poor ones.
    plain = [f"quiet river {i} stone garden window {i * 7} letter morning paper" * 3 for i in range(200)]
    toxic = [t.replace("stone", "vilename").replace("paper", "badword") for t in plain[:100]]
    model = toxicity.ToxicityScorer(*toxicity.train(toxic[:60], plain[100:160]))
    assert (model(pa.array(toxic[60:])) > 0.5).mean() > 0.9 and (model(pa.array(plain[160:])) < 0.5).mean() > 0.9
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(30)], "doc_id long, quality int, toxic int")
    for scores in (toxicity.toxicity_scores(docs, labels, F.lit(True), name="p"), quality.quality_scores(docs, labels.limit(0), F.lit(True), name="p")):
        rows = scores.collect()
        assert len(rows) == docs.count() and all(0 <= r.p <= 1 for r in rows) and scores.columns == [*docs.columns, "p"]
    assert quality.quality_scores(empty, labels, F.lit(True)).count() == 0


def test_blocks_exchange_each_run_once(spark, tmp_path, monkeypatch):
    # Made-up words; all texts are one block, so each pair needs one place in the lists sent back.
    monkeypatch.setattr(language_model, "run_dir", lambda spark, job: str(tmp_path))
    docs = spark.createDataFrame([(i, "red green blue " * 20) for i in range(50)], "doc_id long, text string")
    language_model.score_texts(docs, F.lit(True)).collect()
    found = spark.read.parquet(str(tmp_path / "found")).filter("length = 2")
    # "red green", "green blue", "blue red", the start and the end of a text
    assert found.select(F.sum(F.size("key"))).first()[0] == 5 and found.count() <= 5


def test_quality_learns_from_every_labelled_text(spark, tmp_path, monkeypatch):
    # Made-up texts, more of each class than fit into a small sample.
    monkeypatch.setattr(quality, "run_dir", lambda spark, job: str(tmp_path))
    texts = [("calm river stone garden " * 5, 1)] * 3500 + [("calm river # $ % " * 5, 0)] * 4500
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "doc_id long, text string, quality int").repartition(4)
    scored = quality.quality_scores(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.lit(True))
    assert {(r.doc_id < 3500, r.score >= quality.THRESHOLD) for r in scored.collect()} == {(True, True), (False, False)}
    assert spark.read.parquet(str(tmp_path / "labelled")).count() == len(texts)
