import random

import pytest

from tillroll.llm import divergence

ENGLISH = "the of and to in a is that it for on was with as be by".split()


def _text(seed: int, letters: str = "abcdefghijklmnoprstuvw", common: tuple = (), share: float = 0.4) -> str:
    """Made-up words of the given letters, mixed with common words."""
    drawn = random.Random(seed)
    return " ".join(
        drawn.choice(common) if common and drawn.random() < share else "".join(drawn.choices(letters, k=drawn.randint(3, 9))) for _ in range(120)
    )


@pytest.fixture(scope="module")
def english():
    return [(i, _text(i, common=ENGLISH), "en") for i in range(300)]


def test_texts_without_common_words_are_dropped(spark, english):
    rows = [*english, (1000, _text(1000), "en")]
    kept = {r.doc_id: r.kept for r in divergence.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_small_languages_are_judged_by_themselves(spark, english):
    cyrillic = "абвгдежзиклмнопрстуф"
    many = [(i, english[i % 300][1], "en") for i in range(3000)]
    small = [(i, _text(i, cyrillic), "ru") for i in range(5000, 5025)]  # under 1% of all
    few = [(i, _text(i, "αβγδεζηθικλμ"), "el") for i in range(6000, 6003)]
    unnamed = [(7000, _text(7000, cyrillic), None)]
    docs = spark.createDataFrame([*many, *small, *few, *unnamed], "doc_id long, text string, lang string")
    assert divergence.quality_verdicts(docs).filter("not kept").count() == 0
