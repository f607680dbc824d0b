"""Small tables of documents, made up for the tests, with nulls, ties, repeats and clashing columns."""

import os
import random

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    from tillroll.llm.queries import vocabulary as read

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return read()


@pytest.fixture(scope="session")
def texts():
    drawn = random.Random(5)
    words = ["".join(drawn.choices("abcdefghij", k=drawn.randint(2, 7))) for _ in range(400)]
    base = [" ".join(drawn.choices(words, k=drawn.randint(60, 300))) for _ in range(30)]
    near = [t.replace(" ", " new ", 1) + " end" for t in base[:10]]
    return [*base, *near, *(t.upper() for t in base[:5]), base[0], None, "", " \n ", "one", "One", "é " * 9000, "x" * 20000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", i) for i, t in enumerate(texts)]
    # Columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.filter("doc_id < 0")
