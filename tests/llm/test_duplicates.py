import hashlib
import random
import re

from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, near_dedup
from tillroll.llm.components import components

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_exact_groups(docs, texts, empty):
    plain = {i: (t or "").translate(LOWER) for i, t in enumerate(texts)}
    # The second identifier stands for many different chunks, which the digests must tell apart.
    for identifier in (F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(2))):
        for r in exact_dedup.exact_groups(docs, identifier=identifier).collect():
            same = [i for i, t in plain.items() if t == plain[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
            assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_dedup.exact_groups(empty).count() == 0


def test_one_row_stays_of_repeated_rows_and_missing_ids(docs):
    rows = docs.filter("doc_id < 3").select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert exact_dedup.exact_groups(rows.unionByName(rows)).filter("kept").count() == 3


def _brute_force(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    component = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    for _ in sets:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def test_near_duplicates(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 3)
    got = sorted(tuple(r) for r in near_dedup.near_duplicates(docs).collect())
    assert got == _brute_force(texts)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_many_loosely_similar_texts(spark):
    """Made-up variants of one text: some lie within the limit of each other, some only near it."""
    draw = random.Random(5)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(240):
        words = list(base)
        for at in draw.sample(range(120), 1 + i % 7):
            words[at] = f"x{draw.random()}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in near_dedup.near_duplicates(docs).collect()) == _brute_force(texts)


def test_components_of_a_chain(spark, tmp_path):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).unionByName(spark.sql("select 90L a, 80L b"))
    found = {r.node: r.component for r in components(edges, str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(1, 60)} | {90: 80}
