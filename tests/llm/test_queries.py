"""Thin queries over a folder of tables: their columns and digests."""

import hashlib

from tillroll.llm import queries
from tillroll.llm.personal_data import exact_spans


def test_personal_data_digests(spark, sf0001):
    rows = queries.personal_data_spans(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        exact = exact_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in exact)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for *_, k in exact) for kind in ("email", "ip", "card", "phone")]
        assert {f"{kind}:{start}:{end}" for start, end, kind in exact} <= set(r.spans.split(","))
