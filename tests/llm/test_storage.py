import pytest
from pyspark.sql import functions as F

from tillroll.llm import sharding, warc


def test_shards_are_even_and_gapless(spark, docs, texts, empty):
    rows = sharding.kd_shards(spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int")).alias("text")), 6).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) < 1.05 * min(sizes) and len(rows) == 2000
    for s in range(6):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sorted((r.doc_id, r.size) for r in sharding.kd_shards(docs, 3).collect()) == [(i, len((t or "").encode()) + 8) for i, t in enumerate(texts)]
    assert sharding.kd_shards(empty).count() == 0


def test_archives_round_trip(docs, texts, empty):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.when(F.col("doc_id") > 2, "http://a.b/ü?x=1 2").alias("url"), F.col("text").alias("html"))
    got = {int(r.record_id): r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    for i, text in enumerate(texts):
        first = min(k for k, t in enumerate(texts) if (t or "") == (text or ""))
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", str(first)))
        assert got[i].payload == (payload if i == first else None)
        assert got[i].target_uri == ("http://a.b/ü?x=1 2" if i > 2 else "")
    assert warc.read_archives(warc.write_archives(empty.selectExpr("doc_id page_id", "text url", "text html"))).count() == 0


def test_broken_archives_are_refused():
    record = warc._record("1", "u", b"payload", None, warc.CAPTURE_DATE)
    whole = next(warc.write_archive(iter([record])))
    assert list(warc.read_archive(whole)) == [record]
    with pytest.raises(warc.WarcError):
        list(warc.read_archive(whole[:-3]))
    with pytest.raises(warc.WarcError):
        list(warc.read_archive(b"plain text"))
    with pytest.raises(warc.WarcError):  # a payload corrupted on purpose
        warc.parse_record(record.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))
