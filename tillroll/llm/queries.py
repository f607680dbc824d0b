"""Each corpus operator applied to the whole of its table, with production parameters.

Every query takes a session and the folder of tables and returns one row per document (or page, or
piece of a document); digests stand in for texts and ids, so results stay small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, collocations, divergence, exact_dedup, language_model, near_dedup, packing, personal_data, quality, sharding, toxicity, warc
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary(folder: str | None = None) -> str:
    """The text of the vocabulary file; its folder defaults to the TOKENIZER_DIR of the environment."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return packing.pack(packing.token_pieces(read_table(spark, base_dir, "documents"), vocabulary()))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return bpe.round_trip_digests(read_table(spark, base_dir, "documents"), vocabulary())


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of each document, in 24 shards of near equal bytes."""
    shards = sharding.kd_shards(read_table(spark, base_dir, "documents"), 24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of each document, and whether the document stays."""
    return exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every page in WARC archives, read the archives back, and list what they hold."""
    pages = read_table(spark, base_dir, "pages")
    folder = f"{run_dir(spark, 'archives')}/archives"
    # Small row groups: a reader holds few archives at a time.
    warc.write_archives(pages).write.option("parquet.block.size", 16 << 20).parquet(folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark.read.parquet(folder), payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each text is under a suffix tree learned from four fifths of the corpus."""
    scores = language_model.score_texts(read_table(spark, base_dir, "documents"), _fold(5) != 1)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def language_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents keep to the base rules and to the letters and common words of their language."""
    return divergence.quality_verdicts(read_table(spark, base_dir, "documents"))


def toxicity_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each text is toxic, learned from the labelled rows of four of five folds."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels, _fold(5) != 0)
    return _predictions(scored, _fold(5) == 0, 0.5)


def quality_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each text is, learned from the labelled rows of three of four folds."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scored = quality.quality_scores(docs.select("doc_id", "text"), labels, _fold(4) != 2)
    return _predictions(scored, _fold(4) == 2, quality.THRESHOLD)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two and three words that hold together best, by language."""
    return collocations.collocations(collocations.phrase_counts(read_table(spark, base_dir, "documents")))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_detector(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["exact"])
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
