"""From raw documents to packed training sequences, one stage after the other.

Toxic documents and those of low quality go first, then exact copies, then near copies; what is left
is tokenized and packed. Each stage takes the documents that its predecessor kept and returns them
with the columns of the documents table; the last returns the places of the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, near_dedup, packing, quality, toxicity
from tillroll.llm.queries import vocabulary
from tillroll.session import run_dir
from tillroll.sinks.staging import stage
from tillroll.sources.tables import read_table

#: Documents with at least this chance of being toxic are dropped.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.toxicity_scores(docs, read_table(spark, base_dir, "labels"), F.lit(True), name="_toxicity")
    return scored.filter(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good."""
    scored = quality.quality_scores(docs, read_table(spark, base_dir, "labels"), F.lit(True), name="_quality")
    return scored.filter(F.col("_quality") >= quality.THRESHOLD).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, so that repeated and missing ids do no harm."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), f"{run_dir(spark, 'pipeline')}/numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, the one with the largest id, of each group of equal texts."""
    rows = _numbered(spark, docs).withColumn("_id", F.struct("doc_id", "_row"))
    dropped = exact_dedup.exact_groups(rows, "_id").filter(~F.col("kept")).select("_id._row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _numbered(spark, docs)
    dropped = near_dedup.near_duplicates(rows, "_row").filter(~F.col("kept")).select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of the documents and their places in sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, base_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, base_dir), f"{folder}/{number}")
    return docs
