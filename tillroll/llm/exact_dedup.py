"""Exact deduplication of texts by recipes of content-defined chunks.

Every text is cut where its own characters say so, which gives equal texts equal chunks. A chunk is
known by a 64-bit identifier; the identifiers are verified against SHA-256 digests of the chunks
over the whole table, and where one stands for different chunks, the digests take its place. Two
texts are equal when their ordered lists of identifiers are. Only identifiers and digests are
shuffled: the texts stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: A chunk ends after white space that follows a vowel, from 1,024 characters on and at 8,192 at the latest.
CHUNK_PATTERN = r"(?s).{1023,8190}?[aeiou]\s|.{1,8192}"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null is the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def _recipes(docs: DataFrame, id_column: str, text_column: str, pattern: str, identifier) -> DataFrame:
    texts = docs.select(docs[id_column].alias("id"), lower_ascii(docs[text_column]).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return texts.select("id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")).select(
        "id", "text_sha256", F.monotonically_increasing_id().alias("row"),
        F.transform("chunks", lambda c: identifier(c)).alias("recipe"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    )


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    pattern: str = CHUNK_PATTERN, identifier=F.xxhash64,
) -> DataFrame:
    """One row per document with its group of equal texts, A-Z and a-z being the same.

    Returns the id column, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text with A-Z lower-cased). Exactly one row of each group is kept, also
    where rows repeat or have no id. A null text equals the empty text. ``identifier`` makes the
    identifier of a chunk.
    """
    spark = docs.sparkSession
    recipes = stage(_recipes(docs, id_column, text_column, pattern, identifier), f"{run_dir(spark, 'exact-dedup')}/recipes")
    uses = recipes.select("row", F.explode(F.arrays_zip("recipe", "digests")).alias("use")).select("row", "use.*")
    # Identifiers that stand for different chunks; hardly ever any.
    clashes = uses.groupBy("recipe").agg(F.min("digests").alias("low"), F.max("digests").alias("high")).filter("low <> high")
    unclear = uses.join(clashes, "recipe", "left_semi").select("row").distinct().withColumn("clash", F.lit(True))
    by_row = recipes.join(unclear, "row", "left").select(
        "id", "text_sha256", "row", "recipe", F.when(F.col("clash"), F.col("digests")).alias("digests")
    )
    groups = by_row.groupBy("recipe", "digests").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    ).select(F.col("recipe").alias("_recipe"), F.col("digests").alias("_digests"), "keep", "group_size")
    same = (F.col("recipe") == F.col("_recipe")) & F.col("digests").eqNullSafe(F.col("_digests"))
    return by_row.join(groups, same).select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
