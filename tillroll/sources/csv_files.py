"""Delivered comma-separated files read into extract-shaped lines.

Files may differ in header: some lack fields, spell them differently
(``profit``, `` Order ID``, ``Sub Category``) or add unknown ones. Each file is
therefore read by position, and its own first line (the header) decides which
position holds which field, after normalizing the names. A field absent from a
file's header is null on every line of that file.

Line numbers are positions within each file, counted without a per-file
sort: every input split numbers its rows in read order, the split sizes
(one row per split) give each split's offset within its file, and the
numbered rows are written once (under the session's checkpoint folder) so
offsets and rows agree.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import normalize_name
from tillroll.schema import FIELDS
from tillroll.session import checkpoint_dir
from tillroll.sinks.staging import stage

# A sentinel that never occurs in delivered text: no delivered value is read as null.
_NO_NULL_TOKEN = "\u0000\u0000"


def read_delivered_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
    encoding: str = "ISO-8859-1",
    max_columns: int | None = None,
    multi_line: bool = False,
    name_pattern: str | None = None,
) -> DataFrame:
    """Lines of delivered CSV files: lineage columns and the twenty raw text fields.

    ``file_name`` is the path below ``root`` (or the full path), or the first
    group of ``name_pattern`` matched against the full path; ``received_at``
    is the file's modification time and ``line_no`` the 1-based position after the
    header. An empty field reads as the empty string. Folders are searched
    recursively, so a landing tree can be read from its root. Quotes are doubled inside quoted fields. With ``multi_line`` quoted
    fields may span lines (each file is then read by one task). Lines are read as wide as the widest
    one, unless ``max_columns`` says how wide they can be.
    """
    if max_columns is None:
        text = spark.read.option("recursiveFileLookup", True).text(paths if isinstance(paths, str) else list(paths))
        max_columns = text.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    folder = f"{checkpoint_dir(spark).rstrip('/')}/csv-lines/{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max_columns)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    cols = [f"_c{i}" for i in range(max_columns)]
    read = raw.select(
        F.array(*cols).alias("_values"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    read = stage(read, folder)
    splits = read.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = read.join(offsets, ["_path", "_block"]).select(
        "_path", "_mtime", "_values",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias("_index"),
    )
    headers = numbered.filter(F.col("_index") == 0).select(
        "_path", F.transform("_values", lambda h: normalize_name(F.coalesce(h, F.lit("")))).alias("_names")
    )
    lines = numbered.filter(F.col("_index") > 0).join(headers, "_path")
    if name_pattern is not None:
        name = F.regexp_extract("_path", name_pattern, 1)
    elif root is not None:
        name = F.regexp_replace("_path", "^(file:)?(//)?" + _escape(root.rstrip("/") + "/"), "")
    else:
        name = F.col("_path")

    def field(f: str) -> F.Column:
        # Within the header's width an empty field is the empty string (the
        # reader returns it as null); a field the header lacks stays null.
        pos = F.array_position("_names", F.lit(f)).cast("int")
        return F.when(pos > 0, F.coalesce(F.element_at("_values", pos), F.lit(""))).alias(f)

    return lines.select(
        name.alias("file_name"),
        F.col("_index").alias("line_no"),
        F.col("_mtime").cast("timestamp").alias("received_at"),
        *(field(f) for f in FIELDS),
    )


def _escape(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
