"""The raw zone: delivered lines stored unchanged with audit tags.

Lines are stored as Parquet partitioned by the day (UTC) they were received and
by delivery. Writes use dynamic partition overwrite, so landing a delivery again
replaces that delivery and leaves the others of its day alone, and a write that
stops before its commit leaves the zone as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import FIELDS, LINEAGE

RAW_COLUMNS = LINEAGE + FIELDS + ("source_system", "uploaded_at")
PARTITION = "received_date"
DELIVERY_PARTITION = "delivery"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        *(T.StructField(f, T.StringType()) for f in FIELDS),
        T.StructField("source_system", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField(PARTITION, T.DateType()),
        T.StructField(DELIVERY_PARTITION, T.StringType()),
    ]
)


def received_day() -> Column:
    """The UTC day of ``received_at``, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("received_at") / 86400).cast("int"))


def _delivery() -> Column:
    """A short name for a delivery: its file name and receipt time, hashed."""
    return F.sha1(F.concat_ws("\n", "file_name", F.unix_micros("received_at").cast("string")))


def write_raw_zone(lines: DataFrame, path: str) -> None:
    """Store ``lines`` (raw columns plus tags), replacing the deliveries they cover.

    No shuffle: each task writes its own files per delivery (sorted so it
    keeps one file open at a time), so a very large delivery is spread over as
    many writers as it has input splits.
    """
    (
        lines.select(*RAW_COLUMNS, received_day().alias(PARTITION), _delivery().alias(DELIVERY_PARTITION))
        .sortWithinPartitions(PARTITION, DELIVERY_PARTITION, "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION, DELIVERY_PARTITION)
        .parquet(path)
    )


def read_raw_zone(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """The landed lines, with the raw columns and tags (and the received day if asked)."""
    extra = (PARTITION,) if with_partition else ()
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS, *extra)
