"""Staging intermediate results as Parquet tables in a shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Makes Spark delete the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    Cuts the lineage at a table in shared storage: later steps read the
    written files (with column pruning) instead of recomputing, and a lost
    executor only costs re-reading. The shuffle files behind the table are deleted once it is
    written, so a job of many steps takes no more disk than its tables and its largest step.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.parquet(path)
