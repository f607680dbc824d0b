"""Landing deliveries that come in several comma-separated files, once all of their files are there.

Files stream in as rows (``file_id``, ``delivery_id``, ``delivery_lines``, ``arrived_at``,
``source_system``, ``content``). Each micro-batch parses its files once and then looks only at one
summary row per file: those of the batch and those still waiting for the rest of their delivery.
A delivery is complete with the file that brings its records to the number announced by its first file;
files that come later are ignored. Complete deliveries are checked whole and land whole or not at all.

Every batch writes under its own number and reads only what earlier batches wrote, so a batch
that runs again after a stop replaces its own output and nothing is lost or landed twice. Under the
root folder are:

* ``raw_zone``: the landed records;
* ``decisions``: one row per complete delivery, with the first check it failed;
* ``waiting``: the files of incomplete deliveries, as of each batch;
* ``records``: parsed records. Those of a batch that no waiting file names are no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.validation import MIN_ROWS
from tillroll.schema import FIELDS, REQUIRED_HEADERS
from tillroll.sinks.staging import stage
from tillroll.sources.delivered_files import RECORDS_SCHEMA, field_positions, fields_at, read_records

FILES_SCHEMA = (
    "file_id long, delivery_id long, delivery_lines long, arrived_at timestamp, source_system string, content binary"
)
WAITING_SCHEMA = (
    "delivery_id long, file_id long, arrived_at timestamp, delivery_lines long, source_system string, "
    "records long, named boolean, too_wide boolean, positions array<int>, read_in long"
)
DECISIONS_SCHEMA = "delivery_id long, files long, records long, passed boolean, failed_check string"
LANDED_COLUMNS = ("delivery_id", "file_id", "line_no", *FIELDS)
RAW_SCHEMA = (
    "delivery_id long, file_id long, line_no int, " + ", ".join(f"{f} string" for f in FIELDS)
    + ", arrived_at timestamp, source_system string"
)


def read_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploaded files as a stream of rows, from Parquet files added under ``path``."""
    reader = spark.readStream.schema(FILES_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _summaries(files: DataFrame, records: DataFrame, batch_id: int) -> DataFrame:
    """One row per file: how many records it has, what its header offers, whether a record is too wide."""
    width = F.max(F.when(F.col("line_no") > 0, F.size("cells")))
    header = F.max(F.when(F.col("line_no") == 0, F.col("cells")))
    found = records.groupBy("file_id").agg(
        F.count_if(F.col("line_no") > 0).alias("records"), width.alias("_width"), header.alias("_header")
    )
    names = F.array(*(F.lit(n) for n in REQUIRED_HEADERS))
    return files.drop("content").join(found, "file_id", "left").select(
        "delivery_id", "file_id", "arrived_at", "delivery_lines", "source_system",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(F.size(F.array_except(names, "_header")) == 0, F.lit(False)).alias("named"),
        F.coalesce(F.col("_width") > F.size("_header"), F.lit(False)).alias("too_wide"),
        field_positions("_header").alias("positions"), F.lit(batch_id).cast("long").alias("read_in"),
    )


def needed_files(files: DataFrame) -> DataFrame:
    """The files that count towards their delivery, with ``complete``: has it all its records?"""
    arrival = Window.partitionBy("delivery_id").orderBy("arrived_at", "file_id")
    delivery = Window.partitionBy("delivery_id")
    so_far = files.select(
        "*", F.sum("records").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"),
        F.first("delivery_lines").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("_announced"),
        F.row_number().over(arrival).alias("_place"),
    )
    needed = (F.col("_place") == 1) | (F.col("_sum") - F.col("records") < F.col("_announced"))
    complete = F.coalesce(F.max(F.col("_sum") >= F.col("_announced")).over(delivery), F.lit(False))
    return so_far.withColumn("complete", complete).filter(needed).select(*files.columns, "complete")


def decide(needed: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """For each complete delivery whether it may land, and the first check that it fails."""
    found = needed.filter("complete").groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"),
        F.every("named").alias("_named"), F.some("too_wide").alias("_too_wide"),
    )
    failed = (
        F.when(~F.col("_named"), "required_columns").when(F.col("records") < min_rows, "min_row_count")
        .when(F.col("_too_wide"), "record_width")
    )
    return found.select("delivery_id", "files", "records", failed.isNull().alias("passed"), failed.alias("failed_check"))


def land_deliveries(
    spark: SparkSession, files: DataFrame, root: str, checkpoint: str, min_rows: int = MIN_ROWS, available_now: bool = True
) -> StreamingQuery:
    """Start landing the deliveries of a stream of files (see :func:`read_files`) under ``root``."""

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        return spark.read.schema(f"{schema}, batch long").parquet(f"{root}/{name}").filter(F.col("batch") < batch_id)

    def land(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> DataFrame:
            return stage(rows, f"{root}/{name}/batch={batch_id}")

        summaries = _summaries(batch, write(read_records(batch), "records"), batch_id)
        if batch_id > 0:
            summaries = summaries.join(earlier("decisions", DECISIONS_SCHEMA, batch_id), "delivery_id", "left_anti")
            waiting = spark.read.schema(WAITING_SCHEMA).parquet(f"{root}/waiting/batch={batch_id - 1}")
            summaries = summaries.unionByName(waiting)
        needed = write(needed_files(summaries), "needed")
        write(needed.filter("NOT complete").drop("complete"), "waiting")
        decisions = write(decide(needed, min_rows), "decisions")
        landing = needed.join(decisions.filter("passed"), "delivery_id", "left_semi")
        landing = landing.select("delivery_id", "file_id", "arrived_at", "source_system", "positions", F.col("read_in").alias("batch"))
        records = spark.read.schema(f"{RECORDS_SCHEMA}, batch long").parquet(f"{root}/records").filter("line_no > 0")
        landed = records.join(landing, ["batch", "file_id"])
        write(landed.select("delivery_id", "file_id", "line_no", *fields_at("cells", "positions"), "arrived_at", "source_system"), "raw_zone")

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of all landed deliveries."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw_zone").select(*LANDED_COLUMNS)


def incomplete_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries still short of records: how many files and records came, and how many were announced."""
    waiting = spark.read.schema(WAITING_SCHEMA).parquet(f"{root}/waiting").dropDuplicates(["file_id"])
    complete = spark.read.schema(DECISIONS_SCHEMA).parquet(f"{root}/decisions").select("delivery_id")
    return waiting.join(complete, "delivery_id", "left_anti").groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"),
        F.min(F.struct("arrived_at", "file_id", "delivery_lines"))["delivery_lines"].alias("announced"),
    )


def failed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Complete deliveries that did not land, with the first check each one failed."""
    decisions = spark.read.schema(DECISIONS_SCHEMA).parquet(f"{root}/decisions")
    return decisions.filter("NOT passed").select("delivery_id", "files", "records", "failed_check")
