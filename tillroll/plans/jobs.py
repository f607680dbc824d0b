"""Jobs: ingest, transform and publish, warehouse and JDBC loads, report refresh, audits.

Core functions take explicit inputs and paths. The ``*_job``-style functions of
``(spark, base_dir)`` read the tables of a folder and write under a fresh run
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audits, cleaning, reports, validation
from tillroll.operators.star import (
    Star,
    build_dim_customer,
    build_dim_date,
    build_dim_location,
    build_dim_product,
    build_fact_lines,
    build_star,
)
from tillroll.schema import DELIVERY, FACT_MEASURES
from tillroll.session import run_dir, run_time
from tillroll.sinks import jdbc, warehouse
from tillroll.sinks.raw_zone import PARTITION as RAW_PARTITION
from tillroll.sinks.raw_zone import RAW_COLUMNS, read_raw_zone, received_day, write_raw_zone
from tillroll.sinks.staging import stage
from tillroll.sources.tables import read_deliveries, read_extract, read_warehouse, warehouse_names


class AuditFailed(RuntimeError):
    """Raised in strict mode when an audit finds violations."""


class LandingIncomplete(RuntimeError):
    """Raised when a delivery that passed validation is missing from the raw zone."""


# Ingest -----------------------------------------------------------------------

def landed_lines(
    extract: DataFrame, deliveries: DataFrame, gate: DataFrame, uploaded_at: dt.datetime
) -> DataFrame:
    """Unchanged lines of the deliveries that passed, tagged with source and load time."""
    passing = gate.filter("passed").select(*DELIVERY)
    sources = deliveries.select(*DELIVERY, "source_system")
    lines = extract.join(passing, list(DELIVERY), "left_semi").join(sources, list(DELIVERY), "inner")
    return lines.withColumn("uploaded_at", F.lit(uploaded_at).cast("timestamp")).select(*RAW_COLUMNS)


def landing_manifest(spark: SparkSession, raw_zone: str, landed: DataFrame) -> DataFrame:
    """Row count and size of each landed delivery, read back from the raw zone.

    ``landed`` holds one row per delivery that should have landed, with its
    delivered ``byte_size``. Fails when one of them has no rows in the zone.
    Only the received days of those deliveries are read (a list bounded by
    the calendar), so the scan skips every other day of the zone.
    """
    days = [r[0] for r in landed.select(received_day()).distinct().collect()]
    zone = read_raw_zone(spark, raw_zone, with_partition=True).filter(F.col(RAW_PARTITION).isin(days))
    counts = zone.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"))
    manifest = landed.select(*DELIVERY, "byte_size").join(counts, list(DELIVERY), "left")
    if manifest.filter(F.col("rows").isNull()).limit(1).count() > 0:
        raise LandingIncomplete(f"a validated delivery is missing from {raw_zone}")
    size_kb = F.floor((F.col("byte_size") * 10 + 512) / 1024) / 10
    return manifest.select(
        *DELIVERY, F.col("rows").cast("bigint"), F.col("byte_size").cast("bigint"),
        size_kb.cast("double").alias("size_kb"),
    )


@dataclass(frozen=True)
class IngestResult:
    report: DataFrame
    manifest: DataFrame
    raw_zone: str


def ingest(
    spark: SparkSession, extract: DataFrame, deliveries: DataFrame, raw_zone: str,
    uploaded_at: dt.datetime | None = None, min_rows: int = validation.MIN_ROWS,
    work_dir: str | None = None,
) -> IngestResult:
    """Validate every delivery, land the lines of passing ones, confirm what landed.

    The gate is written as a table (under ``work_dir``, by default a new run
    folder) before anything lands, so every delivery is judged once and a
    failing one lands nothing. Landing replaces the deliveries it covers,
    so a rerun leaves the same raw zone.
    """
    uploaded_at = uploaded_at or run_time()
    work_dir = work_dir or run_dir(spark, "ingest-work")
    gate = stage(validation.validation_gate(deliveries, extract, min_rows), f"{work_dir}/gate")
    write_raw_zone(landed_lines(extract, deliveries, gate, uploaded_at), raw_zone)
    passed = deliveries.join(gate.filter("passed").select(*DELIVERY), list(DELIVERY), "left_semi")
    manifest = stage(landing_manifest(spark, raw_zone, passed), f"{work_dir}/manifest")
    report = gate.join(manifest.select(*DELIVERY, "rows"), list(DELIVERY), "left").select(
        *DELIVERY, "passed", "failed_check",
        F.when(F.col("passed"), F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("landed_rows"),
        "warned_columns",
    )
    return IngestResult(report, manifest, raw_zone)


# Transform and publish ------------------------------------------------------------

BUILT_NAMES = {n: n for n in ("dim_date", "dim_customer", "dim_product", "dim_location", "fact_orders")}


@dataclass(frozen=True)
class Published:
    counts: DataFrame
    audit: DataFrame | None
    version: str


def clean_from_raw(spark: SparkSession, raw_zone: str, deliveries: DataFrame, work_dir: str):
    """Cleaned lines of the complete landed deliveries, staged; and the excluded deliveries.

    A landed delivery whose header lacks one of the twenty fields is left out
    whole and listed with the fields it misses.
    """
    raw = read_raw_zone(spark, raw_zone)
    landed = raw.select(*DELIVERY).distinct()
    complete = validation.deliveries_with_all_fields(deliveries)
    status = landed.join(complete, list(DELIVERY), "left")
    excluded = status.filter(~F.coalesce(F.col("complete"), F.lit(False))).select(
        *DELIVERY, "missing_fields"
    )
    keep = status.filter(F.col("complete")).select(*DELIVERY)
    lines = raw.join(keep, list(DELIVERY), "left_semi")
    return stage(cleaning.clean_sales(lines), f"{work_dir}/clean_sales"), excluded


def publish_clean(
    spark: SparkSession, clean: DataFrame, root: str, work_dir: str,
    audit_path: str | None = None, strict: bool = False,
) -> Published:
    """Build the star from staged clean lines and publish it as one new version.

    Dimensions are written first and the fact is looked up against the
    written dimensions; it is numbered with ``fact_id`` and stored in date order
    in one write.
    With ``audit_path`` the written tables are audited before the marker is
    written; in strict mode a violation leaves the version unpublished.
    """
    version = warehouse.new_version()
    dims = {
        "dim_date": build_dim_date(clean),
        "dim_customer": build_dim_customer(clean),
        "dim_product": build_dim_product(clean),
        "dim_location": build_dim_location(clean),
    }
    written = {name: warehouse.write_table(df, root, version, name) for name, df in dims.items()}
    lines = build_fact_lines(
        clean, written["dim_customer"], written["dim_product"], written["dim_location"], written["dim_date"]
    )
    fact = warehouse.write_new_fact(lines, root, version)
    audit = None
    if audit_path is not None:
        tables = {**written, "fact_orders": fact.drop("fact_id")}
        audit = audit_report(tables, BUILT_NAMES, audit_path, strict)
    counts = warehouse.mark_published(spark, root, version)
    return Published(counts, audit, version)


def transform(spark: SparkSession, raw_zone: str, deliveries: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Raw zone to published warehouse; returns the published fact."""
    clean, excluded = clean_from_raw(spark, raw_zone, deliveries, work_dir)
    excluded.write.mode("overwrite").parquet(f"{work_dir}/excluded_deliveries")
    publish_clean(spark, clean, root, work_dir)
    return warehouse.read_published(spark, root).fact_orders.select(*FACT_MEASURES)


# Audits and reports ------------------------------------------------------------------

def audit_report(tables, names, path: str, strict: bool = False) -> DataFrame:
    """Run all audits, write the report to ``path``; in strict mode fail on any violation."""
    spark = next(iter(tables.values())).sparkSession
    audits.audit_all(tables, names).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    if strict and report.filter(F.col("violations") > 0).limit(1).count() > 0:
        raise AuditFailed(f"integrity violations found; see {path}")
    return report


def refresh_reports(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Run the eight dashboard reports and store each under ``path``; returns row counts."""
    counts = []
    for name, report in reports.DASHBOARD_REPORTS.items():
        report(star).write.mode("overwrite").parquet(f"{path}/{name}")
        counts.append(
            spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report_name"), F.col("rows").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, counts)


# Named jobs over a folder of tables ---------------------------------------------------

def _ingest_here(spark: SparkSession, base_dir: str, run: str) -> IngestResult:
    return ingest(
        spark, read_extract(spark, base_dir), read_deliveries(spark, base_dir), f"{run}/raw_zone",
        work_dir=f"{run}/ingest",
    )


def ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and land every delivery; one report row per delivery."""
    return _ingest_here(spark, base_dir, run_dir(spark, "ingest")).report


def raw_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw zone after landing every passing delivery, read back."""
    result = _ingest_here(spark, base_dir, run_dir(spark, "landing"))
    return read_raw_zone(spark, result.raw_zone)


def landing_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and size of each landed delivery, confirmed from the raw zone."""
    return _ingest_here(spark, base_dir, run_dir(spark, "manifest")).manifest


def transform_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest, then clean the raw zone, build and publish the star; returns the fact."""
    run = run_dir(spark, "transform")
    result = _ingest_here(spark, base_dir, run)
    return transform(spark, result.raw_zone, read_deliveries(spark, base_dir), f"{run}/warehouse", run)


def _staged_clean(spark: SparkSession, base_dir: str, run: str) -> DataFrame:
    return stage(cleaning.clean_sales(read_extract(spark, base_dir)), f"{run}/clean_sales")


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star from the whole extract, publish it and count each table read back."""
    run = run_dir(spark, "warehouse-load")
    return publish_clean(spark, _staged_clean(spark, base_dir, run), f"{run}/warehouse", run).counts


def jdbc_load(spark: SparkSession, base_dir: str, url: str | None = None, table: str = "fact_orders") -> DataFrame:
    """Replace a database table with the built fact and read it back.

    Without ``url`` an in-memory Derby database private to this process is used.
    """
    url = url or f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex[:8]};create=true"
    run = run_dir(spark, "jdbc-load")
    star, _ = build_star(_staged_clean(spark, base_dir, run))
    jdbc.write_jdbc(star.fact_orders, url, table)
    return jdbc.read_jdbc(spark, url, table, split_by="date_key").select(*FACT_MEASURES)


def report_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the eight dashboard reports on the warehouse and store them."""
    run = run_dir(spark, "reports")
    return refresh_reports(spark, read_warehouse(spark, base_dir), f"{run}/reports")


def warehouse_audit_job(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """All integrity audits over the warehouse, written as a report."""
    run = run_dir(spark, "audit")
    return audit_report(read_warehouse(spark, base_dir).tables(), warehouse_names(), f"{run}/audit", strict)


def built_star_audit(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Audit the star built from the extract before publishing; strict mode blocks publishing."""
    run = run_dir(spark, "built-audit")
    published = publish_clean(
        spark, _staged_clean(spark, base_dir, run), f"{run}/warehouse", run, f"{run}/audit", strict
    )
    return published.audit


def end_to_end_refresh(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Ingest, transform, audit the built star, publish and refresh the reports.

    Returns one row per step output: (step, name, rows).
    """
    run = run_dir(spark, "refresh")
    deliveries = read_deliveries(spark, base_dir)
    landed = _ingest_here(spark, base_dir, run)
    clean, excluded = clean_from_raw(spark, landed.raw_zone, deliveries, run)
    excluded.write.mode("overwrite").parquet(f"{run}/excluded_deliveries")
    published = publish_clean(spark, clean, f"{run}/warehouse", run, f"{run}/audit", strict)
    refreshed = refresh_reports(spark, warehouse.read_published(spark, f"{run}/warehouse"), f"{run}/reports")
    steps = [
        landed.report.agg(F.sum("landed_rows").alias("rows")).select(
            F.lit("ingest").alias("step"), F.lit("raw_zone").alias("name"), F.col("rows").cast("bigint")
        ),
        published.audit.agg(F.sum("violations").alias("rows")).select(
            F.lit("audit").alias("step"), F.lit("violations").alias("name"), F.col("rows").cast("bigint")
        ),
        published.counts.select(F.lit("publish").alias("step"), F.col("table_name").alias("name"), "rows"),
        refreshed.select(F.lit("report").alias("step"), F.col("report_name").alias("name"), "rows"),
    ]
    return reduce(DataFrame.unionByName, steps)
