"""Jobs: landing is all-or-nothing per delivery and idempotent; publishing is atomic."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans import jobs
from tillroll.sinks.raw_zone import read_raw_zone
from tillroll.sources.tables import read_deliveries, read_extract

UPLOADED = dt.datetime(2027, 1, 1, 0, 0, 0)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tillroll-job-test-")


def test_ingest_lands_passing_deliveries_only_and_reruns_identically(spark, sf0001, work):
    extract, deliveries = read_extract(spark, sf0001), read_deliveries(spark, sf0001)
    raw = os.path.join(work, "raw")
    first = jobs.ingest(spark, extract, deliveries, raw, UPLOADED)
    report = {(r.file_name, r.received_at): r for r in first.report.collect()}
    landed = read_raw_zone(spark, raw)
    per_delivery = {(r.file_name, r.received_at): r["count"] for r in landed.groupBy("file_name", "received_at").count().collect()}
    for k, r in report.items():
        assert r.landed_rows == (per_delivery.get(k, 0) if r.passed else 0)
        assert (k in per_delivery) == r.passed
    before = sorted(landed.collect())
    passing = extract.join(first.report.filter("passed").select("file_name", "received_at"), ["file_name", "received_at"], "left_semi")
    assert len(before) == passing.count()
    jobs.ingest(spark, extract, deliveries, raw, UPLOADED)
    assert sorted(read_raw_zone(spark, raw).collect()) == before


def test_deliveries_of_one_day_land_separately(spark, sf0001, work):
    extract, deliveries = read_extract(spark, sf0001), read_deliveries(spark, sf0001)
    raw = os.path.join(work, "raw")
    # Two deliveries made to arrive on one day, hours apart.
    name = deliveries.join(extract.groupBy("file_name", "received_at").count(), ["file_name", "received_at"]).orderBy(F.desc("count")).first()
    for hour, new_name in ((8, "am.csv"), (15, "pm.csv"), (15, "pm.csv")):
        at = F.lit(dt.datetime(2026, 1, 5, hour)).cast("timestamp")
        one = [df.filter((F.col("file_name") == name.file_name) & (F.col("received_at") == name.received_at)) for df in (extract, deliveries)]
        one = [df.withColumn("file_name", F.lit(new_name)).withColumn("received_at", at) for df in one]
        jobs.ingest(spark, one[0], one[1], raw, UPLOADED, min_rows=1)
    found = {r.file_name: r["count"] for r in read_raw_zone(spark, raw).groupBy("file_name").count().collect()}
    assert found == {"am.csv": name["count"], "pm.csv": name["count"]}


def test_catalog_ddl_and_views(spark, sf0001, work):
    from tillroll.sinks import catalog

    db = f"wh_{uuid.uuid4().hex[:6]}"
    catalog.create_warehouse(spark, db, os.path.join(work, "typed"))
    assert spark.table(f"{db}.fact_orders").schema["sales"].dataType.simpleString() == "decimal(18,2)"
    assert spark.table(f"{db}.dim_date").count() == 0
    clean = jobs.stage(cleaning.clean_sales(read_extract(spark, sf0001)), os.path.join(work, "clean"))
    root = os.path.join(work, "wh")
    published = jobs.publish_clean(spark, clean, root, work)
    view_db = db + "_v"
    assert catalog.register_published(spark, root, view_db) == published.version
    counts = {r.table_name: r.rows for r in published.counts.collect()}
    assert spark.sql(f"SELECT count(*) AS n FROM {view_db}.fact_orders").first().n == counts["fact_orders"]
