"""Each query against reference SQL run by DuckDB on the same tables.

Runs on the 0.01 scale tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tillroll.plans import extract_sql as ES
from tillroll.plans import jobs

# Jobs that write and publish whole tables before they return one.
JOBS = {
    "transform_job": (jobs.transform_job, ES.TRANSFORM_JOB_SQL),
    "warehouse_load": (jobs.warehouse_load, ES.WAREHOUSE_LOAD_SQL),
    "built_star_audit": (jobs.built_star_audit, ES.BUILT_STAR_AUDIT_SQL),
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, root):
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf0001, name):
    query, sql = JOBS[name]
    assert_same(query(spark, sf0001), duck(sf0001), sql)
