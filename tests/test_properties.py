"""Generated strings: label cleaning agrees with Python's strip and title, dates with datetime."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.parse import parse_day_first
from tillroll.functions.text import MISSING_TOKENS, standardize_label

# Letters with plain one-to-one case mappings, digits, punctuation and white space.
ALPHABET = "abcXYZéÉøÅñÑ019 -'&/.\t\xa0 \x1c"


def python_label(v):
    if v is None or v in MISSING_TOKENS:
        return None
    return v.strip().title()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=300))
def test_labels_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(standardize_label("v").alias("t")).collect()]
    assert got == [python_label(v) for v in values]


def python_day_first(v):
    parts = v.split("/")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    d, m, y = parts
    if not (1 <= len(d) <= 2 and 1 <= len(m) <= 2 and len(y) == 4):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(
    st.builds(lambda d, m, y, sep: f"{d}{sep}{m}{sep}{y}",
              st.integers(0, 40).map(str) | st.just("07"), st.integers(0, 14).map(str) | st.just("02"),
              st.integers(0, 2100).map(lambda y: str(y).zfill(4)) | st.just("24"), st.sampled_from(["/", "/", "-"])),
    min_size=1, max_size=300))
def test_day_first_matches_datetime(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_day_first("v").alias("d")).collect()]
    assert got == [python_day_first(v) for v in values]
