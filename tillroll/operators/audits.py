"""Integrity audits of a star: the declared constraints restated as queries.

Each check returns ``(table_name, check_name, column_name, violations)`` with a
row for every audited column, zeros included. Column checks are one
aggregation per table; key checks group by the key; foreign keys are first
counted per key on the fact (so a hot key is combined map-side) and then
anti-joined to the dimension's keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import (
    DECIMAL_BOUND,
    FOREIGN_KEYS,
    INT_RANGE,
    MAX_LENGTH,
    NULLABLE,
    STAR_TABLES,
    UNIQUE_KEYS,
)

AUDIT_COLUMNS = ("table_name", "check_name", "column_name", "violations")


def _rows(df: DataFrame, table_name: str, check: str, counts: Mapping[str, Column]) -> DataFrame:
    """One aggregation of ``counts`` turned into one row per column."""
    if not counts:
        return None
    agg = df.agg(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_{i}") for i, c in enumerate(counts.values())))
    pairs = [x for i, name in enumerate(counts) for x in (F.lit(name), F.col(f"_{i}"))]
    long = agg.select(F.stack(F.lit(len(counts)), *pairs).alias("column_name", "violations"))
    return long.select(
        F.lit(table_name).alias("table_name"), F.lit(check).alias("check_name"),
        "column_name", F.col("violations").cast("bigint"),
    )


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def _is_null(df: DataFrame, c: str) -> Column:
    kind = df.schema[c].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def null_faults(logical: str, df: DataFrame) -> dict[str, Column]:
    """For each column declared NOT NULL: is the value missing?"""
    return {c: _is_null(df, c) for c in STAR_TABLES[logical] if c in df.columns and c not in NULLABLE}


def domain_faults(logical: str) -> dict[str, Column]:
    """For each column with a declared length, range or size: does the value break it?"""
    faults: dict[str, Column] = {}
    for c, n in MAX_LENGTH.get(logical, {}).items():
        faults[c] = F.char_length(c) > n
    for c, (lo, hi) in INT_RANGE.get(logical, {}).items():
        faults[c] = (F.col(c) < lo) | (F.col(c) > hi)
    for c, bound in DECIMAL_BOUND.get(logical, {}).items():
        faults[c] = F.abs(F.round(F.col(c), 2)) >= bound
    return faults


def check_not_null(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """Nulls (and floating NaN) in every column declared NOT NULL."""
    parts = []
    for logical, df in tables.items():
        counts = {c: F.count_if(fault) for c, fault in null_faults(logical, df).items()}
        parts.append(_rows(df, names[logical], "not_null", counts))
    return _union(parts)


def _duplicated(df: DataFrame, col: str, count_nulls: bool) -> Column:
    """Aggregate over ``df`` grouped by ``col``: rows sharing a value (and null rows)."""
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.when(F.col(col).isNotNull() & (F.col("_n") > 1), F.col("_n"))
    if count_nulls:
        dup = F.when(F.col(col).isNull(), F.col("_n")).otherwise(dup)
    return counted, F.sum(dup)


def check_primary_key(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """Rows whose key is null, plus rows whose key is held by more than one row."""
    parts = []
    for logical, df in tables.items():
        key = STAR_TABLES[logical][0]
        if key not in df.columns:
            continue
        counted, expr = _duplicated(df, key, count_nulls=True)
        parts.append(_rows(counted, names[logical], "primary_key", {key: expr}))
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """Rows whose natural key value (not null) occurs in more than one row."""
    parts = []
    for logical, col in UNIQUE_KEYS.items():
        if logical in tables:
            counted, expr = _duplicated(tables[logical], col, count_nulls=False)
            parts.append(_rows(counted, names[logical], "unique", {col: expr}))
    return _union(parts)


def check_foreign_key(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """Fact rows whose non-null key matches no row of its dimension."""
    fact = tables["fact_orders"]
    parts = []
    for fk, dim_name in FOREIGN_KEYS.items():
        per_key = fact.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        dim_keys = tables[dim_name].select(F.col(STAR_TABLES[dim_name][0]).alias(fk))
        orphans = per_key.join(dim_keys, fk, "left_anti")
        parts.append(_rows(orphans, names["fact_orders"], "foreign_key", {fk: F.sum("_n")}))
    return _union(parts)


def check_domain(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """Values breaking declared lengths, integer ranges or decimal sizes."""
    parts = []
    for logical, df in tables.items():
        counts = {c: F.count_if(fault) for c, fault in domain_faults(logical).items()}
        parts.append(_rows(df, names[logical], "domain", counts))
    return _union(parts)


def audit_all(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """All five checks in one report."""
    return _union([
        check_not_null(tables, names),
        check_primary_key(tables, names),
        check_unique(tables, names),
        check_foreign_key(tables, names),
        check_domain(tables, names),
    ])
