"""Sorting rows into those that keep the declarations of their table and those that break one.

A row is judged by its values first (missing where NOT NULL is declared, too long, out of range),
then by its table's key, then by the natural key declared unique, and a fact row last by its
references. ``broken`` names the first declaration that a row breaks and is null for a row that
keeps them all, so every row belongs to exactly one side. Only rows that are still good take part
in a later step: a row set aside for its values never pushes out a good row that shares its key.

All orders are total over the columns of a table. Judging the same rows twice gives the same
answer, whichever tasks do it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.audits import domain_faults, null_faults
from tillroll.schema import DECLARED_TYPES, FOREIGN_KEYS, STAR_TABLES, UNIQUE_KEYS

BROKEN = "broken"


def _broken_value(table: str, rows: DataFrame) -> Column:
    """The first declaration on single values that a row breaks, or null."""
    faults = [(f"not null: {c}", fault) for c, fault in null_faults(table, rows).items()]
    faults += [(f"domain: {c}", fault) for c, fault in domain_faults(table).items()]
    return F.coalesce(*(F.when(fault, F.lit(name)) for name, fault in faults))


def _one_per(judged: DataFrame, column: str, order: Sequence[str], declaration: str) -> DataFrame:
    """Of the good rows sharing ``column``, mark all but the first in ``order`` as breaking ``declaration``."""
    others = [c for c in judged.columns if c not in (BROKEN, *order)]
    # Broken rows stand alone, so that many of them with one value are no large group.
    alone = F.when(F.col(BROKEN).isNotNull(), F.xxhash64(*order, *others))
    rank = F.row_number().over(Window.partitionBy(column, alone).orderBy(*order, *others))
    ranked = judged.withColumn("_rank", rank)
    return ranked.withColumn(
        BROKEN, F.coalesce(BROKEN, F.when(F.col("_rank") > 1, F.lit(declaration)))
    ).drop("_rank")


def judge_dimension(table: str, rows: DataFrame) -> DataFrame:
    """The rows of a dimension with the first declaration each one breaks.

    Of rows sharing the key the one with the smallest natural key stays; of rows sharing the
    natural key the one with the smallest key.
    """
    key, natural = STAR_TABLES[table][0], UNIQUE_KEYS.get(table)
    judged = rows.withColumn(BROKEN, _broken_value(table, rows))
    judged = _one_per(judged, key, [natural] if natural else [], f"primary key: {key}")
    return _one_per(judged, natural, [key], f"unique: {natural}") if natural else judged


def repeated_keys(fact: DataFrame) -> DataFrame:
    """The values of the fact's key that several rows hold; usually none. Only keys are moved."""
    key = STAR_TABLES["fact_orders"][0]
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)


def judge_fact(fact: DataFrame, dims: Mapping[str, DataFrame], repeated: DataFrame) -> DataFrame:
    """The fact rows with the first declaration each one breaks.

    ``dims`` are the dimensions as loaded, so a reference to a row that was set aside is broken
    too. ``repeated`` are the keys of :func:`repeated_keys`, best written as a table: only rows with such a
    key are grouped, all others stay where they are.
    """
    key = STAR_TABLES["fact_orders"][0]
    judged = fact.withColumn(BROKEN, _broken_value("fact_orders", fact))
    shared = _one_per(judged.join(repeated, key, "left_semi"), key, [], f"primary key: {key}")
    judged = judged.join(repeated, key, "left_anti").unionByName(shared)
    missing = []
    for fk, table in FOREIGN_KEYS.items():
        known = dims[table].select(F.col(STAR_TABLES[table][0]).alias(fk), F.lit(True).alias(f"_has_{fk}"))
        judged = judged.join(known, fk, "left")
        missing.append(F.when(F.col(f"_has_{fk}").isNull(), F.lit(f"foreign key: {fk}")))
    return judged.select(*fact.columns, F.coalesce(BROKEN, *missing).alias(BROKEN))


def typed(table: str, judged: DataFrame) -> DataFrame:
    """The rows that keep every declaration, in the declared types; money is rounded half away from zero."""
    columns = [
        (F.round(c, 2) if DECLARED_TYPES.get(c, "").startswith("decimal") else F.col(c))
        .cast(DECLARED_TYPES[c]).alias(c) if c in DECLARED_TYPES else F.col(c)
        for c in STAR_TABLES[table]
    ]
    return judged.filter(F.col(BROKEN).isNull()).select(*columns)


def quarantined(table: str, judged: DataFrame) -> DataFrame:
    """The rows that break a declaration, unchanged, with their table and that declaration."""
    columns = [c for c in judged.columns if c != BROKEN]
    return judged.filter(F.col(BROKEN).isNotNull()).select(F.lit(table).alias("table_name"), BROKEN, *columns)
