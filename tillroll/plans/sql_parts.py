"""Building blocks of the DuckDB reference SQL that states what each query returns.

The SQL restates the rules independently of the Spark code, for tests that
compare the two on the same tables.
"""

from __future__ import annotations

from tillroll.functions.text import MISSING_TOKENS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Characters Python treats as white space, plus U+001C..U+001F (RE2 syntax).
SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({TOKENS}))"


def value(x: str) -> str:
    return f"(CASE WHEN {x} NOT IN ({TOKENS}) THEN {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def title(x: str) -> str:
    runs = f"regexp_extract_all(lower({x}), '[{CASED}]+|[^{CASED}]+')"
    return f"array_to_string(list_transform({runs}, lambda s: upper(s[1]) || s[2:]), '')"


def label(x: str) -> str:
    return title(strip(value(x)))


def day_first(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND {x} NOT LIKE '%/0000' THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def decimal(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DOUBLE) END)"
    )


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def cents_half_even(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def money(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,2))"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def ratio(n: str, d: str, mult: int) -> str:
    """``mult * n / d`` rounded half away from zero to two decimals; n and d integral."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE CAST(CAST("
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"((CAST({200 * mult} AS HUGEINT) * abs(CAST({n} AS HUGEINT)) + abs(CAST({d} AS HUGEINT))) "
        f"// (2 * abs(CAST({d} AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END)"
    )


def margin(p: str, s: str) -> str:
    return ratio(cents(p), cents(s), 100)


def mean(total: str, n: str) -> str:
    return ratio(cents(total), f"({n}) * 100", 1)


def out(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def normalize(x: str) -> str:
    return f"translate(lower({strip(x)}), ' -', '__')"


DELIVERIES = (
    "(SELECT * FROM extract_files QUALIFY row_number() OVER "
    "(PARTITION BY file_name, received_at ORDER BY byte_size) = 1)"
)
