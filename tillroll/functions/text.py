"""Text rules: missing-value tokens, white-space stripping, title case, header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in a delivered field. They are compared exactly:
# case-sensitive and untrimmed.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space: every Unicode white-space character plus the information separators
# U+001C to U+001F. Listed out: tab to carriage return, U+001C to U+001F, space,
# next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Values made only of these characters title-case the same way under initcap.
_ASCII_WORDS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ "

# A cased letter is upper, lower or title case.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
# A non-cased character followed by a cased letter: the letter starts a word.
_BEFORE_WORD = rf"([^{_CASED}])(?=[{_CASED}])"
# Private-use marker placed (with a space) in front of each word start, so that
# initcap, which capitalises after spaces, capitalises exactly those letters.
_MARK = "\ue000"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the raw value is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The raw value, or null when it is missing. Nothing is trimmed."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(_SPACE_CHARS))


def title_case(c: Column | str) -> Column:
    """Upper-case each cased letter that starts the text or follows a non-cased character.

    Every other letter is lower-cased, so ``TWO-DAY`` gives ``Two-Day`` and
    ``3d printers`` gives ``3D Printers``. A marked space is inserted in front
    of each such letter, ``initcap`` capitalises after spaces, and the marked
    spaces are removed again; all three steps are code-generated built-ins.
    Values of ASCII letters and spaces only take ``initcap`` directly.
    """
    c = _col(c)
    simple = F.length(F.translate(c, _ASCII_WORDS, "")) == 0
    marked = F.regexp_replace(F.lower(c), _BEFORE_WORD, "$1" + _MARK + " ")
    general = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.when(simple, F.initcap(c)).otherwise(general)


def standardize_label(c: Column | str) -> Column:
    """Missing tokens become null; other values are stripped and title-cased."""
    return title_case(strip_space(null_if_missing(c)))


def normalize_name(c: Column | str) -> Column:
    """Header name to snake case: strip, lower-case, each space or hyphen becomes '_'."""
    return F.translate(F.lower(strip_space(c)), " -", "__")
