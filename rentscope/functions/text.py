"""Column expressions for cleaning delivered text, ids and codes.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "missing" seen in delivered text columns.
MISSING_TEXT = ("", "--", "None", "NA")
# Lower-cased missing spellings for code columns.
MISSING_CODES = ("", "na", "--", "none")


def col_(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: "str | Column", missing: tuple[str, ...] = ("",)) -> Column:
    """Trim text and turn the given missing spellings into null."""
    t = F.trim(col_(c))
    return F.when(t.isin(*missing), F.lit(None).cast("string")).otherwise(t)


def clean_code(c: "str | Column") -> Column:
    """Category-style code: trimmed, lower-cased, inner spaces to '_', missing to null."""
    t = F.regexp_replace(F.lower(F.trim(col_(c))), r"\s+", "_")
    return F.when(t.isin(*MISSING_CODES), F.lit(None).cast("string")).otherwise(t)


def lower_trim(c: "str | Column") -> Column:
    return F.lower(F.trim(col_(c)))


def is_digits(c: "str | Column") -> Column:
    """True when the text is one or more ASCII digits (null stays null)."""
    return col_(c).rlike(r"^[0-9]+$")


def plain_decimal(c: "str | Column") -> Column:
    """True for digits with at most one dot, with at least one digit."""
    return col_(c).rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")


def to_plain_number(c: "str | Column") -> Column:
    """Trimmed text as a double when it is a plain decimal, else null."""
    t = F.trim(col_(c))
    return F.when(plain_decimal(t), t.cast("double"))


def unwrap_oid(c: "str | Column") -> Column:
    """Property ids sometimes arrive as ``{"$oid": "X"}``; return X, else the trimmed id.

    An empty result is null.
    """
    t = F.trim(col_(c))
    inner = F.regexp_extract(t, r'^\{\s*"\$oid"\s*:\s*"([^"]*)"\s*\}$', 1)
    v = F.when(t.rlike(r'^\{\s*"\$oid"\s*:'), F.trim(inner)).otherwise(t)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def normalize_direct_id(c: "str | Column") -> Column:
    """Raw history id to history id: hyphens removed, and for office and
    industrial ids the trailing check character dropped (``I12-3456k`` -> ``I123456``)."""
    t = F.regexp_replace(F.trim(col_(c)), "-", "")
    trimmed = F.when(t.rlike("^[OI]"), F.regexp_replace(t, ".$", "")).otherwise(t)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def split_list(c: "str | Column") -> Column:
    """Comma text to an array of trimmed, non-empty entries (null stays null)."""
    arr = F.transform(F.split(col_(c), ","), lambda x: F.trim(x))
    return F.filter(arr, lambda x: x != "")


def house_number(c: "str | Column") -> Column:
    """Leading house number of an address, or null."""
    v = F.regexp_extract(F.trim(col_(c)), r"^([0-9]+)", 1)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)
