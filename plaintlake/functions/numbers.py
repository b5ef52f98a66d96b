"""Reading numbers from text, more strictly than a cast does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From narrowest to widest: a column takes the widest type that one of its values needs.
CELL_TYPES = ("bigint", "double", "string")


def _decimal_pattern(digits: str) -> str:
    return (
        rf"\A[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?\z"
    )


def parse_float(trimmed: Column) -> Column:
    """A decimal number (``1_000`` too), ``nan`` or ``inf``; else null. A plain cast would take ``5f``."""
    return (
        F.when(
            trimmed.rlike(_decimal_pattern(r"\d++(?:_\d++)*+")),
            F.replace(trimmed, F.lit("_")),
        )
        .when(trimmed.rlike(r"(?i)\A[+-]?inf(?:inity)?\z"), trimmed)
        .when(trimmed.rlike(r"(?i)\A[+-]?nan\z"), "NaN")
        .try_cast("double")
    )


def cell_type_rank(cell: Column) -> Column:
    """The place in ``CELL_TYPES`` of the narrowest type that holds the cell; null if it is empty or missing."""
    trimmed = F.trim(cell)
    rank = (
        F.when(~F.contains(F.lit("+-.0123456789"), F.substring(trimmed, 1, 1)), 2)
        .when(trimmed.rlike(r"\A[+-]?\d{1,18}\z"), 0)
        .when(trimmed.rlike(_decimal_pattern(r"\d++")), 1)
    )
    return F.when(cell != "", rank.otherwise(2))


def json_number(cell: Column) -> Column:
    """Respell a decimal number as JSON demands (``+007.`` gives ``7``) without losing a digit."""
    no_padding = F.regexp_replace(F.trim(cell), r"\A(?:\+|(-))?(?:0+(?=\d))?", "$1")
    with_units = F.regexp_replace(no_padding, r"(?<!\d)\.", "0.")
    return F.regexp_replace(with_units, r"\.(?!\d)", "")
