"""String expressions. Null, empty and blank values are distinct, and each stage has its own check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(value: Column) -> Column:
    """Remove all leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(value, F.lit(_WHITE_SPACE))


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def is_non_empty(value: Column) -> Column:
    """Check that the value is neither null nor empty. Never returns null."""
    return value.isNotNull() & (value != "")


def has_text(value: Column) -> Column:
    """Check for any non-whitespace character (the loader's rule for a readable narrative). Never returns null."""
    return value.isNotNull() & value.rlike(r"[^\p{IsWhite_Space}\x1c-\x1f]")


def has_narrative(value: Column) -> Column:
    """Check for any character other than a space (silver's looser rule, so a tab counts). Never returns null."""
    return value.isNotNull() & (F.trim(value) != "")


def words(value: Column) -> Column:
    """Extract lowercased tokens of three or more letters."""
    return F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}{3,}+"), 0)


def fingerprint(*values: Column | str) -> Column:
    """Compute a 32-byte digest to shuffle in place of wide values. Null and the empty string hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*values)), 256))
