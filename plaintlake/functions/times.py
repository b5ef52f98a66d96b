"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaintlake.functions.text import strip

_MICROS_PER_DAY = 86_400_000_000

# The accepted date formats. The first two allow unpadded fields and ignore every letter Z; ISO 8601 does neither.
_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = rf"\A{_YEAR}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?|T\d\d?:\d\d?:\d\d?(?:\.\d{{1,6}})?)?\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR})( \d\d?:\d\d?)?\z"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = rf"\A({_YEAR}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|{_OFFSET})?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _parse_local_timestamp(trimmed: Column) -> Column:
    """Parse a timestamp, ignoring its offset. The patterns guard the cast, which would accept a bare year or time."""
    without_z = F.replace(trimmed, F.lit("Z"))
    return (
        F.when(without_z.rlike(_YEAR_FIRST), without_z)
        .when(
            without_z.rlike(_MONTH_FIRST),
            F.regexp_replace(without_z, _MONTH_FIRST, "$3-$1-$2$4"),
        )
        .when(trimmed.rlike(_ISO_8601), F.regexp_extract(trimmed, _ISO_8601, 1))
        .try_cast("timestamp_ntz")
    )


def parse_timestamp(value: Column) -> Column:
    """Parse a string as a timestamp, or return null if it is invalid. Values without an offset are treated as UTC."""
    trimmed = strip(value)
    suffix = F.substring(trimmed, -6, 6)
    zero_offset = F.expr("INTERVAL 0 MINUTES")
    offset = F.when(
        suffix.rlike(_OFFSET), suffix.cast("interval hour to minute")
    ).otherwise(zero_offset)
    return F.timestamp_seconds(
        (_parse_local_timestamp(trimmed) - F.expr(_EPOCH) - offset).cast(
            "decimal(18,6)"
        )
    )


def parse_calendar_date(value: Column) -> Column:
    """Parse a date as midnight UTC, ignoring its time and offset. Returns null whenever ``parse_timestamp`` does."""
    return _to_utc_midnight(_parse_local_timestamp(strip(value)).cast("date"))


def _to_utc_midnight(date: Column) -> Column:
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * _MICROS_PER_DAY)


def utc_day_sql(column: str) -> str:
    """Return a SQL expression that truncates a timestamp column to midnight UTC, for use in views."""
    return f"timestamp_micros(unix_micros({column}) - pmod(unix_micros({column}), {_MICROS_PER_DAY}))"


def utc_day(column: str) -> Column:
    """Truncate a timestamp column to midnight UTC."""
    return F.expr(utc_day_sql(column))


def utc_epoch_day(column: str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return F.expr(f"int(unix_micros({utc_day_sql(column)}) div {_MICROS_PER_DAY})")


def utc_date(column: str) -> Column:
    return F.date_from_unix_date(utc_epoch_day(column))


def utc_month(column: str) -> Column:
    """Truncate a timestamp column to the start of its UTC month."""
    return _to_utc_midnight(F.trunc(utc_date(column), "month"))


def utc_year_month(column: str) -> Column:
    """Return the UTC year and month as an integer, such as 202403."""
    date = utc_date(column)
    return F.year(date) * 100 + F.month(date)


def format_utc_timestamp(column: str) -> Column:
    """The spelling that content keys hash: ``2024-03-05 07:08:09.25+00``, without trailing fraction zeros."""
    utc_ntz = F.expr(f"timestampadd(MICROSECOND, unix_micros({column}), {_EPOCH})")
    return F.concat(utc_ntz.cast("string"), F.lit("+00"))
