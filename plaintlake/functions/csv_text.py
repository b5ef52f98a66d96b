"""Column expressions that parse CSV text into records and cells.

Spark's CSV reader applies one header to all files in a read, can't split a file with multi-line cells,
and doesn't expose a record's cell count. Ingestion needs all three, so files are read as text and parsed here.

Lines end in LF or CRLF. A cell that starts with a quote may contain commas, line breaks and doubled quotes,
and extends to the end of the file if it is never closed. Any other quote is a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Possessive quantifiers keep matching linear-time with no stack growth. The patterns behave the same in Java and Python.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?=[^\n]))*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_PLAIN_QUOTE = r'(?<=[^,\n])"'

LINE_ENDS_PATTERN = r"(?:\r?+(?:\n|(?![\s\S])))*+"
OPEN_QUOTE_PATTERN = (
    rf'(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|{_PLAIN_QUOTE})*+"{_QUOTED_CONTENT}'
)

# A record includes its line ending and adjacent empty lines, so concatenating the records reproduces the file.
RECORD_PATTERN = rf'(?=[\s\S]){LINE_ENDS_PATTERN}(?:[^"\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?+|")*+{LINE_ENDS_PATTERN}'


def decode(content: Column, starts_file: Column | bool = True) -> Column:
    """Decode bytes as UTF-8, stripping any byte-order mark at the start of a file."""
    has_bom = (F.substring(content, 1, 3) == F.lit(BYTE_ORDER_MARK)) & starts_file
    return (
        F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content).cast("string")
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, starting with the header."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    return F.regexp_extract(text, RECORD_PATTERN, 0)


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G(?:\A,(?:\r?\n)*+|,)({_CELL})"), 1
    )


def unquote(cell: Column) -> Column:
    """Unquote and unescape a raw cell. Text after the closing quote is kept unchanged."""
    quote_pattern = r'(?s)"(?:(?<=\A.)|(")|(.*+))'
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, quote_pattern, "$1$2")
    ).otherwise(cell)


def parse_header(record: Column) -> Column:
    """Parse a file's first record into column names, or return null if the file has only empty lines."""
    return F.when(
        ~record.rlike(rf"\A{LINE_ENDS_PATTERN}\z"),
        F.transform(split_raw_cells(record), unquote),
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check for an unclosed quote in text that starts at a cell boundary."""
    return text.rlike(rf"\A{OPEN_QUOTE_PATTERN}\z")


def has_adjacent_empty_line(record: Column) -> Column:
    """Check for an empty line before or after a record. Assumes the record's quotes are closed."""
    has_leading_empty_line = record.startswith("\n") | record.startswith("\r\n")
    return has_leading_empty_line | record.endswith("\n\n") | record.endswith("\n\r\n")
