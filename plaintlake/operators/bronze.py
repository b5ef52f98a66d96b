"""Raw-to-bronze transformations: header binding, type conversion, validation and routing to bronze or quarantine."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.contract import CANONICAL_TYPES, DATETIME, FLOAT, ColumnContract
from plaintlake.functions import payload
from plaintlake.functions.numbers import parse_float
from plaintlake.functions.text import empty_to_null, has_text, is_non_empty, strip
from plaintlake.functions.times import parse_calendar_date, parse_timestamp

# Maps each bronze column to its source column in staging. Staging has no rating column.
STAGING_SOURCES = {
    "feedback_id": "complaint_id",
    "created_at": "date_received",
    "user_id": "zip_code",
    "channel": "submitted_via",
    "text": "consumer_complaint_narrative",
}


def matching_headers(header: Column, contract: ColumnContract, column: str) -> Column:
    """Return the names in the ``header`` array that match an alias of ``column``, in alias order, then left to right.

    Names are trimmed and compared case-insensitively.
    """

    def match_alias(alias: str) -> Column:
        return F.filter(header, lambda name: F.lower(strip(name)) == alias)

    aliases = dict.fromkeys(alias.lower() for alias in contract.aliases.get(column, ()))
    return F.concat(F.array().cast("array<string>"), *map(match_alias, aliases))


def bind_header(contract: ColumnContract) -> dict[str, Column]:
    """Build the expressions that derive a file's column mapping from its ``header``.

    ``binding`` holds each contract column's index among the distinct header names, ``category_places``
    the indices of both spellings of each category, and ``payload_keys`` the payload field names.
    """
    header = F.col("header")
    names = F.array_distinct(header)

    def index_of(name: Column | str) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    indices = [
        index_of(F.get(matching_headers(header, contract, column), 0)).alias(column)
        for column in contract.columns
    ]
    category_names = F.lit(
        [name for pair in payload.CATEGORIES.items() for name in pair]
    )
    return {
        "binding": F.struct(*indices),
        "category_places": F.transform(category_names, index_of),
        "payload_keys": payload.to_payload_keys(names),
    }


def validate_cells(
    df: DataFrame, cells: Mapping[str, Column], contract: ColumnContract
) -> DataFrame:
    """Add the typed bronze columns and ``reason``: comma-separated validation errors, or null for a valid record.

    ``cells`` maps each column to its raw text. Empty strings become null and text is not trimmed. A non-null date
    that fails to parse is an error even if the column is optional; an invalid number just becomes null.
    """
    raw = {
        column: cells.get(column, F.lit(None).cast("string"))
        for column in contract.columns
    }
    parsers = {DATETIME: parse_timestamp, FLOAT: lambda cell: parse_float(strip(cell))}
    temp_names = {column: f"_typed_{index}" for index, column in enumerate(raw)}
    typed = {
        temp_names[column]: parsers.get(contract.type_of(column), empty_to_null)(cell)
        for column, cell in raw.items()
    }
    errors = [
        F.when(cell.isNotNull() & F.isnull(temp_names[column]), f"{column}_parse_fail")
        for column, cell in raw.items()
        if contract.type_of(column) == DATETIME
    ] + [
        F.when(F.isnull(temp_names[column]), f"required_missing:{column}")
        for column in contract.required
    ]
    canonical = {column: F.col(temp_names[column]) for column in CANONICAL_TYPES}
    reason = empty_to_null(F.concat_ws(",", *errors))
    return (
        df.withColumns(typed).withColumns({**canonical, "reason": reason}).drop(*typed)
    )


def validate_records(records: DataFrame, contract: ColumnContract) -> DataFrame:
    """Validate parsed records and add the narrative columns. Requires the columns from ``bind_header``."""

    def get_category(header: str) -> Column:
        offset = 2 * list(payload.CATEGORIES).index(header)
        return F.expr(
            f"coalesce(get(cells, category_places[{offset}]), get(cells, category_places[{offset + 1}]))"
        )

    cells = {
        column: F.get("cells", F.col("binding")[column]) for column in contract.columns
    }
    return add_narrative_columns(validate_cells(records, cells, contract), get_category)


def validate_staged(staged: DataFrame, contract: ColumnContract) -> DataFrame:
    """Validate staged rows against the contract and add a synthetic summary to those without a narrative."""
    cells = {column: F.col(source) for column, source in STAGING_SOURCES.items()}
    return add_narrative_columns(validate_cells(staged, cells, contract))


def revalidate_rejects(rejects: DataFrame, contract: ColumnContract) -> DataFrame:
    """Revalidate quarantined records, replacing ``reason``. Aliases must match the payload keys exactly."""
    fields = F.col("fields")

    def get_cell(aliases: tuple[str, ...]) -> Column:
        return fields[
            F.coalesce(
                *[F.when(F.map_contains_key(fields, alias), alias) for alias in aliases]
            )
        ]

    cells = {
        column: get_cell(aliases)
        for column, aliases in contract.aliases.items()
        if aliases
    }
    validated = validate_cells(
        rejects.withColumn("fields", payload.parse_payload(F.col("raw_record"))),
        cells,
        contract,
    )
    return validated.withColumn(
        "synthetic_summary", empty_to_null(fields[payload.SYNTHETIC_TEXT])
    ).drop("fields")


def _staged_category(header: str) -> Column:
    return F.col(payload.CATEGORIES[header])


def add_narrative_columns(
    df: DataFrame, get_category: Callable[[str], Column] = _staged_category
) -> DataFrame:
    """Add ``has_text`` and, for rows without text, a ``synthetic_summary`` built from the categories."""
    flagged = df.withColumn("has_text", has_text(F.col("text")))
    return flagged.withColumn(
        "synthetic_summary",
        F.when(~F.col("has_text"), payload.summarize_categories(get_category)),
    )


def route_records(validated: DataFrame, load_id: Column, now: datetime) -> DataFrame:
    """Add payload and lineage to validated records, with an ``accepted`` flag that routes to bronze or quarantine.

    Columns specific to the other table are null. A missing date on an accepted record defaults to ``now``. The
    quarantine table has no column for the source row number, so rejected records store it in the payload.
    """
    metadata = {
        payload.HAS_TEXT: F.col("has_text"),
        payload.SYNTHETIC_TEXT: F.col("synthetic_summary"),
        payload.SURPLUS: F.when(F.size("surplus") > 0, F.to_json("surplus")),
        payload.ROW_NUM: F.when(F.col("reason").isNotNull(), F.col("row_num")),
    }
    with_payload = validated.withColumn(
        "payload",
        payload.serialize_payload(F.map_from_arrays("payload_keys", "cells"), metadata),
    )
    with_lineage = add_lineage_columns(with_payload, load_id, now).withColumn(
        "created_at", F.coalesce("created_at", F.lit(now))
    )
    accepted = F.isnull("reason")
    reject_columns = {
        "raw_record": F.col("payload"),
        "reason": F.col("reason"),
        "rejected_at": F.col("ingested_at"),
        "reject_id": F.concat_ws(":", "load_id", "row_num"),
    }
    return with_lineage.select(
        accepted.alias("accepted"),
        "load_id",
        *[
            F.when(accepted, F.col(name)).alias(name)
            for name in schemas.BRONZE.columns
            if name != "load_id"
        ],
        *[
            F.when(~accepted, value).alias(name)
            for name, value in reject_columns.items()
        ],
    )


def add_lineage_columns(df: DataFrame, load_id: Column, now: datetime) -> DataFrame:
    """Add the ``load_id``, ``source_file`` (from ``source_path``) and ``ingested_at`` columns."""
    return df.withColumns(
        {
            "load_id": load_id,
            "source_file": F.col("source_path"),
            "ingested_at": F.lit(now),
        }
    )


def project_staged(staged: DataFrame) -> DataFrame:
    """Add the bronze columns and a payload to staged rows without validation. Dates are truncated to midnight."""
    fields = F.struct(*schemas.STAGING_COLUMNS)
    columns = {
        column: empty_to_null(F.col(source))
        for column, source in STAGING_SOURCES.items()
    }
    columns.update(
        created_at=parse_calendar_date(F.col("date_received")),
        rating=F.lit(None).cast("double"),
    )
    metadata = {
        payload.HAS_TEXT: F.col("has_text"),
        payload.SYNTHETIC_TEXT: F.col("synthetic_summary"),
    }
    return add_narrative_columns(staged.withColumns(columns)).withColumn(
        "payload", payload.serialize_payload(fields, metadata)
    )


def staged_date_error() -> Column:
    """Return an error message if a staged row's date is invalid, otherwise null. An empty date is allowed."""
    date = F.col("date_received")
    return F.when(
        is_non_empty(date) & parse_calendar_date(date).isNull(),
        "date_received is not a date",
    )
