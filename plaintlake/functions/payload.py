"""Helpers for the JSON payload that stores the full source record, including its complaint categories."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaintlake.functions.text import empty_to_null

# Metadata keys that loaders add to a source record.
HAS_TEXT = "_has_text"
SYNTHETIC_TEXT = "_synthetic_text"
SURPLUS = "_surplus_cells"
ROW_NUM = "_row_num"

# Complaint categories in summary order, mapping export header to staging column name.
CATEGORIES = {
    "Product": "product",
    "Sub-product": "sub_product",
    "Issue": "issue",
    "Sub-issue": "sub_issue",
    "Company": "company",
    "State": "state",
    "Submitted via": "submitted_via",
}


def parse_payload(payload: Column) -> Column:
    """Parse a flat JSON object into a string map with case-sensitive keys."""
    return F.from_json(payload, "map<string,string>")


def get_category(fields: Column, header: str) -> Column:
    """Look up a category by export header, falling back to its staging name on null but not on an empty string."""
    return F.coalesce(fields[header], fields[CATEGORIES[header]])


def summarize_categories(get_value: Callable[[str], Column]) -> Column:
    """Describe a complaint as ``Product=Card, State=MA``, from a category per header; null if it has none."""
    pairs = [
        F.concat(F.lit(f"{header}="), empty_to_null(get_value(header)))
        for header in CATEGORIES
    ]
    return empty_to_null(F.concat_ws(", ", *pairs))


def to_payload_keys(headers: Column) -> Column:
    """Convert a header array to payload keys, escaping names that resemble metadata keys with an extra underscore."""
    reserved_key_pattern = (
        rf"\A_*(?:{'|'.join([HAS_TEXT, SYNTHETIC_TEXT, SURPLUS, ROW_NUM])})\z"
    )
    return F.transform(
        headers, lambda name: F.regexp_replace(name, reserved_key_pattern, "_$0")
    )


def serialize_payload(fields: Column, metadata: Mapping[str, Column]) -> Column:
    """Serialize the non-null ``metadata`` entries and all of ``fields`` (a map or struct) as one flat JSON object.

    Both must have at least one entry.
    """
    meta_json = F.to_json(
        F.struct(*[col.alias(key) for key, col in metadata.items()]),
        {"ignoreNullFields": "true"},
    )
    fields_json = F.to_json(fields, {"ignoreNullFields": "false"})
    return F.concat(
        F.regexp_replace(meta_json, r"\}\z", ","),
        F.substr(fields_json.cast("binary"), F.lit(2)).cast("string"),
    )
