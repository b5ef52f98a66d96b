"""Content hash keys for the silver tables. Stored rows are matched on these keys, so they must stay byte-identical."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaintlake.functions.times import format_utc_timestamp


def _content_hash(*columns: Column | str) -> Column:
    return F.sha2(F.array_join(F.array(*columns), "|", null_replacement=""), 256)


def textual_key(company: Column) -> Column:
    """Build the key for a bronze row with a narrative. Editing the narrative changes the key."""
    return _content_hash(
        "text", format_utc_timestamp("created_at"), "user_id", "feedback_id", company
    )


def nontextual_key(company: Column, product: Column) -> Column:
    """Build the key for a bronze row without a narrative."""
    return _content_hash(
        format_utc_timestamp("created_at"), "user_id", "feedback_id", company, product
    )
