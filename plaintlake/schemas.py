"""Schemas and integrity constraints of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXTUAL, NONTEXTUAL = "textual", "nontextual"
KINDS = (TEXTUAL, NONTEXTUAL)
STARTED = "started"
SUCCESS = "success"
ERROR = "error"

# The columns of a complaint export, in file order.
STAGING_COLUMNS = (
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "consumer_complaint_narrative",
    "company_public_response",
    "company",
    "state",
    "zip_code",
    "tags",
    "consumer_consent_provided",
    "submitted_via",
    "date_sent_to_company",
    "company_response_to_consumer",
    "timely_response",
    "consumer_disputed",
    "complaint_id",
)


@dataclass(frozen=True)
class Schema:
    """Ordered column types, plus the constraints that Parquet can't enforce by itself.

    ``bulky`` lists the constrained columns that are too large to read together with the key.
    """

    types: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    bulky: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


AUDIT = Schema(
    {
        "load_id": "string",
        "source_path": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "rowcount_in": "bigint",
        "rowcount_bronze": "bigint",
        "rowcount_silver": "bigint",
        "checksum": "string",
        "status": "string",
        "error": "string",
    },
    not_null=("load_id", "source_path", "started_at", "status"),
    key=("load_id",),
    allowed={"status": (STARTED, SUCCESS, ERROR)},
)

STAGING = Schema(dict.fromkeys(STAGING_COLUMNS, "string"))

# Lineage columns stored with each staged row to trace it to its source file. Only draft rows have defects.
STAGING_LINEAGE = {"source_path": "string", "row_num": "bigint", "defect": "string"}

BRONZE = Schema(
    {
        "load_id": "string",
        "row_num": "bigint",
        "source_file": "string",
        "ingested_at": "timestamp",
        "payload": "string",
        "feedback_id": "string",
        "created_at": "timestamp",
        "user_id": "string",
        "channel": "string",
        "rating": "double",
        "text": "string",
    },
    not_null=("load_id", "row_num", "source_file", "ingested_at", "payload"),
    key=("load_id", "row_num"),
    bulky=("payload",),
)

REJECTS = Schema(
    {
        "load_id": "string",
        "raw_record": "string",
        "reason": "string",
        "rejected_at": "timestamp",
    },
    not_null=("load_id", "raw_record", "reason", "rejected_at"),
)

# Stored with a rejected record, and with the bronze row created when that record is replayed.
REJECT_ID = {"reject_id": "string"}

SILVER = {
    TEXTUAL: Schema(
        {
            "feedback_key": "string",
            "feedback_id": "string",
            "created_at": "timestamp",
            "user_id": "string",
            "channel": "string",
            "rating": "double",
            "text": "string",
            "company": "string",
            "product": "string",
            "issue": "string",
            "first_seen_at": "timestamp",
            "last_seen_at": "timestamp",
            "load_id": "string",
        },
        not_null=(
            "feedback_key",
            "created_at",
            "text",
            "first_seen_at",
            "last_seen_at",
            "load_id",
        ),
        key=("feedback_key",),
        bulky=("text",),
    ),
    NONTEXTUAL: Schema(
        {
            "feedback_key": "string",
            "feedback_id": "string",
            "created_at": "timestamp",
            "user_id": "string",
            "channel": "string",
            "company": "string",
            "product": "string",
            "issue": "string",
            "synthetic_summary": "string",
            "first_seen_at": "timestamp",
            "last_seen_at": "timestamp",
            "load_id": "string",
        },
        not_null=(
            "feedback_key",
            "created_at",
            "first_seen_at",
            "last_seen_at",
            "load_id",
        ),
        key=("feedback_key",),
    ),
}

# Lineage column added to silver by the streaming promotion: the bronze records that a row's values came from.
SILVER_ORIGINS = {
    "origins": "array<struct<ingested_at:timestamp,load_id:string,row_num:bigint>>"
}

STORED_COUNTS = Schema(
    {
        "day": "timestamp",
        "product": "string",
        "count_before": "bigint",
        "added_count": "bigint",
        "feedback_count": "bigint",
    }
)

CHUNK_METADATA = Schema(
    {
        "doc_id": "string",
        "chunk_id": "bigint",
        "chunk_chars": "bigint",
        "feedback_id": "string",
        "created_at": "timestamp",
        "company": "string",
        "product": "string",
        "issue": "string",
    }
)

CHUNK_INDEX = Schema(
    {**CHUNK_METADATA.types, "vector_id": "bigint", "embedding": "array<float>"}
)
