"""Data lake layers and tables under a single storage root."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.functions.times import utc_year_month
from plaintlake.sources import catalog, filesystem
from plaintlake.sources.table import Partitioning, Table

LAYERS = ("util", "bronze", "silver", "gold")
LOAD_BUCKETS = 16

# Snapshot metadata key: the months in which a silver table contains externally generated keys.
FOREIGN_MONTHS = "foreign_months"
# Snapshot metadata key: the last silver table version that updated existing values used by the counts or the index.
REVISED_AT = "revised_at"


def load_bucket() -> Column:
    """Return the bronze partition value. Load IDs from one run share a prefix, so they share a partition."""
    return F.pmod(F.xxhash64(F.substring("load_id", 1, 8)), F.lit(LOAD_BUCKETS))


def created_month() -> Column:
    """Return the silver partition value. Content keys include ``created_at``, so a key never changes partition."""
    return utc_year_month("created_at")


class Lake:
    """Registry of the tables under ``root``. ``prefix`` prevents namespace collisions between lakes."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                "a namespace prefix may hold only letters, digits and underscores"
            )
        self.spark = spark
        self.root = filesystem.qualify(spark, str(root))
        self.prefix = prefix
        self.tables: dict[tuple[str, str], Table] = {}
        by_load = Partitioning("load_bucket", load_bucket, shuffle=False)
        by_month = Partitioning("month", created_month, sort_by=("created_at",))
        self.audit = self._declare("util", "load_audit", schemas.AUDIT)
        self.staging = self._declare(
            "bronze",
            "staged_complaints",
            schemas.STAGING,
            hidden=schemas.STAGING_LINEAGE,
        )
        self.bronze = self._declare(
            "bronze", "bronze_feedback", schemas.BRONZE, by_load, schemas.REJECT_ID
        )
        self.rejects = self._declare(
            "bronze", "bronze_rejects", schemas.REJECTS, hidden=schemas.REJECT_ID
        )
        self.silver = {
            kind: self._declare(
                "silver", f"feedback_{kind}", schema, by_month, schemas.SILVER_ORIGINS
            )
            for kind, schema in schemas.SILVER.items()
        }
        self.stored_counts = Table(
            spark,
            f"{self.root}/gold/stored_daily_product_counts",
            schemas.STORED_COUNTS,
        )
        self.chunk_index = self.artifact("chunk_index", schemas.CHUNK_INDEX)

    def _declare(
        self,
        layer: str,
        name: str,
        schema: schemas.Schema,
        partitioning: Partitioning | None = None,
        hidden: dict[str, str] | None = None,
    ) -> Table:
        path = f"{self.root}/{layer}/{name}"
        self.tables[layer, name] = Table(
            self.spark, path, schema, partitioning, self.name(layer, name), hidden or {}
        )
        return self.tables[layer, name]

    def name(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{layer}.{table}"

    def artifact(
        self,
        name: str,
        schema: schemas.Schema,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a table for derived data, such as vectors or a model, stored outside the four layers."""
        return Table(self.spark, f"{self.root}/artifacts/{name}", schema, partitioning)

    def create_namespace(self, layer: str) -> None:
        # Use a separate location for the namespace so that dropping it can't delete table data.
        catalog.create_namespace(
            self.spark, f"{self.prefix}{layer}", f"{self.root}/_catalog/{layer}"
        )

    def create(self) -> None:
        """Create the namespaces and their tables if they don't already exist."""
        for layer in LAYERS:
            self.create_namespace(layer)
        for table in self.tables.values():
            table.create()
