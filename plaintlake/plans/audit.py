"""Load auditing. A load's rows are committed only once its audit row is marked successful, which happens last."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.times import utc_now
from plaintlake.schemas import AUDIT, ERROR, STARTED, SUCCESS
from plaintlake.session import session_settings
from plaintlake.sources.filesystem import SMALL_FILE_SETTINGS
from plaintlake.sources.lake import Lake

ABANDONED = "abandoned"


class LoadRun:
    """Track a run's loads, one per row of ``sources`` (``source_path``, ``checksum``, optionally ``error``).

    ``open`` records each load as started, or as failed if it already has an error. ``close`` records the final
    status. As a context manager, it marks all loads as failed on an exception. ``now`` overrides the current time.
    """

    def __init__(
        self, lake: Lake, sources: DataFrame, now: datetime | None = None
    ) -> None:
        self._audit = lake.audit
        self._sources = sources
        self._fixed_clock = now
        self._run_id = uuid.uuid4().hex
        self._folders: list[str] = []
        self.started_at = now or utc_now()

    @property
    def load_id(self) -> Column:
        """The load UUID, derived from the run ID and ``source_path`` so it is stable on retry and needs no join."""
        digest = F.sha2(F.concat(F.lit(self._run_id), "source_path"), 256)
        return F.regexp_replace(
            digest, "^(.{4})(.{3})(.{3})(.{12}).*", f"{self._run_id[:8]}-$1-4$2-8$3-$4"
        )

    @property
    def loads(self) -> DataFrame:
        """The currently stored audit rows for this run."""
        return self._audit.read(self._folders)

    def open(self) -> LoadRun:
        source_cols = self._sources.columns
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in AUDIT.types.items()
            if name not in source_cols
        }
        has_error = F.col("error").isNotNull()
        initial_values = {
            "load_id": self.load_id,
            "started_at": F.lit(self.started_at),
            "finished_at": F.when(has_error, F.lit(self.started_at)),
            "status": F.when(has_error, ERROR).otherwise(STARTED),
        }
        with session_settings(self._audit.spark, SMALL_FILE_SETTINGS):
            self._folders = self._audit.append(
                self._sources.withColumns(missing_cols).withColumns(initial_values)
            )
        return self

    def close(self, loads: DataFrame) -> DataFrame:
        """Write ``loads`` (this run's audit rows with counts and errors populated) and return the stored rows."""
        succeeded = F.isnull("error")
        final_values = {
            "status": F.when(succeeded, SUCCESS).otherwise(ERROR),
            "finished_at": F.lit(max(self._fixed_clock or utc_now(), self.started_at)),
            "rowcount_in": F.when(succeeded, F.col("rowcount_in")),
            "rowcount_bronze": F.when(succeeded, F.col("rowcount_bronze")),
        }
        self._folders = self._audit.rewrite(
            self._folders, loads.withColumns(final_values)
        )
        return self.loads

    def __enter__(self) -> LoadRun:
        return self.open()

    def __exit__(self, kind, exc_value, traceback) -> None:
        if isinstance(exc_value, Exception):
            message = f"{kind.__name__}: {exc_value}".splitlines()[0]
            self.close(
                self.loads.withColumn("error", F.coalesce("error", F.lit(message)))
            )


def update_loads(lake: Lake, changes: DataFrame, values: Mapping[str, Column]) -> None:
    """Update the audit rows of the loads in ``changes`` with ``values``, which may reference its other columns."""
    folders = lake.audit.folders_holding(changes.select("load_id"))
    if folders:
        joined = lake.audit.read(folders).join(
            changes.withColumn("_changed", F.lit(True)), "load_id", "left"
        )
        updates = {
            name: F.when(F.col("_changed"), value).otherwise(F.col(name))
            for name, value in values.items()
        }
        lake.audit.rewrite(folders, joined.withColumns(updates))


def abandon_loads(lake: Lake, loads: DataFrame, now: datetime) -> None:
    """Mark any of ``loads`` still in the started state as failed, so their rows are never committed."""
    unfinished = loads.filter(F.col("status") == STARTED).select("load_id")
    update_loads(
        lake,
        unfinished,
        {"status": F.lit(ERROR), "error": F.lit(ABANDONED), "finished_at": F.lit(now)},
    )
