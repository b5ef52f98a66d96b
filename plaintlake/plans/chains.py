"""End-to-end pipelines from an input folder to reports or search results.

Each stage determines its pending work from the stored tables, so a pipeline can be rerun after a
failure at any point, or after new files arrive.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.functions.times import utc_now
from plaintlake.operators.silver import successful_loads
from plaintlake.plans import ingest, promote, publish
from plaintlake.plans.audit import abandon_loads
from plaintlake.plans.index import ChunkIndex
from plaintlake.session import materialize, run_concurrently
from plaintlake.sources.lake import Lake


def files_to_silver(
    lake: Lake,
    source: ingest.Source,
    contract: ColumnContract,
    arrivals: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest files not yet loaded, then promote pending loads to silver in arrival order."""
    files = ingest.open_source(lake, source)
    ingest.resume_ingestion(lake, files, contract, now)
    pending = successful_loads(lake.audit.read(), skip_promoted=True)
    load_order = ingest.with_arrival_order(files.describe(), arrivals).selectExpr(
        "source_path", "arrival AS turn"
    )
    seen_at = F.lit(now or utc_now()).alias("seen_at")
    loads = materialize(
        pending.join(load_order, "source_path").select("load_id", "turn", seen_at)
    )
    return promote.promote(lake, loads, promote.read_pruned_bronze(lake, loads))


def files_to_gold(
    lake: Lake,
    source: ingest.Source,
    contract: ColumnContract,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Create the layers, run ``files_to_silver``, publish gold, and return its daily product counts."""
    lake.create()
    files_to_silver(lake, source, contract, arrivals)
    publish.publish_views(lake)
    return publish.read_view(lake, "daily_product_counts")


def files_to_search(
    index: ChunkIndex,
    source: ingest.Source,
    contract: ColumnContract,
    requests: DataFrame,
    k: int = 10,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Run ``files_to_silver``, update the index, and return the top ``k`` chunks for each text request."""
    files_to_silver(index.lake, source, contract, arrivals)
    index.extend()
    return index.search(requests, k)


def update_store(
    lake: Lake,
    source: ingest.Source,
    contract: ColumnContract,
    arrivals: DataFrame | None = None,
    skip_promoted: bool = True,
) -> DataFrame:
    """Ingest new content, promote it to silver, and refresh the stored counts and the search index.

    Loads from other sources are promoted first, by start time, followed by those from ``source`` in arrival order.
    If ``skip_promoted`` is false, the audit's silver counts are ignored and every successful load is merged.
    Returns the promotion report, which includes rejected loads.
    """
    files = ingest.open_source(lake, source)
    abandon_loads(
        lake,
        lake.audit.read().join(files.paths(), "source_path", "left_semi"),
        utc_now(),
    )
    file_arrivals = ingest.load_new_files(lake, files, contract, arrivals).select(
        "source_path", "arrival"
    )
    pending = successful_loads(lake.audit.read(), skip_promoted)
    sort_key = F.struct("arrival", "started_at").alias("turn")
    seen_at = F.col("started_at").alias("seen_at")
    loads = materialize(
        pending.join(file_arrivals, "source_path", "left").select(
            "load_id", sort_key, seen_at
        )
    )
    report = promote.promote(lake, loads, promote.read_pruned_bronze(lake, loads))
    run_concurrently(
        lake.spark,
        call,
        [partial(publish.catch_up_counts, lake), ChunkIndex.as_stored(lake).extend],
    )
    return report
