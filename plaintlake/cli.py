"""Run data lake jobs from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.operators import gold, load_checks, profiling
from plaintlake.plans import chains, ingest, maintenance, promote, publish
from plaintlake.plans.index import ChunkIndex
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import HashingEncoder, OnnxSentenceEncoder
from plaintlake.retrieval.search import build_context_passages
from plaintlake.schemas import TEXTUAL
from plaintlake.session import build_session
from plaintlake.sources.archive import file_name
from plaintlake.sources.csv_files import CsvFiles
from plaintlake.sources.json_lines import export_json
from plaintlake.sources.lake import Lake
from plaintlake.sources.typed_tables import TypedTables
from plaintlake.streaming.loading import inbox_to_index, index_silver, watch_inbox
from plaintlake.streaming.promotion import StreamingPromotion
from plaintlake.streaming.runner import Schedule

Options = argparse.Namespace


def preview(lake: Lake, options: Options) -> DataFrame:
    """Show the first records of each file as typed JSON."""
    records = CsvFiles(lake.spark, options.source, missing_ok=True).named_records()
    preview_df = profiling.preview_as_json(records).select(
        file_name(), "row_num", "record_json"
    )
    return preview_df.orderBy("file_name", "row_num")


def load(lake: Lake, options: Options) -> DataFrame:
    """Ingest files that have not yet been loaded successfully, applying a column contract."""
    return _summarize_load_status(
        ingest.resume_ingestion(lake, options.source, _load_contract(options))
    )


def load_bulk(lake: Lake, options: Options) -> DataFrame:
    """Load each file atomically through staging, mapping columns by position."""
    return _summarize_load_status(ingest.load_bulk(lake, options.source))


def watch(lake: Lake, options: Options) -> DataFrame:
    """Load files as they arrive in a directory, optionally promoting them to silver and indexing them."""
    schedule = Schedule(f"{lake.root}/_streams/watch-{options.name}", options.every)
    if options.index:
        inbox_to_index(
            ChunkIndex.as_stored(lake),
            options.source,
            _load_contract(options),
            schedule,
        ).awaitTermination()
    else:
        watch_inbox(
            lake, options.source, _load_contract(options), schedule
        ).awaitTermination()
    return _summarize_load_status(lake.audit.read())


def load_typed(lake: Lake, options: Options) -> DataFrame:
    """Load files with inferred column types, then show one file's records or every file's schema."""
    typed_tables = TypedTables(lake)
    typed_tables.load(options.source)
    if options.show:
        return typed_tables.read_file(options.show)
    return typed_tables.values().groupBy(file_name(), "header", "column_type").count()


def promote_loads(lake: Lake, options: Options) -> DataFrame:
    """Merge the latest successful load, a specific load or all pending loads into silver."""
    if options.backlog:
        return promote.promote_backlog(lake, skip_promoted=True)
    return promote.promote_load(lake, options.load_id)


def follow(lake: Lake, options: Options) -> DataFrame:
    """Merge rows into silver as they land in bronze."""
    schedule = Schedule(f"{lake.root}/_streams/promotion", options.every)
    StreamingPromotion(lake).start(
        lake.bronze.stream_appends(), schedule
    ).awaitTermination()
    return status(lake, options)


def run(lake: Lake, options: Options) -> DataFrame:
    """Load, promote and publish, then show the latest daily product counts."""
    return gold.latest_counts(
        chains.files_to_gold(lake, options.source, _load_contract(options))
    )


def update(lake: Lake, options: Options) -> DataFrame:
    """Load new content, promote pending loads, and refresh the stored counts and the index."""
    return chains.update_store(lake, options.source, _load_contract(options))


def index(lake: Lake, options: Options) -> DataFrame:
    """Add new silver narratives to the search index, once or continuously."""
    chunk_index = ChunkIndex.as_stored(lake)
    chunk_index.extend()
    if options.every:
        index_silver(
            chunk_index, Schedule(f"{lake.root}/_streams/index", options.every)
        ).awaitTermination()
    return load_checks.table_counts({"chunk_index": chunk_index.read()})


def reindex(lake: Lake, options: Options) -> DataFrame:
    """Rebuild the search index with the given encoder and chunking settings. Defaults to the hashing encoder."""
    encoder = (
        OnnxSentenceEncoder.open(lake.spark, options.model)
        if options.model
        else HashingEncoder(options.width)
    )
    chunk_index = ChunkIndex(
        lake, encoder, Chunking(options.chunk_size, options.overlap), options.batch_size
    )
    (chunk_index.with_learned_encoder() if options.learn else chunk_index).rebuild()
    return load_checks.table_counts({"chunk_index": chunk_index.read()})


def search(lake: Lake, options: Options) -> DataFrame:
    """Show the most relevant passages for each question."""
    rows = [
        (request_id, text, options.company, options.product)
        for request_id, text in enumerate(options.questions, 1)
    ]
    requests = lake.spark.createDataFrame(
        rows, "request_id bigint, query_text string, company string, product string"
    )
    chunk_index = ChunkIndex.as_stored(lake)
    hits = chunk_index.search(requests, options.hits, use_filters=True)
    passages = build_context_passages(
        hits, lake.silver[TEXTUAL].read(), chunk_index.chunking
    )
    results_df = passages.select("request_id", "best_score", "feedback_id", "passage")
    return results_df.orderBy("request_id", F.desc("best_score"))


def sql(lake: Lake, options: Options) -> DataFrame:
    """Run a SQL query over the lake tables and the gold views."""
    lake.create()
    publish.publish_views(lake)
    return lake.spark.sql(options.query)


def status(lake: Lake, options: Options) -> DataFrame:
    """Count the rows of every table."""
    tables = {
        f"{layer}.{name}": table.read() for (layer, name), table in lake.tables.items()
    }
    return load_checks.table_counts({**tables, "chunk_index": lake.chunk_index.read()})


def replay(lake: Lake, options: Options) -> DataFrame:
    """Revalidate quarantined records and move the valid ones to bronze."""
    return (
        maintenance.replay_rejects(lake, _load_contract(options))
        .groupBy("recovered", "reason")
        .count()
    )


def tidy(lake: Lake, options: Options) -> DataFrame:
    """Drop rows from failed loads, compact the tables, and list the paths that can now be deleted."""
    maintenance.clean_up_failed_loads(lake)
    tables = [*lake.tables.values(), lake.chunk_index]
    for table in tables:
        maintenance.compact(table)
    return lake.spark.createDataFrame(
        [(path,) for table in tables for path in table.superseded()], "path string"
    )


def _summarize_load_status(loads: DataFrame) -> DataFrame:
    counts = [
        F.sum(f"rowcount_{stage}").alias(f"rows_{stage}") for stage in ("in", "bronze")
    ]
    return loads.groupBy("status").agg(
        F.count("*").alias("files"), *counts, F.min("error").alias("example_error")
    )


def _load_contract(options: Options) -> ColumnContract:
    is_file = options.contract.endswith((".yml", ".yaml"))
    return (
        ColumnContract.from_file(options.contract)
        if is_file
        else ColumnContract.bundled(options.contract)
    )


def build_parser() -> argparse.ArgumentParser:
    source_args, contract_args, trigger_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source_args.add_argument("source", help="a CSV file, a folder or a glob")
    contract_args.add_argument(
        "--contract",
        default="strict",
        help="strict, lenient, mixed_layouts or a .yml file",
    )
    trigger_args.add_argument(
        "--every",
        help="such as '1 minute'; without it, stop when the input is worked through",
    )

    parser = argparse.ArgumentParser(prog="plaintlake", description=__doc__)
    parser.add_argument("--root", required=True, help="the storage root of the lake")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--json", metavar="FOLDER", help="export the whole result as JSON lines instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=list(parents)
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("preview", preview, source_args)
    add_command("load", load, source_args, contract_args)
    add_command("load-bulk", load_bulk, source_args)
    add_command("load-typed", load_typed, source_args).add_argument(
        "--show", metavar="FILE", help="the name of one file"
    )
    watch_parser = add_command("watch", watch, source_args, contract_args, trigger_args)
    watch_parser.add_argument(
        "--name",
        default="inbox",
        help="keeps the progress of several watched folders apart",
    )
    watch_parser.add_argument(
        "--index", action="store_true", help="also promote and index each batch"
    )
    promote_group = add_command("promote", promote_loads).add_mutually_exclusive_group()
    promote_group.add_argument("--load-id")
    promote_group.add_argument("--backlog", action="store_true")
    add_command("follow", follow, trigger_args)
    add_command("run", run, source_args, contract_args)
    add_command("update", update, source_args, contract_args)
    add_command("index", index, trigger_args)
    reindex_parser = add_command("reindex", reindex)
    encoder_group = reindex_parser.add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--model", help="the shared folder of an ONNX sentence model"
    )
    encoder_group.add_argument(
        "--learn", action="store_true", help="train an encoder on the narratives"
    )
    reindex_parser.add_argument(
        "--width", type=int, default=HashingEncoder.width, help="of the hashed vectors"
    )
    reindex_parser.add_argument("--chunk-size", type=int, default=Chunking.size)
    reindex_parser.add_argument("--overlap", type=int, default=Chunking.overlap)
    reindex_parser.add_argument("--batch-size", type=int, default=ChunkIndex.batch_size)
    search_parser = add_command("search", search)
    search_parser.add_argument("questions", nargs="+")
    search_parser.add_argument("--hits", type=int, default=10)
    search_parser.add_argument("--company")
    search_parser.add_argument("--product")
    add_command("sql", sql).add_argument("query")
    add_command("status", status)
    add_command("replay", replay, contract_args)
    add_command("tidy", tidy)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    result = options.job(
        Lake(SparkSession.getActiveSession() or build_session(), options.root), options
    )
    if options.json:
        print(export_json(result, options.json))
    else:
        result.show(options.rows, truncate=False)
