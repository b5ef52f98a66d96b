"""DataFrame operations on an ``embedding`` column: normalization, pooling, sampling and aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaintlake.functions.matrices import (
    from_matrix,
    slice_batches,
    normalize_nonzero_rows,
    row_norms,
    find_run_starts,
    to_matrix,
    unit_rows,
)
from plaintlake.retrieval.chunking import Chunking
from plaintlake.schemas import Schema
from plaintlake.session import limit_arrow_batch_size

UNIT_VECTORS = Schema(
    {
        "doc_id": "string",
        "chunk_id": "bigint",
        "norm": "double",
        "embedding": "array<float>",
    }
)
MATRIX = Schema({"row_no": "bigint", "vector": "array<double>"})

_SEGMENT_SIZE = 2048


def matrix_to_rows(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a model's matrix to a small DataFrame for storage."""
    return spark.createDataFrame(
        pa.table(
            [np.arange(len(matrix)), from_matrix(matrix, np.float64)], MATRIX.columns
        )
    )


def matrix_from_rows(rows: DataFrame) -> np.ndarray:
    return to_matrix(rows.toArrow().sort_by("row_no")["vector"])


def map_vectors(
    vectors: DataFrame,
    map_fn: Callable[[np.ndarray], list],
    added_ddl: str,
    skip_zero: bool = False,
    keep: bool = False,
) -> DataFrame:
    """Replace ``embedding`` with the columns in ``added_ddl``, computed by ``map_fn`` from each batch of unit vectors.

    ``skip_zero`` drops the rows with an all-zero vector, and ``keep`` retains the ``embedding`` column.
    """
    passthrough_df = vectors if keep else vectors.drop("embedding")
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(added_ddl)])
    output_columns = schema.names
    passthrough_columns = passthrough_df.columns

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            unit_vectors = unit_rows(to_matrix(batch["embedding"]))
            passthrough_batch = batch.select(passthrough_columns)
            if skip_zero:
                is_nonzero = unit_vectors.any(axis=1)
                unit_vectors = unit_vectors[is_nonzero]
                passthrough_batch = passthrough_batch.filter(is_nonzero)
            if len(unit_vectors):
                yield pa.record_batch(
                    [*passthrough_batch.columns, *map_fn(unit_vectors)], output_columns
                )

    return limit_arrow_batch_size(vectors).mapInArrow(map_batches, schema)


def normalize(vectors: DataFrame) -> DataFrame:
    """L2-normalize chunk vectors so that inner product equals cosine similarity, and record the original ``norm``."""

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = to_matrix(batch["embedding"])
            arrays = [
                batch["doc_id"],
                batch["chunk_id"],
                row_norms(matrix),
                from_matrix(unit_rows(matrix)),
            ]
            yield pa.record_batch(arrays, UNIT_VECTORS.columns)

    return (
        limit_arrow_batch_size(vectors)
        .select("doc_id", "chunk_id", "embedding")
        .mapInArrow(normalize_batches, UNIT_VECTORS.ddl)
    )


def pool_documents(vectors: DataFrame) -> DataFrame:
    """Return the ``chunk_count`` and the normalized sum of unit vectors, as doubles, for each ``doc_id``.

    Map-side partial aggregation shuffles one row per document per task, and both stages hold only one
    batch in memory at a time.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_consecutive_doc_rows(batches, before=unit_rows, after=np.asarray)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_consecutive_doc_rows(batches, before=np.asarray, after=unit_rows)

    schema = "doc_id string, chunk_count bigint, embedding array<double>"
    chunks = vectors.sortWithinPartitions("doc_id", "chunk_id").selectExpr(
        "doc_id", "1L AS chunk_count", "embedding"
    )
    partial_sums = limit_arrow_batch_size(chunks).mapInArrow(
        compute_partial_sums, schema
    )
    return (
        partial_sums.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(merge_partial_sums, schema)
    )


def _sum_consecutive_doc_rows(
    batches: Iterator[pa.RecordBatch], before: Callable, after: Callable
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows with the same ``doc_id``. The last sum of each batch carries over to the next batch."""

    def build_output_batch(
        doc_ids: pa.Array, counts: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        embeddings = from_matrix(after(sums), np.float64)
        return pa.record_batch(
            {"doc_id": doc_ids, "chunk_count": counts, "embedding": embeddings}
        )

    carryover = None
    for batch in slice_batches(batches):
        doc_ids, counts, sums = (
            batch["doc_id"],
            batch["chunk_count"].to_numpy(),
            before(to_matrix(batch["embedding"])),
        )
        if carryover:
            doc_ids, counts, sums = (
                pa.concat_arrays([carryover[0], doc_ids]),
                np.r_[carryover[1], counts],
                np.r_[carryover[2], sums],
            )
        doc_starts = find_run_starts(doc_ids)
        totals = (
            doc_ids.take(doc_starts),
            np.add.reduceat(counts, doc_starts),
            np.add.reduceat(sums, doc_starts),
        )
        carryover = [column[-1:] for column in totals]
        yield build_output_batch(*[column[:-1] for column in totals])
    if carryover:
        yield build_output_batch(*carryover)


def _is_nonzero_vector() -> Column:
    return F.exists("embedding", lambda value: value != 0)


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(_is_nonzero_vector())


def sample_unit_vectors(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` distinct unit vectors to initialize a model, or all of them if there are no more.

    Sampling is by vector hash, so duplicates don't bias the sample and the result is independent of partitioning.
    """
    hashed_df = drop_zero_vectors(vectors).select(
        F.xxhash64("embedding").alias("draw"), "embedding"
    )
    distinct_count = hashed_df.agg(F.approx_count_distinct("draw")).first()[0]
    fraction = (1.25 * sample_size + 64) / max(distinct_count, 1)
    sampled_df = hashed_df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    ).dropDuplicates(["draw"])
    unit_vectors = normalize_nonzero_rows(
        sampled_df.orderBy("draw").limit(sample_size).toArrow()["embedding"]
    )
    index_by_vector = {
        row.tobytes(): index
        for index, row in enumerate(unit_vectors.astype(np.float32) + 0)
    }
    return unit_vectors[list(index_by_vector.values())]


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum ``batch_fn(batch)``, a fixed-size 1-D array, over all batches. Return None if ``rows`` is empty.

    Each task's partial sum is shuffled in segments, so the merge is distributed and only the total is collected.
    """

    def serialize_segments(segments: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if segments:
            yield pa.record_batch(
                {
                    "start": list(segments),
                    "values": [segment.tobytes() for segment in segments.values()],
                }
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in slice_batches(batches):
            total += batch_fn(batch)
        starts = range(0, len(total) if total.ndim else 0, _SEGMENT_SIZE)
        return serialize_segments(
            {start: total[start : start + _SEGMENT_SIZE] for start in starts}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] += np.frombuffer(values.as_buffer())
        return serialize_segments(totals)

    schema = "start bigint, values binary"
    partial_sums = limit_arrow_batch_size(rows).mapInArrow(compute_partial_sums, schema)
    merged = (
        partial_sums.repartition("start")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return (
        np.frombuffer(b"".join(merged.sort_by("start")["values"].to_pylist()))
        if merged.num_rows
        else None
    )


def coverage(
    textual_df: DataFrame, vectors: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Reconcile each document's expected chunks with its stored vectors, and report the status as ``verdict``."""
    # Empty text yields one row with a null chunk id, so that its document still counts as present in silver.
    chunk_count = chunking.count(F.col("text"))
    chunk_ids = F.when(chunk_count > 0, F.sequence(F.lit(0), chunk_count - 1))
    expected_df = textual_df.select(
        F.col("feedback_key").alias("doc_id"),
        F.explode_outer(chunk_ids).alias("chunk_id"),
    )
    expected_df = expected_df.withColumn("due", F.isnotnull("chunk_id"))
    stored_df = vectors.select(
        "doc_id", "chunk_id", (~_is_nonzero_vector()).alias("is_zero")
    )
    is_expected = F.col("due").eqNullSafe(True)
    is_stored = F.isnotnull("is_zero")
    missing_count = F.count_if(is_expected & ~is_stored)
    surplus_count = F.count_if(is_stored & ~is_expected)
    verdict = (
        F.when(F.count("due") == 0, "orphan")
        .when(missing_count + surplus_count == 0, "complete")
        .when(F.count_if(is_stored) == 0, "unindexed")
        .otherwise("stale")
    )
    return (
        expected_df.join(stored_df, ["doc_id", "chunk_id"], "full")
        .groupBy("doc_id")
        .agg(
            F.count_if(is_expected).alias("expected_chunks"),
            F.count_if(is_stored).alias("stored_chunks"),
            missing_count.alias("missing_chunks"),
            surplus_count.alias("surplus_chunks"),
            F.count_if("is_zero").alias("zero_vectors"),
            verdict.alias("verdict"),
        )
    )
