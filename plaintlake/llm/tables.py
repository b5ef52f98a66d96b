"""Shared Spark helpers: materialization, row keys, array aggregation and stratified sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.llm.batches import sanitize_text
from plaintlake.operators.skew import repartition_to_cores
from plaintlake.session import (
    create_scratch_folder,
    session_settings,
    limit_arrow_batch_size,
    working_folder,
)

Store = Callable[[DataFrame], DataFrame]

ROW_KEY = ["id_key", "text_key"]

# Shuffle files are no longer needed once a result has been materialized to the shared folder.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes, so the writer must check its buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SEGMENT_VALUES = 1 << 15
_FAN_IN = 128


def prepare_docs(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores, and cap the session's Arrow batch size unless already configured."""
    return repartition_to_cores(limit_arrow_batch_size(docs))


def materialize_shared(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared folder, where they survive executor loss until the application ends."""
    return _materialize_parquet(
        rows, create_scratch_folder(rows.sparkSession, "corpus")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize_shared`` whose tables are deleted when the context exits."""
    with working_folder(spark, "corpus") as folder:
        yield lambda rows: _materialize_parquet(rows, folder)


def _materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def row_key(docs: DataFrame) -> list[Column]:
    """Build a composite key (id, text hash) that tolerates null or non-unique ids. Only duplicate rows share a key."""
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))
    return [
        doc_id.alias("id_key"),
        F.xxhash64(sanitize_text(docs["text"])).alias("text_key"),
    ]


def row_key_join_condition(docs: DataFrame, keyed_df: DataFrame) -> list[Column]:
    """Build the condition for joining ``docs`` to ``keyed_df`` on the row key, regardless of their other columns."""
    return [key_col == keyed_df[name] for key_col, name in zip(row_key(docs), ROW_KEY)]


def aggregate_arrays(
    rows: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows. ``add_batch`` adds a batch to the task's accumulator in place.

    Partial sums are tree-reduced per segment, so no task receives more than ``_FAN_IN`` segments at once and
    only the final array is collected to the driver.
    """
    schema = "segment int, task int, values binary"

    def serialize_segment(
        segment: int, task_id: int, values: np.ndarray
    ) -> dict[str, pa.Array]:
        key_cols = {
            "segment": pa.array([segment], pa.int32()),
            "task": pa.array([task_id], pa.int32()),
        }
        return {**key_cols, "values": pa.array([values.tobytes()])}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(acc, batch)
        for segment in range(0, acc.size, _SEGMENT_VALUES):
            if (values := acc.ravel()[segment : segment + _SEGMENT_VALUES]).any():
                yield pa.record_batch(serialize_segment(segment, 0, values))

    def merge_partials(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        values = sum(
            np.frombuffer(blob.as_buffer(), dtype)
            for blob in partials.sort_by("task")["values"]
        )
        return pa.table(serialize_segment(key[0].as_py(), key[1].as_py(), values))

    partials = rows.mapInArrow(sum_partition, schema).withColumn(
        "task", F.spark_partition_id()
    )
    num_tasks = rows.rdd.getNumPartitions()
    while num_tasks > 1:
        partials = partials.groupBy(
            "segment", F.floor(F.col("task") / _FAN_IN)
        ).applyInArrow(merge_partials, schema)
        num_tasks = -(-num_tasks // _FAN_IN)
    total = np.zeros(shape, dtype)
    for segment, _, values in partials.collect():
        total.ravel()[segment : segment + _SEGMENT_VALUES] += np.frombuffer(
            values, dtype
        )
    return total


def stratified_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Sample up to ``rows_per_label`` documents for each of the labels 0 and 1, by a hash of their ids.

    ``labels`` has the columns ``doc_id`` and ``label``. Null and other labels are ignored, and an id with both
    labels counts as 1. Documents that share an id are deduplicated to the lexicographically smallest text.

    Returns the sample (``draw``, ``label``, ``text``) and a per-label prior correction. Add it to the logits of a
    model trained on the sample to restore the true label distribution.
    """
    docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    valid = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    matched = materialize_shared(matched.withColumn("draw", F.xxhash64("doc_id")))
    counts = dict(matched.groupBy("label").count().collect())
    neg_df, pos_df = (
        matched.filter(F.col("label") == label).orderBy("draw").limit(rows_per_label)
        for label in (0, 1)
    )
    sampled_docs = docs.join(F.broadcast(neg_df.union(pos_df)), "doc_id")
    sample = sampled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))
    return sample, np.log(
        [max(1, counts.get(label, 0) / rows_per_label) for label in (0, 1)]
    )
