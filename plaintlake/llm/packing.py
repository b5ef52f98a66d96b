"""Pack documents into fixed-length training sequences, without splitting those that fit.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A lower bound from dual
feasible functions (Fekete and Schepers, 2001) then either certifies a partition's sequence count as optimal, or
shows an optimality gap. Partitions with gaps merge the pieces of their underfilled sequences and repack them.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.llm.batches import (
    sanitize_text,
    sizes_to_offsets,
    list_array,
    offsets_to_segment_ids,
    index_within_run,
    split_text_batches,
)
from plaintlake.llm.tables import materialize_shared
from plaintlake.llm.tokenizing import PUNCTUATION, BatchEncoder

# Number of partitions merged into one in each exchange (repacking round).
_POOLED = 4
_STAIRCASES = 20
# The split pattern of word-level BPE vocabularies, which drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PackingResult(NamedTuple):
    """``placements`` has the pieces with their ``sequence_id`` and ``offset``.

    ``certificates`` has a row per packed partition: ``exchange`` (0 for the initial packing), ``partition``, the
    number of ``sequences`` used, and a ``lower_bound`` on that number for any packing of the same pieces.
    """

    placements: DataFrame
    certificates: DataFrame


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split documents longer than ``capacity`` into pieces of that length.

    A piece has ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``, the ``ids_crc32`` of
    its ids as little-endian 32-bit integers, and optionally the ``ids``. A null or empty text yields only the EOS id.
    Every row is treated as a separate document regardless of its id, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = _encodes_words_independently(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(broadcast_tokenizer.value, by_word)
        for batch in split_text_batches(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<i4")
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            doc_index = offsets_to_segment_ids(
                sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
            )
            piece_index = index_within_run(doc_index)
            piece_offsets = np.append(
                doc_offsets[doc_index] + piece_index * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": pa.array(
                    map(zlib.crc32, np.split(ids, piece_offsets[1:-1])), pa.int64()
                ),
            }
            yield pa.record_batch(
                columns | ({"ids": list_array(piece_offsets, ids)} if with_ids else {})
            )

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).mapInArrow(tokenize_partition, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 32_768,
    exchanges: int = 2,
) -> PackingResult:
    """Assign every row of ``pieces``, whose ``length`` must be from 1 to ``capacity``, to a sequence.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are placed separately, equal lengths in input
    order, and empty input gives empty output. Other columns are preserved, but excluded from the packing shuffles.
    An exchange (repacking round) is kept only where it reduces the sequence count. A task holds about
    ``partition_pieces`` lengths, growing by at most a factor of four with each exchange.
    """
    indexed = materialize_shared(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("piece")
        )
    )
    num_partitions = max(1, -(-indexed.count() // partition_pieces))
    pending = indexed.select(
        F.pmod(F.xxhash64("item"), F.lit(num_partitions)).alias("partition"),
        "item",
        F.col("piece.length").cast("long").alias("length"),
        F.col("item").alias("sequence_id"),
    )
    finalized, certificates = [], []
    for exchange in range(exchanges + 1):
        packed = materialize_shared(_pack_partitions(pending, capacity))
        certificates.append(
            packed.select(
                F.lit(exchange).alias("exchange"),
                "partition",
                "sequences",
                "lower_bound",
            )
        )
        needs_repack = (F.col("sequences") > F.col("lower_bound")) & ~F.col("filled")
        if (
            exchange == exchanges
            or num_partitions == 1
            or packed.filter(needs_repack).isEmpty()
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        merged_partition = F.floor(F.col("partition") / _POOLED).alias("partition")
        pending = packed.filter(needs_repack).select(
            merged_partition, *pending.columns[1:]
        )
        num_partitions = -(-num_partitions // _POOLED)

    placements = _union(finalized).select(
        "item", F.struct("sequence_id", "offset").alias("place")
    )
    passthrough_cols = [
        F.col("piece")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return PackingResult(
        indexed.join(placements, "item").select(*passthrough_cols, "place.*"),
        _union(certificates).distinct(),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate the placed pieces' ``ids`` per sequence, and list the ``offsets`` at which the pieces begin."""
    grouped = placements.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p")
    )
    return grouped.select(
        "sequence_id",
        F.flatten("p.ids").alias("ids"),
        F.col("p.offset").alias("offsets"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in order, to the fullest bin that it fits. A bin's id is the index of its first item."""
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    assignments = []
    for item_index, length in enumerate(lengths.tolist()):
        free_space, bin_id = capacity, item_index
        if (best_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms lengths so that items that fit into a bin still do, so the transformed total
    also gives a bound. This tries the identity and staircase functions of up to ``_STAIRCASES`` steps, each after
    dropping the lengths below a threshold and rounding those within that threshold of the capacity up to it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    num_rounded_up = len(lengths) - sizes_to_offsets(counts)[capacity - thresholds + 1]
    dual_functions = [(sizes, capacity)]
    for num_steps in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        dual_functions.append(
            (
                np.where(remainder == 0, sizes * num_steps, step * capacity),
                capacity * num_steps,
            )
        )
    best_bound = 0
    for mapped_sizes, mapped_capacity in dual_functions:
        prefix_sums = sizes_to_offsets(mapped_sizes * counts)
        best_bound = max(
            best_bound,
            (
                num_rounded_up
                - (prefix_sums[thresholds] - prefix_sums[capacity - thresholds + 1])
                // mapped_capacity
            ).max(),
        )
    return int(best_bound)


def _pack_partitions(pending: DataFrame, capacity: int) -> DataFrame:
    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids, lengths, previous_sequence_ids = (
            items[name].to_numpy() for name in ("item", "length", "sequence_id")
        )
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        sequence_ids = min(
            previous_sequence_ids,
            item_ids[best_fit(lengths, capacity)],
            key=lambda ids: len(np.unique(ids)),
        )
        order = np.argsort(sequence_ids, kind="stable")
        item_ids = item_ids[order]
        lengths = lengths[order]
        sequence_ids = sequence_ids[order]
        sequence_starts, sequence_index = np.unique(
            sequence_ids, return_index=True, return_inverse=True
        )[1:]
        offsets = sizes_to_offsets(lengths)
        return pa.table(
            {
                "partition": items["partition"],
                "item": item_ids,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets[:-1] - offsets[sequence_starts][sequence_index],
                "filled": np.add.reduceat(lengths, sequence_starts)[sequence_index]
                == capacity,
                "sequences": np.full(len(item_ids), len(sequence_starts)),
                "lower_bound": np.full(len(item_ids), lower_bound(lengths, capacity)),
            }
        )

    placement_schema = "partition long, item long, length long, sequence_id long, offset long, filled boolean"
    return pending.groupBy("partition").applyInArrow(
        pack_partition, f"{placement_schema}, sequences long, lower_bound long"
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    first, *rest = dfs
    return first.union(_union(rest)) if rest else first


def _encodes_words_independently(config: dict) -> bool:
    """Check whether the tokenizer is a word-level type known to encode each word independently of its context."""
    normalizers = (config["normalizer"] or {"normalizers": []}).get(
        "normalizers", [config["normalizer"]]
    )
    split_step, *other_steps = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
        {}
    ]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace
            for step in normalizers
        )
        and split_step
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            set(token["content"].encode()) & set(PUNCTUATION + b" \n")
            for token in config["added_tokens"]
        )
    )
