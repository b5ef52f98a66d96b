"""Executor-side text helpers: size-bounded Arrow batch slicing, byte access, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate NumPy arrays are tens of times larger than the input text, so tasks process it in slices.
SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    text: Column | str,
    return_type: str,
    setup: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply an Arrow UDF to a text column in slices. ``setup`` runs once per task and returns the per-slice function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = setup()
        for texts in batches:
            yield from (
                transform(texts[row_slice]) for row_slice in slice_by_bytes(texts)
            )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the expensive call in a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole texts. Excluding its last text, each slice fits in ``target_bytes``."""
    # Workers are reused, and their allocators would otherwise retain the peak memory of earlier batches and operators.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of whole items. Excluding its last item, each slice totals less than ``target_size``."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def split_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by the numeric column ``key`` to about ``target_rows``, keeping each key in one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = np.append(
            np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
        )
        chunks = [
            batch[offsets[span.start] : offsets[span.stop]]
            for span in slice_by_size(np.diff(offsets), target_rows)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def index_within_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
