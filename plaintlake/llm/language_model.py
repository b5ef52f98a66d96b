"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

The vocabulary is an exact count table that grows with the corpus and is never broadcast. States emit a bounded set of
symbols: one per frequent word, and one per suffix class for all other words. A word's probability within its class is
proportional to its exact count, and each class reserves probability mass for out-of-vocabulary words.

Documents are tokenized into dictionary-encoded blocks. Only the dictionaries are joined with the vocabulary, so even
the most frequent word costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.llm.batches import (
    sanitize_text,
    sizes_to_offsets,
    byte_view,
    slice_by_size,
    hash_strings,
    list_array,
    run_start_mask,
    offsets_to_segment_ids,
    index_within_run,
    splitmix64,
    split_words,
    split_text_batches,
)
from plaintlake.llm.markov import HiddenMarkovModel
from plaintlake.llm.tables import aggregate_arrays, materialize_shared, workspace

# End-of-sequence token appended to every text. It cannot collide with a word.
EOS_TOKEN = "\n"
SUFFIX_CLASSES = 4096

_BLOCK_BYTES = 8 << 20
_BUCKET_WORDS = 1 << 19
_TOKENS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class HiddenMarkovLm:
    """An HMM language model. Text is ASCII-lowercased, split on ASCII whitespace and terminated with ``EOS_TOKEN``.

    ``vocabulary`` holds each training token as ``word``, with its ``count``. ``tokens`` is the total token count and
    ``distinct`` is the vocabulary size. For each symbol, ``mass`` is the count of its words plus ``unseen``, the
    pseudo-count reserved for out-of-vocabulary words: the number of singleton words in the suffix class, plus one.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    frequent: pa.Array
    mass: np.ndarray
    unseen: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_states: int = 8,
        passes: int = 6,
        frequent_words: int = 1 << 15,
        max_seq_len: int = 256,
    ) -> HiddenMarkovLm:
        """Train on every token of the ``text`` column. Each pass sums the expected counts across all partitions.

        Long texts are split into consecutive sequences of ``max_seq_len`` tokens. Null or blank text is just
        ``EOS_TOKEN``, and duplicate rows are all counted. Empty input produces a uniform distribution over symbols.
        """
        sc = docs.sparkSession.sparkContext
        with workspace(docs.sparkSession) as store:
            blocks = store(_blocks(docs.select(F.lit(None).alias("doc_id"), "text")))
            words_by_bucket = _bucket_words(
                blocks, _choose_num_buckets(blocks)
            ).groupBy("bucket")
            vocabulary = materialize_shared(
                words_by_bucket.applyInArrow(
                    _sum_word_counts, "word string, count long, hash long, ending long"
                )
            )

            top_words = (
                vocabulary.filter("count > 1")
                .orderBy(F.desc("count"), "word")
                .limit(frequent_words)
                .toArrow()
            )
            frequent = top_words["word"].combine_chunks()
            counts = top_words["count"].to_numpy()
            suffix_totals = np.zeros((3, SUFFIX_CLASSES), np.int64)
            agg_exprs = [F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)]
            for suffix_class, *values in (
                vocabulary.groupBy("ending").agg(*agg_exprs).collect()
            ):
                suffix_totals[:, suffix_class] = values
            token_counts, distinct_counts, singleton_counts = suffix_totals
            infrequent_counts = token_counts - np.bincount(
                top_words["ending"].to_numpy(), counts, SUFFIX_CLASSES
            )
            unseen = np.append(singleton_counts + 1, np.zeros(len(frequent)))
            mass = np.append(infrequent_counts, counts) + unseen

            sequences = store(
                _training_sequences(blocks, sc.broadcast(frequent), max_seq_len)
            )
            hmm = HiddenMarkovModel.initial(mass / mass.sum(), num_states)
            for _ in range(passes):
                hmm_bc = sc.broadcast([param.astype(np.float32) for param in hmm])
                expected_counts = aggregate_arrays(
                    sequences,
                    partial(_accumulate_expected_counts, hmm_bc),
                    hmm.counts_shape,
                    np.float64,
                )
                hmm_bc.destroy()
                hmm = HiddenMarkovModel.from_counts(expected_counts, mass / mass.sum())
        return cls(
            vocabulary,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            frequent,
            mass,
            unseen,
            hmm,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 scores for each row.

        ``score`` is the exact log-likelihood of the whole text, marginalized over all state paths. ``unigram_score``
        is a unigram baseline with add-one smoothing. Null or blank text is just ``EOS_TOKEN``. Ids may be null or
        duplicated, other columns are ignored, and empty input produces empty output.
        """
        blocks = materialize_shared(_blocks(docs))
        num_buckets = _choose_num_buckets(blocks, self.distinct)
        bucketed_vocabulary = self.vocabulary.select(
            F.pmod("hash", F.lit(num_buckets)).alias("bucket"), "word", "count"
        )
        cogrouped = (
            _bucket_words(blocks, num_buckets)
            .drop("counts")
            .groupBy("bucket")
            .cogroup(bucketed_vocabulary.groupBy("bucket"))
        )
        word_counts = materialize_shared(
            cogrouped.applyInArrow(
                _lookup_word_counts, "block long, places array<int>, counts array<long>"
            )
        )

        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.mass, self.unseen, *self.chain)
        )
        unigram_denominator = self.tokens + self.distinct + 1

        def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            frequent, mass, unseen, *hmm_params = model_bc.value
            symbols, codes, offsets = _decode_block(block, 0, frequent)
            counts = np.zeros(len(symbols), np.int64)
            counts[pc.list_flatten(block_counts["places"]).to_numpy()] = (
                pc.list_flatten(block_counts["counts"]).to_numpy()
            )
            log_prob_given_symbol = np.log10(
                np.where(counts > 0, counts, unseen[symbols]) / mass[symbols]
            )

            def sum_per_text(word_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(word_values[codes], offsets[:-1])

            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "n_tokens": np.diff(offsets),
                    "n_known": sum_per_text(np.sign(counts)),
                    "unigram_score": sum_per_text(
                        np.log10((counts + 1) / unigram_denominator)
                    ),
                    "score": HiddenMarkovModel(*hmm_params).log10_likelihoods(
                        symbols[codes], offsets
                    )
                    + sum_per_text(log_prob_given_symbol),
                }
            )

        cogrouped = (
            blocks.drop("counts").groupBy("block").cogroup(word_counts.groupBy("block"))
        )
        schema = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
        return cogrouped.applyInArrow(score_block, schema)


def _blocks(docs: DataFrame) -> DataFrame:
    """Tokenize into one row per few megabytes of text: distinct ``words``, their ``counts`` and dictionary ``codes``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            distinct_words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
            codes = np.insert(codes, offsets[1:], len(distinct_words))
            list_columns = {
                "doc_ids": batch["doc_id"],
                "lengths": np.diff(offsets) + 1,
                "words": pa.concat_arrays(
                    [distinct_words.cast(pa.string()), pa.array([EOS_TOKEN])]
                ),
                "counts": np.bincount(codes),
            }
            row = {
                name: list_array([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {**row, "codes": pa.array([codes.astype(np.int32).tobytes()])}
            )

    schema = "doc_ids array<long>, lengths array<long>, words array<string>, counts array<long>, codes binary"
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _decode_block(
    blocks: pa.Table | pa.RecordBatch, row_index: int, frequent: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return a block's symbol for each distinct word, dictionary code for each token, and text offsets."""
    words = blocks["words"][row_index].values
    rank = pc.index_in(words, frequent).fill_null(-1).to_numpy()
    symbols = np.where(rank < 0, _suffix_classes(words), SUFFIX_CLASSES + rank)
    codes = np.frombuffer(blocks["codes"][row_index].as_buffer(), np.int32)
    return (
        symbols,
        codes,
        sizes_to_offsets(blocks["lengths"][row_index].values.to_numpy()),
    )


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each word to a suffix class."""
    data, offsets = byte_view(words)
    lookback = np.arange(1, 4)
    suffix_bytes = data[np.maximum(offsets[1:, None] - lookback, 0)] * (
        np.diff(offsets)[:, None] >= lookback
    )
    return (
        splitmix64((suffix_bytes @ 256**lookback).astype(np.uint64)) % SUFFIX_CLASSES
    ).astype(np.int64)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return (hash_strings(words) >> 1).astype(np.int64)


def _choose_num_buckets(blocks: DataFrame, num_extra_words: int = 0) -> int:
    """Return a bucket count large enough to bound the number of words per bucket."""
    num_words = (blocks.agg(F.sum(F.size("counts"))).first()[0] or 0) + num_extra_words
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        -(-num_words // _BUCKET_WORDS),
    )


def _bucket_words(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Hash-partition each block's distinct words into buckets, keeping their dictionary indices as ``places``."""

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, words, counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            bucket_ids = _word_hashes(words.values) % num_buckets
            indices = np.argsort(bucket_ids, kind="stable").astype(np.int32)
            bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[indices]))
            list_columns = {
                "places": indices,
                "words": words.values.take(indices),
                "counts": counts.values.take(indices),
            }
            list_columns = {
                name: list_array(np.append(bucket_starts, len(indices)), values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[indices[bucket_starts]],
                    "block": pa.repeat(block_id, len(bucket_starts)),
                    **list_columns,
                }
            )

    schema = "bucket long, block long, places array<int>, words array<string>, counts array<long>"
    return blocks.select("block", "words", "counts").mapInArrow(partition_words, schema)


def _sum_word_counts(word_lists: pa.Table) -> pa.Table:
    encoded = pc.list_flatten(word_lists["words"]).combine_chunks().dictionary_encode()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        counts,
        encoded.indices.to_numpy(),
        pc.list_flatten(word_lists["counts"]).to_numpy(),
    )
    words = encoded.dictionary.filter(counts > 0)
    counts = counts[counts > 0]
    return pa.table(
        {
            "word": words,
            "count": counts,
            "hash": _word_hashes(words),
            "ending": _suffix_classes(words),
        }
    )


def _lookup_word_counts(word_lists: pa.Table, known: pa.Table) -> pa.Table:
    indices = pc.index_in(
        pc.list_flatten(word_lists["words"]), known["word"].combine_chunks()
    )
    counts = known["count"].take(indices).fill_null(0).combine_chunks()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists["words"]).to_numpy())
    return pa.table(
        {
            "block": word_lists["block"],
            "places": word_lists["places"],
            "counts": list_array(offsets, counts),
        }
    )


def _training_sequences(
    blocks: DataFrame, frequent_bc: Broadcast, max_seq_len: int
) -> DataFrame:
    """Encode the blocks' tokens as ``symbols`` in rows of bounded size, with the ``lengths`` of each row's sequences."""

    def encode_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row_index in (
            (batch, row_index) for batch in batches for row_index in range(len(batch))
        ):
            symbols, codes, offsets = _decode_block(batch, row_index, frequent_bc.value)
            seq_offsets = np.append(
                np.flatnonzero(
                    index_within_run(offsets_to_segment_ids(offsets)) % max_seq_len == 0
                ),
                len(codes),
            )
            lengths = np.diff(seq_offsets)
            for chunk in slice_by_size(lengths, _TOKENS_AT_ONCE):
                chunk_symbols = symbols[
                    codes[seq_offsets[chunk.start] : seq_offsets[chunk.stop]]
                ].astype(np.int32)
                yield pa.record_batch(
                    {
                        "symbols": pa.array([chunk_symbols.tobytes()]),
                        "lengths": pa.array([lengths[chunk]]),
                    }
                )

    return blocks.select("words", "codes", "lengths").mapInArrow(
        encode_sequences, "symbols binary, lengths array<long>"
    )


def _accumulate_expected_counts(
    hmm_bc: Broadcast, counts: np.ndarray, batch: pa.RecordBatch
) -> None:
    for symbols, lengths in zip(batch["symbols"], batch["lengths"]):
        symbols = np.frombuffer(symbols.as_buffer(), np.int32).astype(np.int64)
        HiddenMarkovModel(*hmm_bc.value).add_expected_counts(
            counts, symbols, sizes_to_offsets(lengths.values.to_numpy())
        )
