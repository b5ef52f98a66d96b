"""Test token chunks against full-text tokenization, and bin packing against the optimal solution."""

import json
import random
import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaintlake.llm import packing, queries
from plaintlake.llm.tokenizing import vocabulary_file
from tests.brute_force import select_columns
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpora

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def reference_token_ids(path, texts):
    return [
        [*encoding.ids, 0]
        for encoding in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def count_sequences(rows, capacity):
    """Count the sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def min_bin_count(lengths, capacity):
    @cache
    def search(remaining, free_space):
        if not remaining:
            return len(free_space)
        options = [
            (*free_space[:i], space - remaining[0], *free_space[i + 1 :])
            for i, space in enumerate((*free_space, capacity))
        ]
        return min(
            search(remaining[1:], tuple(sorted(option)))
            for option in options
            if min(option) >= 0
        )

    return search(tuple(lengths), ())


def test_packed_sequences_match_reference_tokens_and_are_near_optimal(
    spark, corpus_dir
):
    docs = corpora.read(corpus_dir)
    expected = [
        {
            "doc_id": doc_id,
            "piece": start // 2048,
            "start": start,
            "length": len(chunk := ids[start : start + 2048]),
            "ids_crc32": zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        }
        for (doc_id, _), ids in zip(
            docs,
            reference_token_ids(
                vocabulary_file(WORD_TOKENIZER_FILE), [text for _, text in docs]
            ),
        )
        for start in range(0, len(ids), 2048)
    ]
    rows = collect_rows(queries.packed_sequences(spark, corpus_dir))
    assert_same_rows(
        select_columns(rows, "doc_id piece start length ids_crc32"), expected
    )
    assert (
        count_sequences(rows, 2048)
        <= 1.005 * sum(row["length"] for row in rows) / 2048 + 1
    )


@pytest.mark.parametrize("across_words", [False, True])
def test_assembled_sequences_match_full_text_tokenization(
    spark, tmp_path, across_words
):
    config = json.loads(vocabulary_file(WORD_TOKENIZER_FILE).read_text())
    if across_words:
        config["normalizer"] = {
            "type": "Replace",
            "pattern": {"String": " "},
            "content": "",
        }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    texts = corpora.generate_tokenizer_edge_cases(2000)
    placements_df = packing.pack_sequences(
        packing.tokenize_and_split(
            corpora.create_documents_df(spark, list(enumerate(texts))), path, 8
        ),
        8,
    ).placements
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(packing.assemble_sequences(placements_df))
    }
    actual = [[] for _ in texts]
    for row in collect_rows(placements_df.orderBy("piece")):
        actual[row["doc_id"]] += sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
    assert (
        actual == reference_token_ids(path, texts)
        and packing._encodes_words_independently(config) != across_words
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_lower_bound_is_valid_and_best_fit_is_near_optimal(problem):
    capacity = problem[0]
    lengths = np.array(sorted(problem[1], reverse=True), np.int64)
    bins = packing.best_fit(lengths, capacity)
    optimal_count = min_bin_count(lengths.tolist(), capacity)
    assert np.bincount(bins, lengths).max(initial=0) <= capacity
    assert (
        lengths.sum() / capacity
        <= packing.lower_bound(lengths, capacity)
        <= optimal_count
    )
    assert len(set(bins)) <= 11 / 9 * optimal_count + 1


def test_best_fit_selects_tightest_bin_and_lower_bound_exceeds_total_length_bound():
    assert packing.best_fit(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]
    assert packing.lower_bound(np.full(30, 34), 100) == 15
    assert packing.lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_exchanging_chunks_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(5)
    rows = [(rng.randint(20, 60), None, "mine") for _ in range(1500)]
    chunks_df = spark.createDataFrame(rows, "length long, item long, partition string")
    baseline, exchanged = (
        packing.pack_sequences(chunks_df, 100, partition_pieces=40, exchanges=count)
        for count in (0, 2)
    )
    before, after = (
        collect_rows(result.placements) for result in (baseline, exchanged)
    )
    assert_same_rows(select_columns(after, "length item partition"), chunks_df)
    assert count_sequences(after, 100) < count_sequences(before, 100)
    assert sum(
        row["sequences"] for row in collect_rows(baseline.certificates)
    ) == count_sequences(before, 100)
    certificates = collect_rows(exchanged.certificates)
    assert {row["exchange"] for row in certificates} == {0, 1, 2}
    assert all(row["lower_bound"] <= row["sequences"] for row in certificates)


def test_provably_optimal_partitions_are_not_repacked(spark):
    result = packing.pack_sequences(
        spark.range(200).selectExpr("34 AS length"), 100, partition_pieces=40
    )
    assert {
        (row["exchange"], row["sequences"] - row["lower_bound"])
        for row in collect_rows(result.certificates)
    } == {(0, 0)}


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="a length from 1 to 100"):
        packing.pack_sequences(spark.sql("SELECT 101 AS length"), 100)
