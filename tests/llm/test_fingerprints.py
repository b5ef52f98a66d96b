"""Test window entropy and feature selection against naive implementations, and digest similarity on edited texts."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaintlake.llm import fingerprints
from plaintlake.llm.fingerprints import (
    FEATURE_BYTES,
    VOTERS,
    VOTES_NEEDED,
    Fingerprinter,
    digest_similarity,
)
from plaintlake.llm.windows import window_entropy
from tests.helpers import collect_rows, many_small_tasks
from tests.llm import corpora


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter.fit(
        corpora.create_documents_df(spark, corpora.generate_edge_case_rows())
    )


def compute_entropy_levels(text):
    return fingerprints._entropy_levels(np.frombuffer((text or "").encode(), np.uint8))


@settings(database=None, deadline=None)
@given(
    st.binary(max_size=90) | st.text("ab", max_size=300).map(str.encode),
    st.sampled_from([1, 2, 20, 32, 256]),
)
def test_rolling_entropy_matches_per_window_computation(data, width):
    windows = [
        Counter(data[start : start + width]) for start in range(len(data) - width + 1)
    ]
    expected = [
        -sum(count / width * math.log2(count / width) for count in window.values())
        for window in windows
    ]
    assert window_entropy(
        np.frombuffer(data, np.uint8), width
    ).tolist() == pytest.approx(expected, abs=1e-6)


def test_entropy_levels_are_ranked_by_corpus_frequency(fingerprinter):
    counts = Counter(
        level
        for _, text in corpora.generate_edge_case_rows()
        for level in compute_entropy_levels(text).tolist()
    )
    by_rank = np.argsort(fingerprinter.rarity).tolist()
    assert by_rank == sorted(by_rank, key=lambda level: (counts[level], level))


def test_features_are_locally_rarest_windows_meeting_vote_threshold(fingerprinter):
    rng = random.Random(4)
    texts = [
        corpora.generate_prose(rng, n_words)
        for n_words in (0, 2, 11, 12, 13, 300, 7000)
    ] + ["ab" * 99, "one two three " * 40]
    expected = []
    for text in texts:
        ranks = fingerprinter.rarity[compute_entropy_levels(text)]
        votes = Counter(
            start + int(ranks[start : start + VOTERS].argmin())
            for start in range(len(ranks) - VOTERS + 1)
        )
        features = {
            text.encode()[start : start + FEATURE_BYTES]
            for start, count in votes.items()
            if count >= VOTES_NEEDED
        }
        expected.append(max(len(features), 1))
    assert np.bincount(fingerprinter._features(pa.array(texts))[0]).tolist() == expected
    sizes = [
        len(base64.b64decode(digest))
        for digest in fingerprinter._digests(pa.array(texts)).to_pylist()
    ]
    assert sizes == [256 * math.ceil(n_features / 160) for n_features in expected]


def test_digest_is_independent_of_other_rows(spark, fingerprinter):
    docs_df = corpora.create_documents_df(spark, corpora.generate_edge_case_rows())
    with many_small_tasks(spark):
        rows = collect_rows(
            docs_df.select("text", fingerprinter.digest("text").alias("d"))
        )
    assert all(
        row["d"] == fingerprinter._digests(pa.array([row["text"] or ""]))[0].as_py()
        for row in rows
    )


@pytest.mark.parametrize("words", [300, 20_000])
def test_similarity_approximates_text_overlap(spark, fingerprinter, words):
    rng = random.Random(words)
    text = corpora.generate_prose(rng, words)
    other = corpora.generate_prose(rng, words)
    offsets = [int(len(text) * fraction) for fraction in (0, 0.25, 0.5, 0.75)]
    pairs = [(text, text[:offset] + other[offset:]) for offset in offsets] + [
        (text, text),
        (None, ""),
        ("a", "b"),
        ("a", text),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    digests_df = pairs_df.select(
        *(fingerprinter.digest(name).alias(name) for name in "ab")
    )
    scores_ab, scores_ba = zip(
        *digests_df.select(
            digest_similarity("a", "b"), digest_similarity("b", "a")
        ).collect()
    )
    assert scores_ab == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1, 1, 0, 0], abs=0.12
    ) and scores_ab == pytest.approx(scores_ba)
    assert scores_ab[4:6] == (1, 1)


def test_handles_empty_corpus_and_null_digests(spark):
    empty_df = corpora.create_documents_df(spark, [])
    assert empty_df.select(Fingerprinter.fit(empty_df).digest("text")).collect() == []
    assert (
        spark.range(1)
        .select(digest_similarity(F.lit(None).cast("string"), F.lit("")))
        .first()[0]
        is None
    )
