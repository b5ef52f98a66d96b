"""Test the HMM recursions against exhaustive path enumeration, and scores against a count-based reference."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from plaintlake.llm import language_model, queries, tables
from plaintlake.llm.batches import sizes_to_offsets
from plaintlake.llm.language_model import EOS_TOKEN, SUFFIX_CLASSES, HiddenMarkovLm
from plaintlake.llm.markov import HiddenMarkovModel
from tests.helpers import assert_same_rows, collect_rows, many_small_tasks
from tests.llm import corpora

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def paths(chain, symbols):
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(chain.transition[step] for step in pairwise(states))
        yield states, chain.start[states[0]] * transition_prob * chain.emission[
            states, symbols
        ].prod()


def tokens(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    ] + [EOS_TOKEN]


def generate_bilingual_rows(seed, count):
    rng = random.Random(seed)
    return [
        (doc_id, corpora.generate_prose(rng, 80, rng.choice(["abc", "xyz"])))
        for doc_id in range(count)
    ]


def test_forward_algorithm_matches_path_enumeration(chain):
    actual = chain.log10_likelihoods(
        np.concatenate(SEQUENCES), sizes_to_offsets([len(seq) for seq in SEQUENCES])
    )
    assert actual == pytest.approx(
        [math.log10(sum(prob for _, prob in paths(chain, seq))) for seq in SEQUENCES]
    )


def test_expected_counts_match_path_enumeration(chain):
    expected, actual = np.zeros((2, *chain.counts_shape))
    for symbols in SEQUENCES:
        total = sum(prob for _, prob in paths(chain, symbols))
        for states, prob in paths(chain, symbols):
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(states)
            ]
            for cell in [
                (states[0], 0),
                *transitions,
                *((state, 4 + symbol) for state, symbol in zip(states, symbols)),
            ]:
                expected[cell] += prob / total
    chain.add_expected_counts(
        actual,
        np.concatenate(SEQUENCES),
        sizes_to_offsets([len(seq) for seq in SEQUENCES]),
    )
    assert np.allclose(actual, expected)


def test_language_model_scores_against_unigram_baseline(spark, corpus_dir):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            tokens(text),
        )
        for doc_id, text in corpora.read(corpus_dir)
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in docs
        if not held_out
        for token in doc_tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        }
        for doc_id, held_out, doc_tokens in docs
    ]
    rows = collect_rows(queries.language_model_scores(spark, corpus_dir))
    scores = [row.pop("score") for row in rows]
    assert_same_rows(rows, expected)
    assert all(-math.inf < score < 0 for score in scores)
    if len(rows) > 500:
        assert (
            np.mean(
                [
                    score > row["base_score"]
                    for score, row in zip(scores, rows)
                    if row["held_out"]
                ]
            )
            > 0.95
        )


def test_hidden_states_learn_corpus_languages(spark):
    train_df = corpora.create_documents_df(spark, generate_bilingual_rows(1, 300))
    test_rows = generate_bilingual_rows(2, 20)
    mixed_rows = [
        (0, corpora.generate_prose(random.Random(3), 80, "abc")),
        (1, corpora.generate_prose(random.Random(3), 80, "xyz")),
    ]
    mixed_rows.append(
        (
            2,
            " ".join(
                word
                for pair in zip(*(text.split()[:40] for _, text in mixed_rows))
                for word in pair
            ),
        )
    )
    totals = []
    for n_states, passes in [(1, 1), (4, 1), (4, 6)]:
        model = HiddenMarkovLm.fit(train_df, n_states, passes)
        totals.append(
            sum(
                row["score"]
                for row in collect_rows(
                    model.score(corpora.create_documents_df(spark, test_rows))
                )
            )
        )
    assert totals[2] > max(totals[:2]) + 0.2 * 80 * 20
    scored_df = model.score(corpora.create_documents_df(spark, mixed_rows)).sort(
        "doc_id"
    )
    abc_score, xyz_score, alternating_score = (
        row["score"] for row in collect_rows(scored_df)
    )
    assert alternating_score < min(abc_score, xyz_score) - 10


def test_model_is_invariant_to_batching_bucketing_and_aggregation_depth(
    spark, monkeypatch
):
    docs_df = corpora.create_documents_df(spark, generate_bilingual_rows(4, 60))
    expected = collect_rows(
        HiddenMarkovLm.fit(docs_df, passes=1, frequent_words=20)
        .score(docs_df)
        .sort("doc_id")
    )
    monkeypatch.setattr(language_model, "_BUCKET_WORDS", 100)
    monkeypatch.setattr(language_model, "_TOKENS_AT_ONCE", 100)
    monkeypatch.setattr(tables, "_FAN_IN", 2)
    with many_small_tasks(spark):
        actual = collect_rows(
            HiddenMarkovLm.fit(docs_df, passes=1, frequent_words=20)
            .score(docs_df)
            .sort("doc_id")
        )
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_long_text_score_is_exact_log_likelihood_under_normalized_distribution(spark):
    model = HiddenMarkovLm.fit(
        corpora.create_documents_df(spark, generate_bilingual_rows(5, 40)),
        passes=1,
        frequent_words=10,
    )
    counts = {row["word"]: row["count"] for row in collect_rows(model.vocabulary)}
    frequent_words = model.frequent.to_pylist()

    def emission_probs(word):
        suffix_class = language_model._suffix_classes(pa.array([word]))[0]
        symbol = (
            SUFFIX_CLASSES + frequent_words.index(word)
            if word in frequent_words
            else suffix_class
        )
        return (
            model.chain.emission[:, symbol]
            * counts.get(word, model.unseen[symbol])
            / model.mass[symbol]
        )

    assert sum(map(emission_probs, counts)) + model.chain.emission @ (
        model.unseen / model.mass
    ) == pytest.approx(1)
    text = corpora.generate_prose(random.Random(6), 3000, "abz")
    log_forward = np.log(model.chain.start)
    for word in tokens(text):
        log_forward = np.logaddexp.reduce(
            (log_forward + np.log(emission_probs(word)))[:, None]
            + np.log(model.chain.transition)
        )
    expected = np.logaddexp.reduce(log_forward) / math.log(10)
    assert model.score(
        corpora.create_documents_df(spark, [(1, text)])
    ).first().score == pytest.approx(expected, rel=1e-9)
