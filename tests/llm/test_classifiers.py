"""Test the toxicity and quality classifiers on held-out rows. Toxic and low-quality examples are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from plaintlake.llm import quality, queries
from plaintlake.llm.network import fit_temperature, sigmoid
from plaintlake.llm.tables import stratified_sample
from plaintlake.llm.toxicity import SubwordClassifier, _SubwordBags, _collect_sample
from tests.helpers import assert_same_rows, collect_rows, read_parquet_rows
from tests.llm import corpora

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "query, label, folds, held_fold, threshold",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
    ids=["toxicity", "quality"],
)


def assign_fold(doc_id, folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


@PARAMETRIZE_CLASSIFIERS
def test_scores_all_documents_and_meets_held_out_recall(
    spark, corpus_dir, query, label, folds, held_fold, threshold
):
    rows = collect_rows(query(spark, corpus_dir))
    docs = corpora.read(corpus_dir)
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in docs
    )
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], folds) == held_fold)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    if len(rows) > 500:
        true_labels = {
            row["doc_id"]: row[label] for row in read_parquet_rows(corpus_dir, "labels")
        }
        for value in (0, 1):
            predictions = [
                row["predicted"]
                for row in rows
                if row["held_out"] and true_labels.get(row["doc_id"]) == value
            ]
            assert predictions.count(value) >= 0.75 * len(predictions) > 0


@PARAMETRIZE_CLASSIFIERS
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, query, label, folds, held_fold, threshold
):
    rng = random.Random(1)
    docs = [(doc_id, corpora.generate_prose(rng, 30)) for doc_id in range(90)]
    results = []
    for flip in (0, 1):
        values = [
            (doc_id + flip * (assign_fold(doc_id, folds) == held_fold)) % 2
            for doc_id, _ in docs
        ]
        data_dir = corpora.write(
            tmp_path_factory.mktemp("labels"), docs, zip(range(90), values, values)
        )
        results.append(collect_rows(query(spark, data_dir)))
    assert_same_rows(*results)


def test_unseen_misspellings_are_classified_as_toxic(spark):
    rng = random.Random(2)
    texts = [
        corpora.generate_prose(rng, 40) + (" grumblesnork" if doc_id % 4 == 0 else "")
        for doc_id in range(600)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    )
    model = SubwordClassifier.fit(
        corpora.create_documents_df(spark, list(enumerate(texts))), labels_df
    )
    clean_text = corpora.generate_prose(rng, 20)
    test_rows = [
        (f"{clean_text} {word}",) for word in ("grumbl3snork", "GRUMMBLESNORKS!", "")
    ]
    scored_df = spark.createDataFrame(test_rows, "text string").select(
        model.score("text")
    )
    *misspelled_scores, clean_score = (row[0] for row in scored_df.collect())
    assert min(misspelled_scores) > 0.7 and clean_score < 0.2


def test_bag_averages_all_subwords_and_spread_is_its_transpose():
    bags = _SubwordBags.of(pa.array(["ab AB c", "", "words  here"]), 10)
    rng = np.random.default_rng(0)
    by_bucket = rng.normal(size=1 << 10)
    by_text = rng.normal(size=3)
    assert bags.sizes.tolist() == [3 + 3 + 1, 1, 12 + 9]
    assert bags.average(np.ones(1 << 10)).tolist() == [1, 0, 1]
    assert bags.average(by_bucket) @ by_text == pytest.approx(
        bags.spread(by_text, 1 << 10) @ by_bucket
    )


def test_stratified_sample_is_bounded_and_prior_corrects_for_downsampling(spark):
    docs_df = corpora.create_documents_df(
        spark, [(doc_id, "ten bytes.") for doc_id in [*range(100), *[0] * 50]]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 5)) for doc_id in range(200)]
    )
    sample_df, prior = stratified_sample(docs_df, labels_df, rows_per_label=19)
    assert sorted(row["label"] for row in collect_rows(sample_df)) == [0] * 19 + [1] * 5
    assert np.exp(prior) == pytest.approx([5, 1])
    assert len(_collect_sample(sample_df, limit=75)) == 7


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rng = random.Random(3)
    contexts = {"cat": "abc", "dog": "abc", "tax": "xyz"}
    texts = [
        f"{rng.choice(context)}1 {word} {rng.choice(context)}2"
        for word, context in contexts.items()
        for _ in range(200)
    ]
    vectors = quality.fit_word_vectors(
        corpora.create_documents_df(spark, list(enumerate(texts)))
    )
    cat, dog, tax = quality.pool_features(vectors, pa.array(contexts))[
        :, : quality.EMBEDDING_DIM
    ]
    assert cat @ dog > 0.95 and abs(cat @ tax) < 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(scale=2, size=20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)
