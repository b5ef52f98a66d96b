"""Test each pipeline stage on the previous stage's output. The low-quality text and the credential are synthetic."""

import random

import pytest

import corpus_pipeline
from plaintlake.llm.tables import materialize_shared
from tests.helpers import collect_rows
from tests.llm import corpora

CLEANING_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = {doc_id: corpora.generate_prose(rng, 200) for doc_id in range(300)}
    low_quality = {
        doc_id: " | ".join(corpora.generate_prose(rng, 60).upper().split())
        for doc_id in range(300, 360)
    }
    passage = corpora.generate_prose(rng, 60)
    injected = {
        400: texts[0],
        401: corpora.apply_random_edits(rng, texts[1], 2),
        402: f"{corpora.generate_prose(rng, 150)} one{passage}",
        403: f"{corpora.generate_prose(rng, 150)} two{passage}",
        404: f"{corpora.generate_prose(rng, 150)} password=hunter2hunter2 end",
    }
    labels = [(doc_id, int(doc_id in texts), 0) for doc_id in range(0, 360, 2)]
    data_dir = corpora.write(
        tmp_path, list((texts | low_quality | injected).items()), labels
    )

    filtered = texts | injected
    deduplicated = {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (400, 401)
    }
    trimmed = {
        doc_id: text.replace(passage, "") for doc_id, text in deduplicated.items()
    }
    redacted = {
        doc_id: text.replace("hunter2hunter2", "[REDACTED]")
        for doc_id, text in trimmed.items()
    }
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected in zip(
        CLEANING_STAGES, [filtered, deduplicated, trimmed, redacted], strict=True
    ):
        docs_df = materialize_shared(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert sorted(
            (row["doc_id"], row["text"]) for row in collect_rows(docs_df)
        ) == sorted(expected.items())
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "score"
        for row in collect_rows(docs_df)
    )
    assert sorted(
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(spark, data_dir))
    ) == sorted(redacted)


@pytest.mark.parametrize(
    "rows", [corpora.generate_edge_case_rows(), []], ids=["awkward", "empty"]
)
def test_each_stage_handles_edge_cases_independently(spark, tmp_path, rows):
    data_dir = corpora.write(tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [
        collect_rows(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, trimmed, redacted, chunks = results
    assert (
        len(filtered)
        == len(redacted)
        == sum(row["piece"] == 0 for row in chunks)
        == len(rows)
    )
    assert [row["text"] for row in deduplicated].count(None) == [
        text for _, text in rows
    ].count(None)
    assert all(row["text"] and row["doc_id"] not in (None, -7) for row in trimmed)
    assert all(
        list(row) == docs_df.columns
        for row in filtered + deduplicated + trimmed + redacted
    )
