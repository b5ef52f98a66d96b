"""Five-stage pipeline from raw documents to packed training sequences. Part of ``plaintlake.llm``.

Each stage takes the session, the previous stage's output, and the source table directory. All but the last preserve
the input schema, recomputing ``n_chars`` when the text changes. Ids may be null or duplicated, extra columns are
passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.llm import queries
from plaintlake.llm.jaccard import JaccardJoin
from plaintlake.llm.quality import QualityClassifier
from plaintlake.llm.repeats import remove_repeats
from plaintlake.llm.secrets import SecretScanner
from plaintlake.llm.tables import prepare_docs, materialize_shared, workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents below the threshold. Without labels, all documents are kept."""
    docs = prepare_docs(docs)
    model = QualityClassifier.fit(docs, queries.labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster (five-word shingle Jaccard similarity >= 0.8). Blank texts are not clustered."""
    return JaccardJoin(words=5, threshold=0.8).keep_one_per_group(prepare_docs(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, then drop documents whose text is null or empty."""
    return _recompute_n_chars(
        remove_repeats(prepare_docs(docs), length=200).filter(F.col("text") != "")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. All rows are kept, and null text becomes an empty string."""
    return _recompute_n_chars(
        prepare_docs(docs).withColumn("text", SecretScanner().redact("text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2,048 tokens."""
    return queries.packing_plan(prepare_docs(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_shared(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
