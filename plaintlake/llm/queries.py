"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``embeddings`` tables.

Large outputs, such as token ids or remaining bytes, are reported as digests, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.llm import packing
from plaintlake.llm.byte_bpe import ByteLevelBpe
from plaintlake.llm.jaccard import JaccardJoin
from plaintlake.llm.language_model import HiddenMarkovLm
from plaintlake.llm.neighbour_graph import NeighbourGraph
from plaintlake.llm.quality import QualityClassifier
from plaintlake.llm.secrets import SECRET_PATTERNS, SecretScanner
from plaintlake.llm.tables import prepare_docs
from plaintlake.llm.tokenizing import vocabulary_file
from plaintlake.llm.toxicity import SubwordClassifier

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_docs(spark.read.parquet(f"{data_dir}/documents.parquet"))


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and one column of the labels table, aliased as ``label``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of 0.9 or more between their three-word shingles."""
    members = (
        JaccardJoin(words=3, threshold=0.9).run(documents(spark, data_dir)).members
    )
    return members.select("doc_id", "n_shingles", "component_id", "component_size")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth id, excluding self-matches."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % 20 == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return NeighbourGraph.build(vectors).search(queries, k=20, skip_own_id=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of a third of them are held out of training."""
    docs = documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = SubwordClassifier.fit(
        docs, labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. The labels of a fifth of them are held out of training."""
    docs = documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = QualityClassifier.fit(
        docs, labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's matches of known secret patterns, and list them with the entropy findings."""
    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = SecretScanner().spans("text", whole_matches=True)
    scanned = documents(spark, data_dir).select("doc_id", findings.alias("found"))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 likelihood under hidden Markov and unigram models, holding out a seventh."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = HiddenMarkovLm.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, decode it again, and hash both results."""
    bpe = ByteLevelBpe.from_rank_file(
        spark, vocabulary_file("byte_bpe_multi_50k.tiktoken")
    )
    encoded = documents(spark, data_dir).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode_bytes("ids"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into as few training sequences as the heuristic finds, and return each piece's placement."""
    return packing_plan(documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents using the word-level vocabulary. The plan has a checksum of each piece instead of its ids."""
    pieces = packing.tokenize_and_split(
        docs, vocabulary_file("word_bpe_49k.json"), SEQUENCE_TOKENS, with_ids=False
    )
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS).placements


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
