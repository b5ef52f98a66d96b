"""Spark ML classifiers that predict a narrative's product and the probability of a dispute.

Each model is a standard ``PipelineModel`` that includes its feature stages, so it can be saved, loaded
and applied to raw rows without this library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features available once the company has responded. Tags, state and ZIP code describe the
# consumer rather than the case, and are deliberately excluded.
DISPUTE_FEATURES = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "submitted_via",
    "consumer_consent_provided",
    "company_public_response",
    "company_response_to_consumer",
    "timely_response",
)


def fit_product_model(
    train_df: DataFrame, num_features: int = 1 << 15
) -> PipelineModel | None:
    """Fit a naive Bayes model that predicts ``product`` from the words of ``text``. Return None for empty input.

    The complement variant (Rennie et al., 2003) keeps the majority class from dominating rare products.
    The model has ``num_features`` weights per product and is shipped to every task.
    """
    if train_df.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="product", outputCol="label").fit(train_df)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(modelType="complement", smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_product",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_products(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_product`` and its ``confidence``; both are null if ``model`` is None."""
    if model is None:
        return df.selectExpr(
            "*",
            "CAST(NULL AS string) AS predicted_product",
            "CAST(NULL AS double) AS confidence",
        )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return model.transform(df).select(
        *df.columns, "predicted_product", confidence.alias("confidence")
    )


def fit_dispute_model(
    train_df: DataFrame, num_features: int = 1 << 12, reg_param: float = 0.03
) -> PipelineModel | None:
    """Fit a logistic regression on staged rows whose ``consumer_disputed`` is Yes or No. Return None if there are none.

    Categorical features are hashed, so null and unseen values need no special handling and the model size is fixed.
    """
    labelled_df = train_df.filter(F.col("consumer_disputed").isin("Yes", "No"))
    if labelled_df.isEmpty():
        return None
    feature_sql = "SELECT *, coalesce(trim(consumer_complaint_narrative) != '', false) AS has_narrative FROM __THIS__"
    stages = [
        SQLTransformer(statement=feature_sql),
        FeatureHasher(
            inputCols=[*DISPUTE_FEATURES, "has_narrative"],
            outputCol="features",
            numFeatures=num_features,
        ),
        LogisticRegression(family="binomial", regParam=reg_param, maxIter=50, tol=1e-4),
    ]
    label = (F.col("consumer_disputed") == "Yes").cast("double")
    return Pipeline(stages=stages).fit(labelled_df.withColumn("label", label))


def predict_disputes(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``dispute_probability``, which defaults to 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn("dispute_probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *df.columns, probability.alias("dispute_probability")
    )
