"""Topic modelling of cleaned review text using latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import bare_words
from starmart.models import allocation
from starmart.plans.reviews import drop_stop_tokens
from starmart.storage import checkpoint, write_note

# Words are hashed into this many features, so none is dropped however large the vocabulary grows.
NUM_WORD_FEATURES = 1 << 16
# Words above this document frequency are mostly filler and are down-weighted proportionally.
FULL_WEIGHT_FRACTION = 0.03
NUM_EPOCHS = 12
WORDS_PER_LABEL = 8


class TopicModel(NamedTuple):
    """A fitted pipeline that maps terms to topic weights, and the top words of each topic."""

    pipeline: PipelineModel
    labels: list[str]


def extract_review_terms(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize each review into ``terms``, removing punctuation and stop words."""
    terms_df = reviews.select(
        "review_id", "user_id", bare_words(F.col("review_str")).alias("terms")
    )
    return drop_stop_tokens(terms_df, "terms", stop_words)


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_WORD_FEATURES
    )


def _with_term_counts(terms_df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Add hashed term ``counts`` unless the column already exists."""
    return terms_df if "counts" in terms_df.columns else hashing_tf.transform(terms_df)


def train(terms_df: DataFrame, topics: int = 10, seed: int = 1) -> TopicModel | None:
    """Fit a topic model on all reviews and terms, or return None if there are no terms.

    Each epoch samples as many reviews as there are, with replacement, as Spark's ``LDA`` does.
    """
    hashing_tf = _build_hashing_tf()
    non_empty_df = _with_term_counts(terms_df, hashing_tf).filter(
        F.size(F.unwrap_udt("counts")["indices"]) > 0
    )
    if non_empty_df.isEmpty():
        return None
    idf_model = IDF(inputCol="counts").fit(non_empty_df)
    doc_freqs = np.maximum(
        np.array(idf_model.docFreq) / idf_model.numDocs, FULL_WEIGHT_FRACTION
    )
    weights = Vectors.dense(FULL_WEIGHT_FRACTION / doc_freqs)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    lda = LDA(
        k=topics,
        maxIter=NUM_EPOCHS,
        subsamplingRate=1.0,
        learningOffset=0.01,
        seed=seed,
    )
    lda_model = allocation.fit(lda, scaler.transform(non_empty_df))
    topic_rows = sorted(lda_model.describeTopics(WORDS_PER_LABEL).collect())
    labels = _build_topic_labels(
        [topic.termIndices for topic in topic_rows], non_empty_df, hashing_tf
    )
    return TopicModel(PipelineModel([hashing_tf, scaler, lda_model]), labels)


def _build_topic_labels(
    term_indices: list[list[int]], terms_df: DataFrame, hashing_tf: HashingTF
) -> list[str]:
    """Label each topic with the most frequent word hashed to each of its ``term_indices``."""
    # Checkpoint, or Spark would push the hashing below the aggregation and hash every occurrence.
    word_counts = checkpoint(
        terms_df.select(F.explode("terms").alias("word")).groupBy("word").count()
    )
    hashed_df = hashing_tf.transform(word_counts.withColumn("terms", F.array("word")))
    word_by_index = dict(
        hashed_df.withColumn("column", F.unwrap_udt("counts")["indices"][0])
        .filter(
            F.col("column").isin(
                [index for indices in term_indices for index in indices]
            )
        )
        .groupBy("column")
        .agg(F.max_by("word", F.struct("count", "word")))
        .collect()
    )
    return [
        " ".join(filter(None, map(word_by_index.get, indices)))
        for indices in term_indices
    ]


def assign_topics(model: TopicModel, terms_df: DataFrame) -> DataFrame:
    """Return each review's dominant ``topic``, weight and top words; null only if it has no terms."""
    hashing_tf, scaler, lda_model = model.pipeline.stages
    weights = F.col("weights")
    topic = F.when(
        F.array_max(weights) > 0, F.array_position(weights, F.array_max(weights)) - 1
    )
    return (
        scaler.transform(_with_term_counts(terms_df, hashing_tf))
        .withColumn("weights", allocation.topic_weights(lda_model))
        .withColumn("topic", topic.cast("int"))
        .select(
            "review_id",
            "user_id",
            "topic",
            F.get(weights, F.col("topic")).alias("topic_weight"),
            F.get(F.lit(model.labels), F.col("topic")).alias("topic_words"),
        )
    )


def train_and_assign_topics(
    reviews: DataFrame, stop_words: DataFrame, folder: str
) -> DataFrame:
    """Train on all reviews, save the model to ``folder``, and assign each its dominant topic."""
    counts_df = _with_term_counts(
        extract_review_terms(reviews, stop_words), _build_hashing_tf()
    )
    # Checkpoint the terms as a single string, which is more compact than an array.
    checkpointed_df = checkpoint(
        counts_df.withColumn("terms", F.array_join("terms", " "))
    )
    terms_df = checkpointed_df.withColumn(
        "terms", F.array_remove(F.split("terms", " "), "")
    )
    model = train(terms_df)
    if model is None:
        column_types = {
            "topic": "int",
            "topic_weight": "double",
            "topic_words": "string",
        }
        null_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        return terms_df.drop("terms", "counts").withColumns(null_columns)
    model.pipeline.write().overwrite().save(f"{folder}/model")
    write_note(
        terms_df.sparkSession, f"{folder}/model/labels.json", json.dumps(model.labels)
    )
    return assign_topics(model, terms_df)
