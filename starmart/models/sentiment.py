"""Sentiment classifier for review text, trained on the reviews that have star ratings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import bare_words, has_keyword, hash_unigrams_and_bigrams
from starmart.models.reporting import save_report
from starmart.plans.ratings import aggregate_stars_per_review
from starmart.storage import checkpoint

NUM_FEATURES = 1 << 17
# Reviews whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5
NEUTRAL_STARS = 3


def label_reviews(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per review id: text, ``held_out`` and ``label`` (null if neutral or unrated)."""
    polarity = F.col("total_stars") - NEUTRAL_STARS * F.col("ratings")
    return (
        reviews.filter(F.isnotnull("review_id"))
        .groupBy("review_id")
        .agg(F.coalesce(F.max("review_str"), F.lit("")).alias("review_str"))
        .join(aggregate_stars_per_review(ratings), "review_id", "left")
        .select(
            "review_id",
            "review_str",
            F.when(polarity != 0, (polarity > 0).cast("int")).alias("label"),
            (F.col("review_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        )
    )


def with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigrams and bigrams of ``review_str``; bigrams separate 'not good' from 'good'."""
    terms_df = reviews.withColumn("terms", bare_words(F.col("review_str")))
    terms_df = terms_df.withColumn("terms", hash_unigrams_and_bigrams(F.col("terms")))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df).drop("terms")


def train(examples: DataFrame, max_iter: int = 15) -> LogisticRegressionModel:
    """Fit a logistic regression on all labelled reviews that aren't held out."""
    train_df = examples.filter(F.isnotnull("label") & ~F.col("held_out")).select(
        "label", "features"
    )
    # One empty review per class acts as a weak prior that keeps the fit defined for any input.
    empty_reviews = examples.sparkSession.range(0, 2, numPartitions=1).withColumn(
        "review_str", F.lit("")
    )
    prior_df = with_features(empty_reviews).select("id", "features")
    regression = LogisticRegression(
        maxIter=max_iter, regParam=0.01, standardization=False
    )
    return regression.fit(train_df.union(prior_df))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` and a ``positive_review`` flag."""
    return (
        model.transform(examples)
        .select(
            *examples.columns, vector_to_array("probability")[1].alias("probability")
        )
        .withColumn("positive_review", (F.col("probability") > 0.5).cast("int"))
        .drop("features")
    )


def evaluate_holdout_accuracy(scored_df: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the keyword and majority-class baselines."""

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("label")).cast("int"))

    return scored_df.filter(F.col("held_out") & F.isnotnull("label")).agg(
        F.count("*").alias("held_out_reviews"),
        accuracy(F.col("positive_review")).alias("model_accuracy"),
        accuracy(F.col("has_keyword").cast("int")).alias("keyword_accuracy"),
        F.greatest(accuracy(F.lit(0)), accuracy(F.lit(1))).alias("majority_accuracy"),
    )


def train_and_score(reviews: DataFrame, ratings: DataFrame, folder: str) -> DataFrame:
    """Train, save the model and its holdout accuracy to ``folder``, and score every review."""
    examples = checkpoint(
        with_features(label_reviews(reviews, ratings))
        .withColumn("has_keyword", has_keyword(F.col("review_str")))
        .drop("review_str")
    )
    train(examples).write().overwrite().save(f"{folder}/model")
    scored_df = score(LogisticRegressionModel.load(f"{folder}/model"), examples)
    save_report(evaluate_holdout_accuracy(scored_df), folder)
    return scored_df.drop("has_keyword")


def score_reviews(reviews: DataFrame, folder: str) -> DataFrame:
    """Score raw reviews with the sentiment model saved in ``folder``."""
    model = LogisticRegressionModel.load(f"{folder}/model")
    return score(model, with_features(reviews).drop("review_str"))
